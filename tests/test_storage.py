from unittest import mock

import pytest

from stridesieve.sources import folders, stored_table
from stridesieve.sources.scratch import SCRATCH_DIR_ENV_VAR, materialize, scratch_path
from stridesieve.sources.stored_table import CommitLog, StoredTable
from tests.compare import collect_sorted_rows
from tests.frames import make_df, get_parquet_mtimes, stopping_at

SCHEMA = "part string, total bigint"


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, "part")
    table.commit("first", make_df(spark, SCHEMA, [("a", 1), ("b", 1), ("c", 1)]), "abc")
    return table


def apply_second_change(table):
    """Increment partition a, empty b, leave c unchanged and add d. A duplicate commit would show in a."""
    if table.begin("second"):
        incremented_df = table.read("a").selectExpr("part", "total + 1 AS total")
        table.commit(
            "second",
            incremented_df.union(make_df(table.spark, SCHEMA, [("d", 1)])),
            "abd",
        )


@pytest.mark.parametrize(
    "step",
    [
        (folders, "write_note"),
        (folders, "move"),
        (stored_table, "replace_partitions"),
        (CommitLog, "add"),
    ],
    ids=lambda step: step[1],
)
def test_commit_applies_exactly_once_after_failure_at_any_step(table, tmp_path, step):
    original_mtimes = get_parquet_mtimes(tmp_path / "data" / "part=c")
    with stopping_at(*step):
        apply_second_change(table)
    apply_second_change(table)
    apply_second_change(table)
    assert collect_sorted_rows(table.read()) == [("a", 2), ("c", 1), ("d", 1)]
    assert table.ledger.names() == ["first", "second"]
    assert get_parquet_mtimes(tmp_path / "data" / "part=c") == original_mtimes


def test_commit_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="outside"):
        table.commit("second", make_df(spark, SCHEMA, [("c", 5)]), "a")
    assert table.begin("second")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1), ("c", 1)]


def test_begin_rejects_path_traversal_in_commit_name(table):
    with pytest.raises(ValueError):
        table.begin("../data")


def test_scratch_path_uses_session_checkpoint_dir():
    session = mock.Mock(conf={"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_path(session, "events").startswith("hdfs:///shared/events-")


def test_scratch_path_falls_back_to_env_var_or_warehouse_in_local_mode(monkeypatch):
    context = mock.Mock(master="local[2]", getCheckpointDir=lambda: None)
    session = mock.Mock(
        conf={"spark.sql.warehouse.dir": "file:/tables"}, sparkContext=context
    )
    monkeypatch.delenv(SCRATCH_DIR_ENV_VAR, raising=False)
    assert scratch_path(session, "events").startswith("file:/tables/scratch/events-")
    monkeypatch.setenv(SCRATCH_DIR_ENV_VAR, "/chosen")
    assert scratch_path(session, "events").startswith("/chosen/events-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = mock.Mock(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock.Mock(conf={}, sparkContext=context), "events")


def test_materialized_rows_are_read_from_files(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.inputFiles() and collect_sorted_rows(materialized_df) == [
        (0,),
        (1,),
        (2,),
    ]
