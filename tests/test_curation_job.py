import json
import tomllib
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from stridesieve import Settings, run_curation, run_from_file
from stridesieve.__main__ import main
from stridesieve.queries import get_all_queries
from stridesieve.queries.curation import curated_dataset
from stridesieve.schemas import OUTPUT_SCHEMAS
from stridesieve.settings import parse_job_arguments
from stridesieve.sources import folders
from tests.compare import collect_metrics, collect_sorted_rows
from tests.frames import (
    BASE_EPOCH,
    format_device_time,
    configured,
    get_parquet_mtimes,
    stopping_at,
)

EXPECTED_SUMMARY = {
    "customers": 2,
    "accelerometer_raw": 7,
    "accelerometer_validated": 3,
    "curated": 2,
    "accelerometer_dropped": 4,
}


@pytest.fixture
def input_dir(tmp_path):
    """Write three small synthetic feeds, including one deliberately malformed line."""
    ann = {"customerName": "Ann", "email": "ann", "birthDay": "1990-05-06 00:00:00"}
    samples = [
        ("ann", -1, 0),
        ("ann", 0, 1),
        ("ann", 0, 1),
        ("ann", 1, 3),
        ("ann", 2, 0),
    ]
    samples.append(("bo", 0, 0))
    feeds = {
        "customers": [
            ann | {"serialNumber": "S1", "shareWithResearchAsOfDate": BASE_EPOCH},
            {"email": "bo", "serialNumber": "S2"},
        ],
        "accelerometer": [
            *(
                {"user": user, "timestamp": BASE_EPOCH + t, "x": x, "y": 0, "z": 1}
                for user, t, x in samples
            ),
            "no object",
        ],
        "step_trainer": [
            {
                "sensorReadingTime": format_device_time(BASE_EPOCH + t),
                "serialNumber": serial,
                "distanceFromObject": d,
            }
            for t, serial, d in [
                (-1, "S1", 40),
                (0, "S1", 41),
                (1, "S1", 42),
                (0, "S2", 43),
            ]
        ],
    }
    feed_dir = tmp_path / "in"
    feed_dir.mkdir()
    for name, records in feeds.items():
        (feed_dir / f"{name}.json").write_text("\n".join(map(json.dumps, records)))
    return feed_dir


def distances(result):
    return sorted(row.distance_from_object for row in result.curated.collect())


def test_run_writes_tables_and_rerun_overwrites_them(spark, input_dir, tmp_path):
    first_run = run_curation(spark, str(input_dir), str(tmp_path / "out"))
    assert distances(first_run) == [41, 42]
    assert collect_metrics(first_run.headline_metrics) == EXPECTED_SUMMARY
    assert collect_metrics(first_run.validation_summary)["null_axis_rows"] == 1

    settings = Settings(axis_max=2.0, enforce_consent=False)
    second_run = run_curation(spark, str(input_dir), str(tmp_path / "out"), settings)
    assert distances(second_run) == [40, 41, 43]


@pytest.mark.parametrize("tables_done", [0, 1, 2])
def test_restart_skips_completed_tables_and_matches_clean_run(
    spark, input_dir, tmp_path, tables_done
):
    output_dir = tmp_path / "out"
    with stopping_at(folders, "write_note", after_calls=tables_done):
        run_curation(spark, str(input_dir), str(output_dir), run_id="night")
    completed_tables = ["customers_parsed", "accelerometer_validated"][:tables_done]
    mtimes_before = [get_parquet_mtimes(output_dir / name) for name in completed_tables]

    result = run_curation(spark, str(input_dir), str(output_dir), run_id="night")
    assert collect_metrics(result.headline_metrics) == EXPECTED_SUMMARY
    assert [
        get_parquet_mtimes(output_dir / name) for name in completed_tables
    ] == mtimes_before


def test_missing_feed_fails_before_writing_output(spark, tmp_path):
    (tmp_path / "customers.json").write_text("{}")
    with pytest.raises(FileNotFoundError, match="accelerometer"):
        run_curation(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_curated_files_are_sorted_by_device_and_time(spark, small_dir, tmp_path):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        curated_dataset(spark, small_dir, path=str(tmp_path))
    files = sorted(get_parquet_mtimes(tmp_path))
    written_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [(row["serial_number"], row["event_ts"]) for row in written_rows]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)


def test_curated_dataset_respects_save_mode(spark, small_dir, tmp_path):
    path = str(tmp_path / "curated")
    initial_rows = collect_sorted_rows(
        curated_dataset(spark, small_dir, path=path, mode="errorifexists")
    )
    assert curated_dataset(
        spark, small_dir, path=path, mode="append"
    ).count() == 2 * len(initial_rows)
    with pytest.raises(AnalysisException):
        curated_dataset(spark, small_dir, path=path, mode="errorifexists")
    assert (
        collect_sorted_rows(curated_dataset(spark, small_dir, path=path))
        == initial_rows
    )


@pytest.mark.parametrize(
    "name", ["customers_parsed", "accelerometer_validated", "rejected_events"]
)
def test_query_rerun_overwrites_previous_output(
    spark, small_dir, empty_dir, tmp_path, name
):
    query = get_all_queries()[name]
    path = str(tmp_path)
    assert (
        query(spark, small_dir, path).count()
        == query(spark, small_dir, path).count()
        > 0
    )
    assert query(spark, empty_dir, path).count() == 0


def test_example_config_matches_defaults():
    example_config = tomllib.loads(
        (Path(__file__).parents[1] / "stridesieve.toml").read_text()
    )
    assert parse_job_arguments(example_config)[2] == Settings()
    with pytest.raises(ValueError, match="axis_maks"):
        parse_job_arguments(example_config | {"axis_maks": 1})


def test_job_runs_from_config_file(spark, input_dir, tmp_path, monkeypatch, capsys):
    config_file = tmp_path / "stridesieve.toml"
    config_file.write_text(
        f'input_dir = "{input_dir}"\noutput_dir = "{tmp_path}/a"\naxis_max = 2'
    )
    result = run_from_file(
        spark, str(config_file), output_dir=f"{tmp_path}/b", axis_max=5
    )
    assert (
        collect_metrics(result.headline_metrics) == EXPECTED_SUMMARY
        and not (tmp_path / "a").exists()
    )

    monkeypatch.chdir(tmp_path)
    main(["run"], spark)
    main(["inspect", f"{tmp_path}/a/accelerometer_validated/*.parquet"], spark)
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|out_of_range_rows|1|" in stdout and f"|ann|{BASE_EPOCH}|1.0|" in stdout


def test_output_preview_includes_all_columns(spark, small_dir):
    preview = get_all_queries()["stored_outputs_inspection"](
        spark, small_dir, limit=3
    ).collect()
    tables = ["accelerometer_validated", "curated", "customers_parsed"]
    assert sorted(row[:2] for row in preview) == [
        (name, n) for name in tables for n in (1, 2, 3)
    ]
    for table, _, row_json in preview:
        row = json.loads(row_json)
        assert list(row) == [
            column.split()[0] for column in OUTPUT_SCHEMAS[table].split(", ")
        ]
        if table == "accelerometer_validated":
            assert (
                datetime.fromisoformat(row["event_ts"]).timestamp()
                == row["event_epoch"]
            )


def test_cli_run_inspect_and_preview(spark, input_dir, tmp_path, capsys):
    options_file = tmp_path / "options"
    options_file.write_text("--axis-max=2\n--duplicate-keys=user,event_ts\n")
    main(["run", str(input_dir), str(tmp_path / "out"), f"@{options_file}"], spark)
    assert "|out_of_range_rows|1|" in capsys.readouterr().out.replace(" ", "")

    main(["inspect", f"{tmp_path}/out/curated/*.parquet"], spark)
    assert "|ann|Ann|1990-05-06|S1|" in capsys.readouterr().out.replace(" ", "")

    main(["preview", str(input_dir)], spark)
    assert format_device_time(BASE_EPOCH) in capsys.readouterr().out


def test_cli_runs_query_by_name(spark, small_dir, tmp_path, capsys):
    output_path = str(tmp_path / "sweep")
    main(["query", "range_limit_sweep", small_dir, "--output", output_path], spark)
    assert (
        "limit_g" in capsys.readouterr().out
        and spark.read.parquet(output_path).count() == 6
    )


def test_cli_rejects_invalid_settings(spark, input_dir, tmp_path):
    with pytest.raises(SystemExit):
        main(
            ["run", str(input_dir), str(tmp_path / "out"), "--device-zone=nowhere"],
            spark,
        )
    assert not (tmp_path / "out").exists()
