"""Check that salting redistributes skewed data across partitions without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from stridesieve.operators.alignment import match_exactly
from stridesieve.operators.skew import (
    DeferredDedup,
    detect_hot_keys,
    lookup_join,
    flag_first_per_key,
)
from tests.compare import assert_results_equal
from tests.frames import BASE_EPOCH, format_device_time, configured, get_physical_plan

NUM_ROWS = 60_000
NUM_PARTITIONS = 16


@pytest.fixture(autouse=True)
def many_partitions(spark, no_broadcast):
    spark_conf = {
        "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, spark_conf):
        yield


@pytest.fixture
def facts(spark):
    """Return a skewed fact table with some null keys.

    A third of the rows are duplicates of one row, and another third share its hot key.
    """
    return spark.range(NUM_ROWS, numPartitions=24).selectExpr(
        "CASE WHEN id % 3 < 2 THEN 0 WHEN id % 100 > 0 THEN id % 1000 END AS key",
        "if(id % 3 = 0, 0, id DIV 4) AS time",
        "if(id % 3 = 0, 0, id % 7) AS value",
        "1L AS copies",
    )


@pytest.fixture
def lookup(spark):
    return spark.range(1200).selectExpr("id % 900 AS key", "id AS detail")


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(facts, lookup, how):
    salted_df = lookup_join(facts, lookup, on=["key"], how=how)
    unsalted_df = facts.join(lookup, "key", how)
    assert_results_equal(salted_df, unsalted_df)
    assert (
        max_partition_fraction(unsalted_df) > 0.6
        and max_partition_fraction(salted_df) < 0.2
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_rows_are_deduplicated_during_join_shuffle(facts, lookup, how):
    deferred_dedup = DeferredDedup(
        facts, ["time", "key"], order=["value"], counts=["copies"]
    )
    joined_df = lookup_join(deferred_dedup, lookup, on=["key"], how=how)
    deduplicated_df = facts.groupBy("key", "time").agg(
        F.min("value").alias("value"), count("*").alias("copies")
    )
    assert_results_equal(joined_df, deduplicated_df.join(lookup, "key", how))
    assert max_partition_fraction(joined_df) < 0.2


def test_join_keys_match_across_integer_widths(facts, lookup):
    int_lookup_df = lookup.withColumn("key", col("key").cast("int"))
    assert_results_equal(
        lookup_join(facts, int_lookup_df, on=["key"]), facts.join(int_lookup_df, "key")
    )


def test_one_row_per_key_is_flagged_first(facts):
    flagged_df = flag_first_per_key(facts, ["key"], ["value"])
    assert_results_equal(flagged_df.drop("is_first"), facts)
    first_rows_df = flagged_df.filter("is_first").select("key", "value")
    assert_results_equal(
        first_rows_df, facts.groupBy("key").agg(F.min("value").alias("value"))
    )
    assert max_partition_fraction(flagged_df.filter("NOT is_first")) < 0.2


def test_only_keys_exceeding_salt_bucket_size_are_hot(facts):
    hot_keys, hot_composite_keys = detect_hot_keys(
        facts.filter("time > 0"), ["key"], ["key", "time"]
    )
    assert hot_keys.count() == 1 and hot_composite_keys is None


def test_hot_key_confined_to_one_file_is_detected(spark, tmp_path):
    spark.range(NUM_ROWS, numPartitions=40).write.mode("append").parquet(str(tmp_path))
    skewed_df = spark.range(NUM_ROWS // 4, numPartitions=1).selectExpr("-1L AS id")
    skewed_df.write.mode("append").parquet(str(tmp_path))
    (hot_keys,) = detect_hot_keys(spark.read.parquet(str(tmp_path)), ["id"])
    assert hot_keys.count() == 1


def test_exact_match_distributes_duplicate_readings_across_partitions(spark):
    duplicate_readings_df = spark.range(NUM_ROWS, numPartitions=24).selectExpr(
        f"'{format_device_time(BASE_EPOCH)}' AS sensor_reading_time",
        "'S1' AS serial_number",
        "7 AS distance_from_object",
    )
    events_df = spark.range(BASE_EPOCH, BASE_EPOCH + 5).selectExpr(
        "id AS event_epoch", "'S1' AS serial_number"
    )
    matched_df = match_exactly(events_df, duplicate_readings_df)
    assert matched_df.count() == NUM_ROWS and max_partition_fraction(matched_df) < 0.3


def test_lookup_is_broadcast_only_within_size_threshold(spark, facts, lookup):
    for threshold, expect_shuffle in (("10m", False), ("1k", True)):
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            plan = get_physical_plan(lookup_join(facts, lookup, on=["key"]))
            assert ("SortMergeJoin" in plan) == expect_shuffle
