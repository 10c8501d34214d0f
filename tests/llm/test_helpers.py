import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, xxhash64

from stridesieve.llm import joins
from stridesieve.llm.ranking import among_smallest_hashes, top_k_by_weight
from tests.frames import configured


@pytest.mark.parametrize("limit", [1, 70, 5000])
def test_top_k_by_weight_matches_full_sort(spark, limit):
    df = spark.range(1000).withColumn("n", col("id") % 37 + 1)
    expected_df = df.orderBy(desc("n"), "id").limit(limit)
    assert top_k_by_weight(df, col("n"), limit, "id").collect() == expected_df.collect()


def test_hash_threshold_sample_size_is_within_bounds(spark):
    sampled_df = spark.range(100_000).filter(
        among_smallest_hashes(xxhash64("id"), 500, 100_000)
    )
    assert 500 < sampled_df.count() < 1500


@pytest.mark.parametrize("words, most_suspects", [(1 << 20, 1010), (4, 20_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_suspects
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        spark.range(20_000), spark.range(1000)
    )
    assert (
        candidates_df.filter("id < 1000").count()
        == 1000
        <= candidates_df.count()
        <= most_suspects
    )
    assert candidates_df.count() + unmatched_df.count() == 20_000


def test_non_broadcast_lookup_join_spreads_hot_key_across_partitions(
    spark, no_broadcast
):
    facts_df = spark.range(9000).selectExpr(
        "id AS doc_key", "if(id % 3 > 0, 0, id) AS key"
    )
    lookup_df = spark.range(6000).selectExpr("id AS key", "id + 1 AS detail")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(spark, {"spark.sql.shuffle.partitions": "16", **no_coalesce_conf}):
        joined_df = joins.join_lookup(facts_df, lookup_df, ["key"], "left")
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert len(rows) == 9000
    assert all(row.detail == (row.key + 1 if row.key < 6000 else None) for row in rows)
    assert len({row.task for row in rows if row.key == 0}) >= 8
