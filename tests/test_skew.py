"""Test join and ordering operators on skewed data, where one key has at least a third of the rows."""

import re

import pytest
from pyspark.sql import functions as F

from rookmill.operators import ordering
from rookmill.operators.joins import anti_join, lookup, salted_join
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows, settings

SIZE = 30_000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Lower Spark's size thresholds so that small tables get the same query plans as large ones."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def skewed(spark):
    return spark.range(SIZE, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def get_skewed_key(row_id):
    return 0 if row_id % 3 == 0 else row_id


def test_lookup_uses_skew_join_between_aggregations_on_join_key(skewed):
    counts_df = skewed.groupBy("key").agg(F.count("*").alias("size"))
    result_df = (
        lookup(skewed, counts_df, "key").groupBy("key").agg(F.max("size"), F.max("id"))
    )
    assert collect_sorted_rows(result_df)[:2] == [(0, SIZE // 3, SIZE - 3), (1, 1, 1)]
    assert "Join(skew=true)" in get_physical_plan(result_df)


def test_anti_join_with_small_input_does_not_shuffle_large_table(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        unmatched_df = anti_join(spark.range(2_000_000), spark.range(-2, 3), ["id"])
        assert collect_sorted_rows(unmatched_df) == [(-2,), (-1,)]
    assert re.search(
        r"BroadcastHashJoin .* LeftSemi.*\n.*Range \(0, 2000000",
        get_physical_plan(unmatched_df),
    )


def test_salted_join_balances_hot_key_without_losing_rows(skewed):
    left_df = skewed.filter("id < 1500").toDF("a", "key")
    right_df = skewed.filter("id < 900").toDF("b", "key")
    joined_df = salted_join(left_df, right_df, ["key"], tile_side=20)
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 500 * 300 + 600
    assert max(partition_sizes) < 2.5 * sum(partition_sizes) / 32


def test_row_numbers_are_consecutive_across_range_partitions(skewed):
    numbered_df = ordering.with_row_number(
        skewed, [F.desc("key"), "id"], "number", start=5
    )
    expected = enumerate(sorted(range(SIZE), key=lambda n: (-get_skewed_key(n), n)), 5)
    assert_rows(numbered_df.select("number", "id"), expected)
    assert len(numbered_df.inputFiles()) > 16


def test_tied_rows_have_same_rank(skewed):
    ranks = dict(
        ordering.with_rank(skewed, -F.col("key"), "place").drop("key").collect()
    )
    assert [ranks[n] for n in range(5)] == [
        1,
        SIZE // 3 + 1,
        SIZE // 3 + 2,
        1,
        SIZE // 3 + 3,
    ]


@pytest.mark.parametrize("k", [3, 5000])
def test_top_k_handles_hot_key(skewed, k):
    top_df = ordering.top_k(skewed, "key", [F.desc("id")], k, "place")
    hot_key_rows = [(SIZE - 3 * rank, 0, rank) for rank in range(1, k + 1)]
    assert_rows(top_df, hot_key_rows + [(n, n, 1) for n in range(SIZE) if n % 3])
    assert "Window " not in get_physical_plan(
        top_df
    ) or f"{k}, Partial" in get_physical_plan(top_df)
