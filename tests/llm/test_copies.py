from collections import Counter

import pytest
from pyspark.sql import functions as F

from rookmill.llm import copies
from rookmill.llm.exact_dedup import find_exact_duplicates
from rookmill.llm.mixing import mix_sources
from rookmill.llm.selection import resample_documents
from rookmill.sources.tables import small_table
from tests.llm.samples import documents
from tests.support import assert_rows

SKEWED_ROWS = [(None, "same row", "s")] * 900 + [
    (n, f"row {n}", "s") for n in range(100)
]


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(copies, "COPIES_PER_BLOCK", 10)


@pytest.fixture
def hot_table(spark):
    return documents(spark, SKEWED_ROWS, ", source string")


def collect_and_assert_no_skew(df) -> list:
    """Collect ``df`` and assert that each partition holds under half of the null-ID rows."""
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    partition_counts = Counter(row.task for row in rows if row.doc_id is None)
    assert max(partition_counts.values()) < partition_counts.total() / 2
    return rows


def test_replicated_rows_are_numbered_across_block_boundaries(spark):
    counts = [1, 9, 10, 11, 20, 21, 95]
    counts_df = small_table(spark, [(count,) for count in counts], "rows bigint")
    expected = [(count, n + 1) for count in counts for n in range(count)]
    assert_rows(copies.replicate_rows(counts_df, "rows", "row"), expected)


def test_exact_dedup_distributes_hot_key_across_partitions(hot_table):
    hot_key_rows = [
        row
        for row in collect_and_assert_no_skew(find_exact_duplicates(hot_table))
        if row.doc_id is None
    ]
    assert Counter((row.group_size, row.kept) for row in hot_key_rows) == {
        (900, True): 1,
        (900, False): 899,
    }


def test_budget_cutoff_can_fall_within_duplicate_group(hot_table):
    mix_df = mix_sources(hot_table, F.lit(1), total_share=1.5, max_epochs=2)
    mix_rows = collect_and_assert_no_skew(mix_df)
    assert Counter(row.times for row in mix_rows) == {1: 500, 2: 500}
    assert {(row.source_size, row.target) for row in mix_rows} == {(2000, 3000.0)}
    assert (
        len(
            collect_and_assert_no_skew(
                resample_documents(hot_table, mix_df, also_by=["source"])
            )
        )
        == 1500
    )
