"""Helpers shared by the tests."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from rookmill.sources import filesystem, scratch
from rookmill.sources.schemas import INPUT_TABLES
from rookmill.sources.tables import small_table, table_path


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the named input table."""
    return small_table(spark, rows, INPUT_TABLES[name])


def make_documents_df(
    spark: SparkSession, text_by_id: dict[int, str | None], **values
) -> DataFrame:
    """Create a ``corpus_docs`` DataFrame. ``values`` maps column names to overrides keyed by id."""
    ranks = values.get("pagerank", {})
    indexed = values.get("indexed", {})
    rows = [
        (
            doc_id,
            f"https://e.test/{doc_id}",
            f"T{doc_id}",
            text,
            ranks.get(doc_id, 1.0),
            indexed.get(doc_id, False),
        )
        for doc_id, text in text_by_id.items()
    ]
    return table(spark, "corpus_docs", rows)


def make_fetch_row(
    fetch_id: int, path: str, *targets: str, text="", status: int | None = 200
) -> tuple:
    """Build a ``page_fetches`` row for an ``e.test`` page linking to paths on the same host."""
    anchors = "".join(f'<a href="/{target}"></a>' for target in targets)
    html = f"<title>{path}</title><body>{text}{anchors}</body>"
    return fetch_id, f"https://e.test/{path}", datetime(2025, 1, 1), status, html


@contextmanager
def stopping_before_commit(number: int = 1):
    """Inject a failure just before the ``number``-th store commit and expect the block to raise."""
    commit_counter = count(1)
    original_publish = filesystem.publish_text

    def publish_or_fail(*args) -> None:
        if next(commit_counter) == number:
            raise InterruptedError("stopped on purpose")
        original_publish(*args)

    with patch.object(filesystem, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


@contextmanager
def saved_tables():
    """Capture the scratch tables saved inside the block, grouped by label."""
    tables_by_label = defaultdict(list)
    original_save = scratch.save

    def save_and_record(df: DataFrame, label: str, **options: str) -> DataFrame:
        tables_by_label[label].append(original_save(df, label, **options))
        return tables_by_label[label][-1]

    with patch.object(scratch, "save", save_and_record):
        yield tables_by_label


@contextmanager
def started_jobs(spark: SparkSession):
    """Capture the ids of Spark jobs started inside the block. The list is populated on exit."""
    sc = spark.sparkContext
    group_id = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows output by its scans. The plan must have no shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).longMetric("numOutputRows").value() for n in range(scans.size())
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return _sort_rows(df.collect())


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats with relative ``tolerance``."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same schema and rows as the SQL result, which must be non-empty."""
    expected = run_sql(data_dir, sql)
    assert expected.num_rows, "the comparison would be empty"
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_rows(df, zip(*(column.to_pylist() for column in expected.columns)))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Override Spark session config inside the block and restore it on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``df.collect()``, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float values first so that floating-point error can't change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [value for value in row if not isinstance(value, float | None)]
        null_flags = [value is None for value in row]
        return (
            null_flags,
            exact_values,
            [value for value in row if isinstance(value, float)],
        )

    tz_aware_rows = (
        tuple(v.astimezone() if isinstance(v, datetime) else v for v in row)
        for row in rows
    )
    return sorted(tz_aware_rows, key=sort_key)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected
