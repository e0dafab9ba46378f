"""Check that every query on empty tables returns no rows, or zero counts for fixed-size results."""

import pytest

from rookmill.queries.catalog import discover_queries
from rookmill.sources.schemas import INPUT_TABLES
from rookmill.sources.tables import table_path
from tests.support import table

MATRICES = ("dense_a", "dense_b", "sparse_a", "sparse_b", "tall", "small")
FIXED_ROW_COUNTS = {
    "approx_vocabulary_size": 3,
    "corpus_readiness": 1,
    "corpus_stats": 1,
    "matrix_multiply_job": 4,
    "matrix_shape_check": 36,
    "ols_normal_equations": 72,
    "search_engine_restart": 4,
    "time_forfeit_model": 5,
    "upset_counts_sampled": 4,
    "upset_significance": 1,
    "upset_summary_job": 1,
    "upsets_by_rating_gap": 17,
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name in INPUT_TABLES:
        rows = (
            [(matrix, 2, 2) for matrix in MATRICES] if name == "matrix_shapes" else []
        )
        table(spark, name, rows).write.parquet(table_path(data_dir, name))
    return data_dir


@pytest.mark.parametrize("name", discover_queries())
def test_query_on_empty_tables(spark, empty_dir, name):
    result = discover_queries()[name](spark, empty_dir).drop("i", "k")
    rows = result.collect()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    count_columns = [
        column for column, data_type in result.dtypes if data_type == "bigint"
    ]
    assert all(row[column] == 0 for row in rows for column in count_columns)
