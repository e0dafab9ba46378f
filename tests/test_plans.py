"""Tests for physical plan properties that determine job performance on large tables."""

import re
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from rookmill.operators import partitioning
from rookmill.operators.regression import RegressionDesign
from rookmill.plans import indexing, search_engine
from rookmill.queries import games, index, linear_algebra, search, web
from rookmill.sources.corpus import create_scratch_corpus
from rookmill.sources.tables import read_table
from tests.support import get_physical_plan, started_jobs


@pytest.fixture
def plan(spark, data_dir, monkeypatch):
    """Return a function that gets a query's physical plan with small-input repartitioning disabled."""
    monkeypatch.setattr(partitioning, "SPREAD_BELOW_BYTES_PER_CORE", 0)
    return lambda query: get_physical_plan(query(spark, data_dir))


def test_upset_summary_scans_once_and_prunes_columns(plan):
    physical_plan = plan(games.upset_summary_job)
    assert physical_plan.count("FileScan") == 1
    assert (
        "struct<result:string,white_elo:int,black_elo:int,termination:string>"
        in physical_plan
    )


def test_term_frequency_avoids_shuffle_and_tokenizes_once(plan):
    physical_plan = plan(index.term_frequency)
    assert "Exchange" not in physical_plan
    assert physical_plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize("query", [web.page_links, web.url_normalize, web.dead_links])
def test_pages_are_parsed_once(plan, query):
    assert plan(query).count("EvalPython") == 1


def test_tall_matrix_multiply_uses_one_shuffle_and_no_join(plan):
    physical_plan = plan(linear_algebra.matrix_multiply_tall)
    assert physical_plan.count("Exchange") == 1 and "Join" not in physical_plan
    assert "PushedFilters: [IsNotNull(matrix_name)" in physical_plan


def test_search_pushes_word_filter_down_to_sorted_postings(spark, data_dir):
    corpus = create_scratch_corpus(spark, data_dir)
    indexing.build_index(corpus)
    for file in corpus.read("postings").inputFiles():
        words = pq.read_table(urlsplit(file).path)["word"].to_pylist()
        assert words == sorted(words)

    scans = get_physical_plan(search_engine.search_corpus(corpus, "pawn rook")).split(
        "FileScan"
    )
    (postings_scan,) = [
        scan for scan in scans[1:] if scan.startswith(" parquet [doc_id")
    ]
    assert "PushedFilters: [In(word, [pawn,rook])" in postings_scan


def test_corpus_build_and_search_stay_under_spark_job_limit(spark, data_dir):
    with started_jobs(spark) as jobs:
        assert search.search_engine_job(spark, data_dir).collect()
    assert len(jobs) < 60


@pytest.mark.parametrize("by", [[], ["batch_id"]])
def test_regression_aggregation_uses_whole_stage_codegen(spark, data_dir, by):
    design = RegressionDesign([f"x{n}" for n in range(1, 9)], "y")
    with design.sums(read_table(spark, data_dir, "observations"), *by) as sums_df:
        sums_df.collect()
    assert len(re.findall(r"\*\(\d\) HashAggregate", get_physical_plan(sums_df))) == 2
    assert spark.conf.get("spark.sql.codegen.maxFields") == "100"
