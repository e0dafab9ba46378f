"""Compare each query that has a SQL equivalent with DuckDB on the sample tables."""

import pytest

from rookmill.queries import (
    corpus,
    corpus_sql,
    games,
    games_sql,
    graph,
    graph_sql,
    index,
    index_sql,
    linear_algebra,
    linear_algebra_sql,
    search,
    search_sql,
    streams,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    games.upset_summary_job: games_sql.UPSET_SUMMARY,
    games.games_csv_valid_rows: games_sql.VALID_LINES,
    games.games_csv_rejected_rows: games_sql.REJECTED_LINES,
    games.game_flags: games_sql.GAME_FLAGS,
    games.upset_readings_compare: games_sql.PARSE_MODE_COMPARISON,
    games.upsets_by_segment: games_sql.UPSETS_BY_SEGMENT,
    games.upsets_by_rating_gap: games_sql.UPSETS_BY_RATING_GAP,
    games.upsets_by_day: games_sql.UPSETS_BY_DAY,
    games.player_upset_profile: games_sql.PLAYER_PROFILES,
    games.upset_significance: games_sql.UPSET_SIGNIFICANCE,
    linear_algebra.matrix_multiply_job: linear_algebra_sql.DENSE_PRODUCT,
    linear_algebra.matrix_multiply_sparse: linear_algebra_sql.SPARSE_PRODUCT,
    linear_algebra.matrix_multiply_tall: linear_algebra_sql.TALL_PRODUCT,
    linear_algebra.matrix_shape_check: linear_algebra_sql.SHAPE_CHECK,
    linear_algebra.ols_normal_equations: linear_algebra_sql.NORMAL_EQUATIONS,
    corpus.corpus_store: corpus_sql.LINKS_WITH_URLS,
    corpus.pagerank_write_back: corpus_sql.UPDATED_RANKS,
    corpus.documents_pending: corpus_sql.PENDING_DOCUMENTS,
    corpus.document_lookup: corpus_sql.REQUESTED_DOCUMENTS,
    corpus.top_pagerank: corpus_sql.TOP_RANKS,
    corpus.corpus_stats: corpus_sql.CORPUS_COUNTS,
    corpus.corpus_readiness: corpus_sql.READINESS,
    index.text_tokenize: index_sql.TOKENS,
    index.term_frequency: index_sql.TERM_FREQUENCIES,
    index.document_frequency: index_sql.DOCUMENT_FREQUENCIES,
    index.vocabulary_ids: index_sql.VOCABULARY,
    index.index_build_job: index_sql.FULL_INDEX,
    index.index_update_job: index_sql.BATCH_WEIGHTED_INDEX,
    index.index_weight_drift: index_sql.WEIGHT_DRIFT,
    index.index_reweight: index_sql.FULL_INDEX_WEIGHTS,
    index.document_keywords: index_sql.KEYWORDS,
    search.query_term_lookup: search_sql.RESOLVED_QUERY_TERMS,
    search.search_unknown_words: search_sql.UNKNOWN_WORDS,
    search.search_spelling_job: search_sql.SPELLING_SUGGESTIONS,
    search.search_candidates: search_sql.CANDIDATES,
    search.search_weight_sum: search_sql.WEIGHT_SUM_HITS,
    search.search_job: search_sql.BLENDED_HITS,
    search.search_pagerank_effect: search_sql.PAGERANK_EFFECT,
    graph.links_outgoing: graph_sql.OUTGOING_LINKS,
    graph.links_incoming: graph_sql.INCOMING_LINKS,
    graph.graph_adjacency: graph_sql.ADJACENCY,
    graph.host_link_summary: graph_sql.HOST_SUMMARY,
    graph.link_cocitation: graph_sql.COCITATIONS,
    graph.pagerank_step: graph_sql.PAGERANK_STEP,
    streams.stream_upset_counters: games_sql.UPSET_COUNTERS,
    streams.stream_upsets_hourly: games_sql.UPSETS_BY_HOUR,
    streams.stream_index_update: index_sql.FULL_INDEX_WEIGHTS,
    streams.stream_search: search_sql.BLENDED_SCORES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])
