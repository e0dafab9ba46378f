"""Explicit schemas for the input tables. Schema inference is never used."""

GAMES = """
    event string, white string, black string, result string, utcdate string, utctime string,
    white_elo int, black_elo int, white_rating_diff int, black_rating_diff int,
    eco string, opening string, time_control string, termination string, an string
"""
DOCUMENTS = "id bigint, url string, title string, content string, pagerank double, indexed boolean"
LINKS = "source_id bigint, target_id bigint"
FETCHES = (
    "fetch_id bigint, url string, fetched_at timestamp, http_status int, html string"
)
SEARCH_REQUESTS = """
    query_id bigint, asked_at timestamp, query_text string, search_method string, top_k int
"""

INPUT_TABLES = {
    "games": GAMES,
    "game_lines": "file_path string, line_no bigint, line_text string",
    "page_fetches": FETCHES,
    "pages": "page_id bigint, url string, html string",
    "start_urls": "url string",
    "corpus_docs": DOCUMENTS,
    "doc_links": LINKS,
    "rank_updates": "update_id bigint, doc_id bigint, pagerank double",
    "doc_requests": "request_id bigint, doc_id bigint",
    "search_log": SEARCH_REQUESTS,
    "matrix_shapes": "matrix_name string, n_rows bigint, n_cols bigint",
    "matrix_cells": "matrix_name string, i bigint, j bigint, v double",
    "observations": """
        obs_id bigint, batch_id bigint, x1 double, x2 double, x3 double, x4 double,
        x5 double, x6 double, x7 double, x8 double, y double
    """,
}
