"""Compare queries with hand-computed results on tiny tables. All rows are synthetic."""

from datetime import datetime
from math import log

import pytest

from rookmill.queries.catalog import discover_queries
from rookmill.sources.tables import table_path
from tests.support import assert_rows, table

DAY_1 = datetime(2025, 1, 1)
DAY_2 = datetime(2025, 1, 2)


def make_game_row(event, white_elo, termination):
    return (
        event,
        "w",
        "b",
        "1-0",
        "d",
        "t",
        white_elo,
        1400,
        1,
        1,
        None,
        "o",
        "-",
        termination,
        "",
    )


def make_csv_line(*args):
    return ",".join(str(field) for field in make_game_row(*args))


TABLES = {
    "games": [
        make_game_row(" Blitz ", 1099, "Time forfeit"),
        make_game_row("Blitz", 1100, "Normal"),
        make_game_row("", 1400, ""),
    ],
    "game_lines": [
        ("a.csv", 1, "header"),
        ("a.csv", 2, make_csv_line("e", 1000, "Time out")),
        ("a.csv", 3, make_csv_line("e", "?", "Time forfeit")),
        ("a.txt", 2, make_csv_line("e", 1000, "Normal")),
    ],
    "matrix_shapes": [("a", 1, 2), ("b", 2, 2)],
    "matrix_cells": [("a", 0, 1, 2.0)] * 2
    + [("a", 1, 0, 1.0), ("b", 1, 0, 3.0), ("b", 1, 1, 4.0)],
    "observations": [
        (1, 1, 2, *[0] * 7, 5),
        (2, 1, 3, *[0] * 7, 7),
        (3, 1, 9, *[0] * 7, None),
    ],
    "corpus_docs": [
        (1, "https://a.test/1", "One", "rook rook pawn", 0.1, True),
        (2, "https://a.test/2", None, "rook", 0.01, False),
        (3, "https://b.test/3", "Three", None, 1.0, True),
    ],
    "doc_links": [(1, 1), (1, 2), (1, 9), (3, 1)],
    "doc_requests": [(1, 1), (1, 1), (2, None), (3, 9)],
    "search_log": [(1, DAY_1, "Rook the king rook", None, 5)] * 2
    + [(2, DAY_2, "king", None, 5)],
}

ROOK, PAWN = log(4 / 3) + 1, log(4 / 2) + 1
FIRST_BATCH_IDF = log(3 / 2) + 1
EXPECTED = {
    "upset_readings_compare": [
        ("a.csv", "total_games", 1, 2, 1),
        ("a.csv", "total_time_forfeit", 0, 1, 1),
        ("a.csv", "upset_total", 1, 1, 0),
        ("a.csv", "upset_time_forfeit", 0, 1, 1),
    ],
    "upsets_by_segment": [
        ("event", "Blitz", 2, 1, 1, 1, 2.0),
        ("event", "(none)", 1, 0, 0, 0, 0.0),
        ("time_control", "-", 3, 1, 1, 1, 3.0),
        ("eco", "(none)", 3, 1, 1, 1, 3.0),
    ],
    "upsets_by_rating_gap": [
        *((gap, 2, 1, 1.5) for gap in range(0, 300, 50)),
        (300, 1, 1, 3.0),
        *((gap, 0, 0, 0.0) for gap in range(350, 850, 50)),
    ],
    "matrix_shape_check": [
        ("a", "a", False, 1, 1, None),
        ("a", "b", True, 1, 0, 2),
        ("b", "a", False, 0, 1, None),
        ("b", "b", True, 0, 0, 2),
    ],
    "ols_normal_equations": [
        (
            (row, column, {0: [2.0, 5.0], 1: [5.0, 13.0], 8: [12.0, 31.0]}[column][row])
            if row < 2 and column in (0, 1, 8)
            else (row, column, 0.0)
        )
        for row in range(8)
        for column in range(9)
    ],
    "document_lookup": [(1, 1, "https://a.test/1", "One", 0.1)],
    "document_keywords": [
        (1, 1, "rook", 2 / 3 * ROOK),
        (1, 2, "pawn", PAWN / 3),
        (2, 1, "rook", ROOK),
    ],
    "index_weight_drift": [
        ("rook", 1, 2, 1 - 1 / ROOK),
        ("pawn", 1, 1, 1 - FIRST_BATCH_IDF / PAWN),
    ],
    "query_term_lookup": [(1, 1, "rook", 2), (1, 3, "rook", 2)],
    "search_unknown_words": [("king", 2, 1, DAY_2)],
    "search_candidates": [("Rook the king rook", 1, 1), ("Rook the king rook", 2, 1)],
    "search_weight_sum": [(1, 1, 2, ROOK), (1, 2, 1, 2 / 3 * ROOK)],
    "search_pagerank_effect": [
        (1, 1, 4 / 3 * ROOK**2, 0.7 * 4 / 3 * ROOK**2 + 3, 2, 1),
        (1, 2, 2 * ROOK**2, 0.7 * 2 * ROOK**2 + 0.3, 1, 2),
    ],
    "links_outgoing": [(1, 1), (1, 2), (1, 9)],
    "links_incoming": [(1, 1), (1, 3), (9, 1)],
    "graph_adjacency": [(1, [1, 2], 2, 2), (2, [], 0, 1), (3, [1], 1, 0)],
    "host_link_summary": [("a.test", 2, 2, 0, 1, 1), ("b.test", 1, 0, 1, 0, 0)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("by-hand"))
    for name, rows in TABLES.items():
        table(spark, name, rows).coalesce(1).write.parquet(table_path(path, name))
    return path


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(spark, folder, name):
    assert_rows(discover_queries()[name](spark, folder), EXPECTED[name])
