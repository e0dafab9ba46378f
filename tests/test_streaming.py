"""Test each streaming query with two input batches and two injected failures.

One failure occurs before a micro-batch is committed to the store. The other occurs after the store
commit but before Spark records it in the checkpoint, so Spark replays the micro-batch.
"""

from datetime import UTC, datetime
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from rookmill.operators import tfidf
from rookmill.plans import indexing
from rookmill.sources import filesystem
from rookmill.sources.corpus import add_documents, read_all_texts, open_corpus
from rookmill.sources.tables import stream_with_schema
from rookmill.streaming import corpus, games, regression, search
from tests.brute_force import regression as plain_regression
from tests.brute_force import text as plain_text
from tests.support import (
    assert_rows,
    make_documents_df,
    make_fetch_row,
    collect_sorted_rows,
    stopping_before_commit,
    table,
)


@pytest.fixture
def feed(spark, tmp_path):
    original_publish = filesystem.publish_text

    def publish_then_fail(*args):
        original_publish(*args)
        raise InterruptedError("stopped on purpose")

    def run_with_failures(table_name, start_query, first_batch, second_batch):
        input_dir = str(tmp_path / "input")

        def process_available():
            start_query(
                stream_with_schema(spark, input_dir, table_name)
            ).awaitTermination()

        table(spark, table_name, first_batch).write.parquet(input_dir)
        with patch.object(filesystem, "publish_text", publish_then_fail):
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                process_available()
        table(spark, table_name, second_batch).write.parquet(input_dir, mode="append")
        with stopping_before_commit():
            process_available()
        process_available()

    return run_with_failures


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "store")


def test_counters(spark, feed, path):
    upset = "e,w,b,1-0,d,t,1000,1400,1,1,A00,o,60+0,Normal,m"
    first_batch = [
        ("a.csv", 1, upset),
        ("a.csv", 3, upset),
        ("a.txt", 2, upset),
        ("a.csv", 4, '"broken'),
    ]
    store = games.open_game_counts(spark, path)
    feed(
        "game_lines",
        lambda s: games.follow_export_lines(s, store),
        first_batch,
        [("a.csv", 2, upset)],
    )
    assert collect_sorted_rows(store.read("counters")) == [
        ("total_games", 2),
        ("upset_total", 2),
    ]


def test_resuming_without_checkpoint_raises(spark, tmp_path, path):
    store = games.open_game_counts(spark, path)
    with store.change() as change:
        change.notes["last batch of hours"] = 4
    with pytest.raises(RuntimeError, match="cannot resume"):
        games.follow_games(stream_with_schema(spark, str(tmp_path), "games"), store)


def test_late_games_are_aggregated_by_event_time(spark, feed, path):
    def make_game(day, time, termination="Normal"):
        return (
            "e",
            "w",
            "b",
            "1-0",
            day,
            time,
            1000,
            1400,
            1,
            1,
            "A00",
            "o",
            "-",
            termination,
            "",
        )

    first_batch = [
        make_game("2024.01.01", "10:00:00"),
        make_game("2025.06.01", "00:30:00"),
        make_game(None, "10:00:00"),
    ]
    second_batch = [
        make_game("2024.01.01", "10:59:59", "Time forfeit"),
        make_game("2024.01.01", "25:00:00"),
    ]
    store = games.open_game_counts(spark, path)
    feed(
        "games",
        lambda stream: games.follow_games(stream, store),
        first_batch,
        second_batch,
    )
    early_hour = datetime(2024, 1, 1, 10, tzinfo=UTC)
    recent_hour = datetime(2025, 6, 1, tzinfo=UTC)
    assert_rows(
        store.read("hours"), [(early_hour, 2, 1, 2, 1), (recent_hour, 1, 0, 1, 0)]
    )
    assert store.read("untimed_games").count() == 2


def test_earlier_fetch_replaces_text_and_preserves_id(spark, feed, path):
    store = open_corpus(spark, path)
    with store.change() as change:
        add_documents(change, make_documents_df(spark, {7: "untouched"}))
    first_batch = [
        make_fetch_row(5, "a", text="late"),
        make_fetch_row(6, "b", text="kept"),
        make_fetch_row(4, "7", text="no"),
    ]
    second_batch = [
        make_fetch_row(2, "a", text="early"),
        make_fetch_row(9, "b"),
        make_fetch_row(1, "b", status=404),
        make_fetch_row(3, "c"),
    ]
    feed(
        "page_fetches",
        lambda stream: corpus.follow_fetches(stream, store),
        first_batch,
        second_batch + first_batch,
    )
    texts_df = read_all_texts(store.snapshot())
    assert collect_sorted_rows(texts_df) == [
        (7, "untouched"),
        (8, "early"),
        (9, "kept"),
        (10, ""),
    ]
    assert collect_sorted_rows(store.read("streamed_pages").drop("url")) == [
        (8, 2),
        (9, 6),
        (10, 3),
    ]


def test_links_stay_unresolved_until_target_is_fetched(spark, feed, path):
    first_batch = [
        make_fetch_row(1, "a", "a", "b", "c"),
        make_fetch_row(2, "c", status=404),
    ]
    second_batch = [
        make_fetch_row(3, "b", "a"),
        make_fetch_row(4, "a/", "a"),
        make_fetch_row(3, "b", "a"),
    ]
    store = corpus.open_link_graph(spark, path)
    feed(
        "page_fetches",
        lambda stream: corpus.follow_links(stream, store),
        first_batch,
        second_batch,
    )
    assert [a[-1] + b[-1] for a, b in collect_sorted_rows(store.read("edges"))] == [
        "aa",
        "ab",
        "ba",
    ]
    assert [
        a[-1] + b[-1] for a, b in collect_sorted_rows(store.read("unresolved"))
    ] == ["ac"]


def test_incremental_index_weights_match_full_rebuild(spark, feed, path):
    first_texts = {5: "rook pawn pawn", 6: None, 7: "old text"}
    second_texts = {1: "rook king", 7: "new text"}
    batches = [
        make_documents_df(spark, texts).collect()
        for texts in (first_texts, second_texts)
    ]
    store = open_corpus(spark, path)
    feed("corpus_docs", lambda stream: corpus.follow_documents(stream, store), *batches)
    reference_index = plain_text.Index(
        [{"id": n, "content": text} for n, text in (first_texts | second_texts).items()]
    )
    postings_df = indexing.read_index(store.snapshot()).weighted()
    assert_rows(
        postings_df.select("doc_id", "word", "df", "weight"), reference_index.postings()
    )


def test_search_requests_are_processed_exactly_once(spark, feed, path):
    documents_df = make_documents_df(spark, {1: "rook", 2: "rook pawn"})
    index = tfidf.index_documents(documents_df)
    requested_at = datetime(2025, 1, 1)
    first_batch = [(1, requested_at, "rook", None, 5)] * 2 + [
        (2, requested_at, "rook", "guess", 5)
    ]
    second_batch = [*first_batch, (0, requested_at, "pawn", None, None)]
    store = search.open_results_store(spark, path)
    feed(
        "search_log",
        lambda s: search.start_search_stream(s, index, documents_df, store),
        first_batch,
        second_batch,
    )
    assert collect_sorted_rows(store.read("hits").drop("score")) == [
        (0, 1, 2),
        (1, 1, 1),
        (1, 2, 2),
    ]
    assert collect_sorted_rows(store.read("rejected_requests").select("query_id")) == [
        (2,)
    ]


def test_model_fits_all_rows_with_fixed_size_state(spark, feed, path):
    values = np.random.default_rng(1).normal(size=(40, 9))
    rows = [(key, 1, *row) for key, row in enumerate(values.tolist())]
    store = regression.open_model_store(spark, path)

    def start_query(stream):
        return regression.start_regression_stream(stream, ["x1", "x2"], "y", store)

    feed("observations", start_query, rows[:15] + [(99, 1, *[None] * 9)], rows[15:])
    coefs = plain_regression.fit_least_squares(np.c_[np.ones(40), values[:, [0, 1, 8]]])
    assert_rows(
        store.read("model").drop("term"), [(idx, 40, c) for idx, c in enumerate(coefs)]
    )
    assert len(store.snapshot().notes["sums"]) == 10


def test_model_stays_accurate_when_first_batch_has_no_valid_rows(spark, feed, path):
    features = (np.random.default_rng(2).normal(size=(300, 2)) + [1e7, 0]).tolist()
    rows = [
        (key, 2, a, b, *[None] * 6, 3 * a - b) for key, (a, b) in enumerate(features)
    ]
    store = regression.open_model_store(spark, path)

    def start_query(stream):
        return regression.start_regression_stream(stream, ["x1", "x2"], "y", store)

    feed("observations", start_query, [(-1, 1, *[None] * 9)], rows)
    assert_rows(
        store.read("model").filter("idx > 0").select("coef"), [(3.0,), (-1.0,)], 1e-6
    )
