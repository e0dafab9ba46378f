import pytest

from rookmill.plans import indexing
from rookmill.plans.phrase_index import (
    build_phrase_index,
    find_phrases,
    open_phrase_index,
    update_phrase_index,
)
from rookmill.sources.tables import small_table
from tests.brute_force import text as plain
from tests.support import (
    assert_rows,
    make_documents_df,
    collect_sorted_rows,
    stopping_before_commit,
)

TEXTS = {
    1: "rook pawn king",
    2: "queen rook pawn",
    3: "rook the pawn",
    4: None,
    5: "pawn rook",
}


@pytest.fixture
def store(spark, tmp_path):
    index_store = open_phrase_index(spark, str(tmp_path))
    build_phrase_index(index_store, make_documents_df(spark, TEXTS))
    return index_store


def assert_phrase_search_matches_scan(store, texts, phrase="rook pawn"):
    reference_index = plain.Index(
        [{"id": doc_id, "content": text} for doc_id, text in texts.items()]
    )
    hits = reference_index.hits(phrase, dict.fromkeys(texts, 1.0), len(texts))
    expected = [
        (doc_id, score)
        for _, doc_id, score in hits
        if phrase in joined_tokens(texts[doc_id])
    ]
    assert expected
    assert_rows(find_phrases(store, phrase).select("doc_id", "score"), expected)


def joined_tokens(text):
    return " ".join(plain.tokens(text))


@pytest.mark.parametrize("fold_share", [0, 100], ids=["folded", "kept as changes"])
def test_incremental_update_matches_rebuild_without_rewriting_postings(
    spark, store, monkeypatch, fold_share
):
    monkeypatch.setattr(indexing, "FOLD_ABOVE_SHARE", fold_share)
    old_files = set(store.read("postings").inputFiles())
    upserted_texts = {
        1: "pawn king",
        4: "knight rook pawn",
        6: "rook pawn rook pawn",
        7: "",
    }
    deleted_ids = small_table(spark, [(2,), (2,), (99,), (None,)], "id bigint")
    for _ in range(2):
        update_phrase_index(
            store, make_documents_df(spark, upserted_texts), deleted_ids
        )

    assert old_files < set(store.read("postings").inputFiles())
    doc_freqs = dict(collect_sorted_rows(indexing.read_word_stats(store.snapshot())))
    assert doc_freqs == {"rook": 4, "pawn": 5, "king": 1, "knight": 1}
    assert_phrase_search_matches_scan(
        store, {3: TEXTS[3], 5: TEXTS[5], **upserted_texts}
    )


def test_aborted_update_has_no_effect_and_rebuild_overwrites_index(spark, store):
    with stopping_before_commit():
        update_phrase_index(store, make_documents_df(spark, {1: "king"}))
    assert_phrase_search_matches_scan(store, TEXTS)
    build_phrase_index(store, make_documents_df(spark, {8: "rook pawn"}))
    assert_phrase_search_matches_scan(store, {8: "rook pawn"})
