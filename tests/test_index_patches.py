from pathlib import Path
from urllib.parse import urlsplit

import pytest

from rookmill.operators.documents import compute_corpus_statistics
from rookmill.plans import index_patches, indexing, recrawl
from rookmill.plans.index_patches import IndexPatch, apply_patch
from rookmill.sources.corpus import add_documents, read_all_texts, open_corpus
from rookmill.sources.tables import small_table
from tests.brute_force import text as plain
from tests.support import (
    assert_rows,
    make_documents_df,
    make_fetch_row,
    collect_sorted_rows,
    stopping_before_commit,
    table,
)

TEXTS = {
    1: "rook pawn",
    2: "king rook queen",
    3: "pawn pawn knight",
    4: None,
    5: "rook",
    6: "the",
}
POSTINGS_SCHEMA = "doc_id bigint, word string, new_tf double"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    store = open_corpus(spark, str(tmp_path_factory.mktemp("corpus")))
    with store.change() as txn:
        add_documents(txn, make_documents_df(spark, TEXTS))
    indexing.build_index(store)
    for file in read_all_texts(store.snapshot()).inputFiles():
        Path(urlsplit(file).path).write_bytes(
            b"spoiled on purpose, so that reading fails"
        )
    return store.snapshot()


@pytest.fixture
def copy(corpus, tmp_path):
    return index_patches.copy_index(corpus, str(tmp_path / "copy"))


def assert_index_matches_texts(store, texts):
    postings = indexing.read_index(store.snapshot()).weighted()
    reference_index = plain.Index(
        [{"id": doc_id, "content": text} for doc_id, text in texts.items()]
    )
    assert_rows(
        postings.select("doc_id", "word", "df", "weight"), reference_index.postings()
    )


def test_recrawl_patch_updates_index_copy_atomically_and_idempotently(
    spark, corpus, copy, tmp_path
):
    fetch_rows = [
        make_fetch_row(1, "1", text="pawn rook pawn rook"),
        make_fetch_row(2, "2", text="rook king bishop"),
    ]
    fetch_rows += [
        make_fetch_row(3, "3", status=404),
        make_fetch_row(4, "4", text="pawn"),
        make_fetch_row(5, "6", status=410),
    ]
    original_patch = recrawl.make_recrawl_patch(
        corpus, table(spark, "page_fetches", fetch_rows)
    )
    index_patches.write_patch(original_patch, str(tmp_path / "patch"))
    patch = index_patches.read_patch(spark, str(tmp_path / "patch"))
    tables_before = copy.snapshot().tables
    words = collect_sorted_rows(copy.read("words"))
    with stopping_before_commit():
        apply_patch(copy, patch)
    assert copy.snapshot().tables == tables_before

    for _ in range(2):
        apply_patch(copy, patch)
    assert_index_matches_texts(
        copy, {1: "rook pawn", 2: "rook king bishop", 4: "pawn", 5: "rook"}
    )
    assert copy.snapshot().tables["postings"][:1] == tables_before["postings"]
    assert collect_sorted_rows(copy.read("words")) == [
        *words,
        (len(words) + 1, "bishop", 2),
    ]
    stats = compute_corpus_statistics(
        *map(copy.read, ("indexed_ids", "words", "postings"))
    ).first()
    assert (stats.documents, stats.indexed_documents) == (4, 4)
    expected = [
        (2, "bishop", "insert", None, 1 / 3, 1, 1),
        (2, "queen", "delete", 1 / 3, None, -1, 0),
        (3, "knight", "delete", 1 / 3, None, -1, 0),
        (3, "pawn", "delete", 2 / 3, None, 0, 2),
        (4, "pawn", "insert", None, 1.0, 0, 2),
    ]
    assert_rows(
        index_patches.describe_patch(patch, indexing.read_index(copy.snapshot())),
        expected,
    )


def test_patch_upserts_single_posting(spark, copy):
    apply_patch(
        copy,
        IndexPatch(small_table(spark, [(9, "king", 1.0)], POSTINGS_SCHEMA), size=7),
    )
    assert_index_matches_texts(copy, TEXTS | {9: "king"})
    apply_patch(
        copy,
        IndexPatch(small_table(spark, [(1, "rook", 0.25)], POSTINGS_SCHEMA), size=7),
    )
    first_doc_postings = copy.read("postings").filter("doc_id = 1").select("word", "tf")
    assert collect_sorted_rows(first_doc_postings) == [("pawn", 0.5), ("rook", 0.25)]


def test_rejects_invalid_patches(spark, tmp_path):
    index = index_patches.open_index(spark, str(tmp_path / "index"))
    duplicate_postings = small_table(
        spark, [(1, "rook", 0.5), (1, "rook", None)], POSTINGS_SCHEMA
    )
    with pytest.raises(ValueError, match="'rook' twice"):
        apply_patch(index, IndexPatch(duplicate_postings, size=1))
    with index.change() as txn:
        txn.notes["statistics"] = "batch"
    with pytest.raises(ValueError, match="fixed by batch"):
        apply_patch(index, IndexPatch(duplicate_postings.limit(1), size=1))
    with pytest.raises(ValueError, match="no patch"):
        index_patches.read_patch(spark, str(tmp_path / "nothing"))
