import random
from itertools import product
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from rookmill.functions.text import tokenize
from rookmill.operators import partitioning, related, tfidf
from rookmill.plans import indexing, ranking, search_engine
from rookmill.sources.corpus import (
    MIXED_TEXTS,
    add_documents,
    read_all_texts,
    open_corpus,
    upsert_documents,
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
    1: "Data science is data",
    2: "Machine learning and data",
    3: "Deep learning",
    4: "The of",
}


@pytest.fixture
def corpus(spark, tmp_path):
    store = open_corpus(spark, str(tmp_path))
    with store.change() as txn:
        add_documents(txn, make_documents_df(spark, TEXTS, indexed={1: True, 2: True}))
    return store


def read_stored_postings(corpus):
    postings = indexing.read_index(corpus.snapshot()).weighted()
    return postings.select("doc_id", "word", "df", "weight")


def build_reference_index(texts):
    return plain.Index(
        [{"id": doc_id, "content": text} for doc_id, text in texts.items()]
    )


def test_tokens_are_whole_ascii_words(spark):
    fragments = [
        "ab",
        "The",
        "a",
        " ",
        "-",
        "_",
        "1",
        "²",
        "é",
        "́",
        "K",
        "İ",
        "ж",
        "\xa0",
        "𝐀",
    ]
    rng = random.Random(1)
    texts = {"".join(rng.choices(fragments, k=6)) for _ in range(3000)} | {None, ""}
    expected = [(text, plain.tokens(text)) for text in texts]
    expected.append(
        ("Café naïve abc1 foo_bar don't e-mail The DATA x²yz", ["don", "mail", "data"])
    )
    df = small_table(spark, [row[:1] for row in expected], "text string")
    assert_rows(df.select("text", tokenize("text")), expected)


def test_broadcast_and_shuffle_joins_produce_same_weights(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "SMALL_BELOW_BYTES", 0)
    monkeypatch.setattr(tfidf, "MAX_BROADCAST_WORDS", 5)
    texts = TEXTS | {5: None, 6: "z" * 50, 7: "z" * 50}
    postings = tfidf.index_documents(make_documents_df(spark, texts)).weighted()
    assert_rows(
        postings.select("doc_id", "word", "df", "weight"),
        build_reference_index(texts).postings(),
    )


def test_incremental_update_matches_rebuild_without_reindexing_existing_documents(
    corpus,
):
    indexing.build_index(corpus, include_pending=False)
    with corpus.change() as txn:
        txn.update(MIXED_TEXTS, F.col("indexed"), {"content": F.lit("unread")})
    tables_before = corpus.snapshot().tables
    with stopping_before_commit():
        indexing.update_index(corpus)
    assert corpus.snapshot().tables == tables_before

    indexing.update_index(corpus)
    assert_rows(read_stored_postings(corpus), build_reference_index(TEXTS).postings())
    assert corpus.snapshot().tables["postings"][:1] == tables_before["postings"]
    words = ["data", "science", "machine", "learning", "deep"]
    assert collect_sorted_rows(corpus.read("words").drop("first_doc_id")) == list(
        enumerate(words, 1)
    )
    assert tuple(search_engine.get_statistics(corpus)) == (4, 5, 0, 7, 3)
    version = corpus.version()
    indexing.update_index(corpus)
    assert corpus.version() == version


def test_index_and_rank_updates_do_not_read_or_rewrite_existing_text_files(
    spark, corpus
):
    indexing.build_index(corpus)
    old_files = read_all_texts(corpus.snapshot()).inputFiles()
    for file in old_files:
        Path(urlsplit(file).path).write_bytes(
            b"spoiled on purpose, so that reading fails"
        )
    with corpus.change() as txn:
        add_documents(txn, make_documents_df(spark, {5: "deep data"}))
    indexing.update_index(corpus)
    ranking.write_ranks(
        corpus, small_table(spark, [(1, 0.5)], "id bigint, pagerank double")
    )
    assert old_files and set(old_files) < set(
        read_all_texts(corpus.snapshot()).inputFiles()
    )
    assert (
        dict(corpus.read("word_stats").collect())
        == build_reference_index(TEXTS | {5: "deep data"}).df
    )


def test_upserting_document_replaces_its_postings(spark, corpus):
    indexing.update_index(corpus)
    with corpus.change() as txn:
        upsert_documents(txn, make_documents_df(spark, {1: "deep water"}))
    indexing.update_index(corpus)
    assert_rows(
        read_stored_postings(corpus),
        build_reference_index(TEXTS | {1: "deep water"}).postings(),
    )


@pytest.mark.parametrize("small_bytes", [2**20, 0], ids=["few changes", "many changes"])
def test_upserting_document_appends_only_its_own_rows(
    spark, tmp_path, monkeypatch, small_bytes
):
    words = ["".join(letters) for letters in product("qxz", repeat=4)]
    texts = {doc_id: f"{word} common" for doc_id, word in enumerate(words)}
    corpus = open_corpus(spark, str(tmp_path))
    with corpus.change() as txn:
        add_documents(txn, make_documents_df(spark, texts))
    indexing.build_index(corpus)
    tables_before = corpus.snapshot().tables
    monkeypatch.setattr(partitioning, "SMALL_BELOW_BYTES", small_bytes)
    with corpus.change() as txn:
        upsert_documents(txn, make_documents_df(spark, {0: f"common fresh {words[1]}"}))
    indexing.update_index(corpus)

    tables_after = corpus.snapshot().tables
    old_postings, new_postings = tables_after["postings"]
    assert [old_postings] == tables_before["postings"] and tables_after[
        "word_stats"
    ] == tables_before["word_stats"]
    assert spark.read.parquet(f"{corpus.path}/{new_postings}").count() == 3
    assert collect_sorted_rows(corpus.read("df_changes")) == [
        ("fresh", 1),
        (words[0], -1),
        (words[1], 1),
    ]
    reference_index = build_reference_index(texts | {0: f"common fresh {words[1]}"})
    assert_rows(read_stored_postings(corpus), reference_index.postings())
    assert (
        dict(indexing.read_index(corpus.snapshot()).word_stats.collect())
        == reference_index.df
    )


def test_indexing_new_documents_does_not_read_existing_postings(spark, corpus):
    indexing.build_index(corpus, include_pending=False)
    for file in corpus.read("postings").inputFiles():
        Path(urlsplit(file).path).write_bytes(
            b"spoiled on purpose, so that reading fails"
        )
    with corpus.change() as txn:
        add_documents(txn, make_documents_df(spark, {0: "deep data"}))
    indexing.update_index(corpus)
    index = indexing.read_index(corpus.snapshot())
    assert (
        dict(index.word_stats.collect())
        == build_reference_index(TEXTS | {0: "deep data"}).df
    )


def test_open_corpus_backfills_missing_indexed_ids(spark, corpus):
    indexing.build_index(corpus, include_pending=False)
    with corpus.change() as txn:
        txn.clear("indexed_ids")
        del txn.notes["index_size"]
    reopened = open_corpus(spark, corpus.path).snapshot()
    assert collect_sorted_rows(reopened.read("indexed_ids")) == [(1,), (2,)]
    assert indexing.read_index(reopened).size == 2


def test_batch_statistics_freeze_weights_per_run(corpus):
    indexing.build_index(corpus, statistics="batch", include_pending=False)
    indexing.update_index(corpus)
    expected = [(2, "learning", 1, 0.468488), (3, "learning", 1, 0.702733)]
    assert_rows(
        read_stored_postings(corpus).filter("word = 'learning'"),
        expected,
        tolerance=1e-6,
    )


def best_partners(texts):
    similarities = build_reference_index(texts).cosines()
    return [
        (doc_id, neighbor_id, similarity, rank)
        for doc_id in texts
        for rank, neighbor_id, similarity in plain.best(similarities[doc_id], 5)
        if similarity >= 0.3
    ]


def test_finds_all_neighbors_despite_many_duplicate_documents(spark):
    texts = dict.fromkeys(range(10, 70), "rook pawn") | {
        1: None,
        2: "alone",
        3: "rook pawn pawn",
    }
    texts |= {4: "rook king queen", 5: "rook king knight", 6: "king rook queen"}
    index = tfidf.index_documents(make_documents_df(spark, texts))
    assert_rows(related.find_related_documents(index), best_partners(texts))


def test_low_effort_candidate_search_still_meets_min_recall(spark):
    rng = random.Random(2)
    words = [first + second for first in "qwxyz" for second in "abcdefgh"]
    texts = {doc_id: " ".join(rng.choices(words, k=12)) for doc_id in range(150)}
    index = tfidf.index_documents(make_documents_df(spark, texts))
    exact_neighbors = best_partners(texts)
    assert_rows(
        related.find_related_documents(index, min_recall=1, effort=1), exact_neighbors
    )
    found_pairs = {
        row[:2]
        for row in collect_sorted_rows(related.find_related_documents(index, effort=1))
    }
    assert sum(row[:2] in found_pairs for row in exact_neighbors) >= 0.9 * len(
        exact_neighbors
    )


def overlapping_texts():
    """Return short texts with a shared vocabulary, plus one (lowest id) containing every word."""
    rng = random.Random(3)
    words = [first + second for first in "qwxyz" for second in "abcdefgh"]
    short_texts = {
        doc_id: " ".join(rng.choices(words, k=12)) for doc_id in range(1, 200)
    }
    return {0: " ".join(words)} | short_texts


def test_vector_join_prunes_pairs_and_carries_only_shorter_vector(spark, monkeypatch):
    vector_sizes = []

    def lookup_spy(df, *args, lookup=related.lookup):
        if "units:array<double>" in dict(df.dtypes).get("of_a", ""):
            vector_sizes.extend(
                size for (size,) in df.select(F.size("of_a.words")).collect()
            )
        return lookup(df, *args)

    monkeypatch.setattr(related, "lookup", lookup_spy)
    texts = overlapping_texts()
    index = tfidf.index_documents(make_documents_df(spark, texts))
    assert_rows(
        related.find_related_documents(index, min_recall=1), best_partners(texts)
    )
    assert len(vector_sizes) <= 15 * len(texts) and max(vector_sizes) <= 12


def test_finds_all_neighbors_despite_sketch_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(related, "SKETCH_SHIFT", 60)
    monkeypatch.setattr(related, "WORDS_PER_SLICE", 100)
    texts = overlapping_texts()
    index = tfidf.index_documents(make_documents_df(spark, texts))
    assert_rows(
        related.find_related_documents(index, min_recall=1, effort=1),
        best_partners(texts),
    )
