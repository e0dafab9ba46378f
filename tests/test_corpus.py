from pathlib import Path
from urllib.parse import urlsplit

import pytest

from rookmill.operators import documents, tfidf
from rookmill.plans import indexing, ingest, ranking, recrawl, search_engine
from rookmill.sources.corpus import (
    add_documents,
    read_all_texts,
    open_corpus,
    read_documents_with_content,
)
from tests.brute_force import text as plain
from tests.brute_force.graph import Graph
from tests.support import (
    assert_rows,
    make_documents_df,
    make_fetch_row,
    collect_sorted_rows,
    stopping_before_commit,
    table,
)


@pytest.fixture
def corpus(spark, tmp_path):
    store = open_corpus(spark, str(tmp_path))
    with store.change() as txn:
        docs_df = make_documents_df(
            spark, {2: "old", 7: None}, pagerank={2: 0.5}, indexed={2: True}
        )
        add_documents(txn, docs_df)
    return store


def test_load_enforces_key_constraints(spark, corpus):
    links_df = table(spark, "doc_links", [(2, 8), (2, 8), (8, 8), (8, 99)])
    for expected_new in (1, 0):
        added = ingest.load_corpus(
            corpus, make_documents_df(spark, {2: "other", 8: "new"}), links_df
        )
        assert added.documents.count() == expected_new
    assert_rows(
        read_all_texts(corpus.snapshot()).select("content"),
        [("old",), (None,), ("new",)],
    )
    assert collect_sorted_rows(corpus.read("links")) == [(2, 8), (8, 8)]
    assert collect_sorted_rows(corpus.read("rejected_links")) == [
        (2, 8, "repeated"),
        (8, 99, "unknown_end"),
    ]


def test_duplicate_id_aborts_load(spark, corpus):
    duplicates_df = table(
        spark, "corpus_docs", [(8, url, None, None, 1.0, False) for url in "xy"]
    )
    with pytest.raises(ValueError, match="2 rows have the id 8"):
        ingest.load_corpus(corpus, duplicates_df, table(spark, "doc_links", []))
    assert corpus.read("documents").count() == 2


def test_load_deduplicates_urls_and_remaps_links_to_canonical_id(spark, corpus):
    keys = [(1, "https://e.test/2"), (9, "x"), (8, "x"), (10, "x")]
    duplicates_df = table(
        spark, "corpus_docs", [(*key, None, None, 1.0, False) for key in keys]
    )
    for _ in range(2):
        ingest.load_corpus(
            corpus, duplicates_df, table(spark, "doc_links", [(1, 9), (2, 8), (9, 10)])
        )
    assert collect_sorted_rows(corpus.read("documents").select("id")) == [
        (2,),
        (7,),
        (8,),
    ]
    rejected_df = corpus.read("rejected_documents").select("id", "owner_id")
    assert collect_sorted_rows(rejected_df) == [(1, 2), (9, 8), (10, 8)]
    assert collect_sorted_rows(corpus.read("links")) == [(2, 8), (8, 8)]


def test_update_index_adds_missing_documents_already_flagged_as_indexed(spark, corpus):
    indexing.update_index(corpus)
    docs_df = make_documents_df(
        spark, {8: "old rook", 9: "old pawn"}, indexed={8: True}
    )
    ingest.load_corpus(corpus, docs_df, table(spark, "doc_links", []))
    indexing.claim_pending_documents(corpus)
    assert indexing.read_index(corpus.snapshot()).size == 2
    indexing.update_index(corpus)
    assert collect_sorted_rows(
        search_engine.search_corpus(corpus, "old").select("id")
    ) == [(2,), (8,), (9,)]


def test_recrawl_updates_texts_links_and_index_atomically(spark, corpus):
    with corpus.change() as txn:
        add_documents(txn, make_documents_df(spark, {8: "gone word", 9: "kept word"}))
        txn.append("links", table(spark, "doc_links", [(2, 7), (9, 8), (8, 9), (9, 2)]))
    indexing.build_index(corpus)
    rows = [
        make_fetch_row(1, "2", status=404),
        make_fetch_row(2, "2", "8", "9", "2", text="fresh word"),
    ]
    rows += [
        make_fetch_row(3, "2", status=500),
        make_fetch_row(4, "8"),
        make_fetch_row(5, "8", status=410),
        make_fetch_row(6, "new"),
    ]
    with stopping_before_commit():
        recrawl.apply_recrawl(corpus, table(spark, "page_fetches", rows))
    states_df = recrawl.apply_recrawl(corpus, table(spark, "page_fetches", rows))

    texts = {2: "fresh word", 7: None, 9: "kept word"}
    assert collect_sorted_rows(states_df) == [(2, "replaced"), (8, "removed")]
    assert_rows(read_all_texts(corpus.snapshot()), texts.items())
    assert_rows(
        corpus.read("documents").select("id", "pagerank"),
        [(2, 0.5), (7, 1.0), (9, 1.0)],
    )
    assert collect_sorted_rows(corpus.read("links")) == [(2, 2), (2, 9), (9, 2)]
    postings_df = indexing.read_index(corpus.snapshot()).weighted()
    expected_index = plain.Index(
        [{"id": doc_id, "content": text} for doc_id, text in texts.items()]
    )
    assert_rows(
        postings_df.select("doc_id", "word", "df", "weight"), expected_index.postings()
    )


def test_updates_and_deletes_do_not_read_stored_texts_or_rewrite_directories(
    spark, corpus
):
    with corpus.change() as txn:
        add_documents(
            txn,
            make_documents_df(spark, {8: "gone word", 9: "kept word", 10: "old word"}),
        )
        txn.append(
            "links", table(spark, "doc_links", [(2, 7), (9, 8), (10, 9), (9, 2)])
        )
    indexing.build_index(corpus)
    before = corpus.snapshot()
    files = [Path(urlsplit(file).path) for file in read_all_texts(before).inputFiles()]
    original_contents = {file: file.read_bytes() for file in files}
    for file in files:
        file.write_bytes(b"spoiled on purpose, so that reading fails")
    rows = [make_fetch_row(1, "2", "9", text="new"), make_fetch_row(2, "8", status=404)]
    for expected_removed in (2, 0):
        recrawl.apply_recrawl(corpus, table(spark, "page_fetches", rows))
        to_remove_df = make_documents_df(spark, dict.fromkeys([7, 10, 99]))
        assert recrawl.remove_documents(corpus, to_remove_df) == expected_removed

    texts = {2: "new", 9: "kept word"}
    after = corpus.snapshot()
    postings_df = (
        indexing.read_index(after).weighted().select("doc_id", "word", "df", "weight")
    )
    assert_rows(
        postings_df,
        plain.Index([{"id": n, "content": texts[n]} for n in texts]).postings(),
    )
    assert collect_sorted_rows(after.read("links")) == [(2, 9), (9, 2)]
    for name in ("documents", "indexed_texts", "postings", "links"):
        assert set(before.tables[name]) < set(after.tables[name])
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_rows(read_all_texts(after), texts.items())


def test_ingest_is_atomic_and_idempotent(spark, corpus):
    rows = [
        make_fetch_row(9, "z", text="later"),
        make_fetch_row(5, "z#part", "a", "2", "unknown", text="first"),
        make_fetch_row(4, "z", status=500),
        make_fetch_row(6, "2", "z", text="refetched"),
        make_fetch_row(8, "a", "a"),
        make_fetch_row(8, "a", "a"),
    ]
    fetches_df = table(spark, "page_fetches", rows)
    with stopping_before_commit():
        ingest.ingest_documents(corpus, fetches_df)
    assert corpus.read("documents").count() == 2
    for _ in range(2):
        ingest.ingest_fetches(corpus, fetches_df)
        texts_df = read_all_texts(corpus.snapshot())
        assert_rows(texts_df, [(2, "old"), (7, None), (8, "first"), (9, "")])
        assert collect_sorted_rows(corpus.read("links")) == [
            (2, 8),
            (8, 2),
            (8, 9),
            (9, 9),
        ]
        assert collect_sorted_rows(corpus.read("failed_pages")) == [
            ("https://e.test/z", "http_error")
        ]


def test_merge_deduplicates_existing_links(spark, corpus, tmp_path):
    table(spark, "doc_links", [(2, 7), (2, 7), (2, 99)]).write.parquet(
        str(tmp_path / "given")
    )
    reopened_corpus = open_corpus(spark, corpus.path, links=str(tmp_path / "given"))
    added = ingest.ingest_fetches(
        reopened_corpus,
        table(spark, "page_fetches", [make_fetch_row(1, "2", "7", "2")]),
    )
    assert collect_sorted_rows(added.links) == [(2, 2)]
    assert collect_sorted_rows(corpus.read("links")) == [(2, 2), (2, 7), (2, 99)]


def test_refresh_resumes_after_failure_between_stages(spark, corpus):
    fetches_df = table(
        spark, "page_fetches", [make_fetch_row(1, "new", "2", text="old news")]
    )
    with stopping_before_commit(2):
        search_engine.refresh_corpus(corpus, fetches_df)
    search_engine.refresh_corpus(corpus, fetches_df)
    expected_ranks = Graph([2, 7, 8], [(8, 2)]).halting_ranks()
    assert_rows(
        corpus.read("documents").filter("indexed").select("id", "pagerank"),
        expected_ranks.items(),
    )
    assert collect_sorted_rows(corpus.read("word_stats")) == [("news", 1), ("old", 2)]


def test_write_ranks_applies_latest_rank_and_preserves_other_data(spark, corpus):
    before = collect_sorted_rows(read_documents_with_content(corpus.snapshot()))
    updates_df = table(
        spark, "rank_updates", [(3, 7, 0.3), (1, 7, 0.9), (3, 7, 0.3), (2, 99, 0.1)]
    )
    with stopping_before_commit():
        ranking.write_ranks(corpus, documents.get_latest_ranks(updates_df))
    assert collect_sorted_rows(read_documents_with_content(corpus.snapshot())) == before
    assert ranking.write_ranks(corpus, documents.get_latest_ranks(updates_df)) == 1
    assert collect_sorted_rows(read_documents_with_content(corpus.snapshot())) == [
        before[0],
        (*before[1][:4], 0.3, False),
    ]


def test_pending_documents_are_claimed_only_once(corpus):
    first_df = indexing.claim_pending_documents(corpus)
    second_df = indexing.claim_pending_documents(corpus)
    assert (collect_sorted_rows(first_df), collect_sorted_rows(second_df)) == (
        [(7, None)],
        [],
    )
    docs_df = corpus.read("documents").select("id", "pagerank", "indexed")
    assert collect_sorted_rows(docs_df) == [(2, 0.5, True), (7, 1.0, True)]


def test_rank_ties_are_broken_by_smallest_id(spark):
    docs_df = make_documents_df(
        spark, dict.fromkeys([4, 3, 2, 1]), pagerank={1: 0.1, 2: 0.5, 3: 0.5}
    )
    assert collect_sorted_rows(
        documents.get_top_ranked_documents(docs_df, 2).select("place", "id")
    ) == [(1, 4), (2, 2)]


@pytest.mark.parametrize(
    "size, text, links, expected",
    [
        (5, "word", [], (False, False, True, False)),
        (6, "the", [], (False, False, False, False)),
        (10, None, [(98, 99)], (True, False, False, False)),
        (11, "word", [], (True, True, True, False)),
    ],
)
def test_readiness_thresholds(spark, size, text, links, expected):
    docs_df = make_documents_df(spark, dict.fromkeys(range(size), text))
    postings_df = tfidf.compute_term_frequencies(docs_df)
    readiness_df = documents.check_readiness(
        docs_df, table(spark, "doc_links", links), postings_df
    )
    assert collect_sorted_rows(readiness_df) == [(*expected, size, size)]
