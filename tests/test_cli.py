import pytest

from rookmill.cli import main
from rookmill.queries.catalog import discover_queries
from rookmill.sources.tables import small_table
from rookmill.streaming.corpus import open_link_graph
from tests.support import (
    assert_rows,
    make_documents_df,
    make_fetch_row,
    collect_sorted_rows,
    table,
)


def test_load_index_rank_and_search_end_to_end(spark, tmp_path, capsys):
    corpus_dir, docs_dir, links_dir, hits_dir = (
        str(tmp_path / name) for name in "cdlh"
    )
    make_documents_df(
        spark, {1: "rook endgame", 2: "rook opening", 3: "pawn"}
    ).write.parquet(docs_dir)
    table(spark, "doc_links", [(1, 2), (3, 2)]).write.parquet(links_dir)
    main(["load", corpus_dir, docs_dir, links_dir])
    main(["index", corpus_dir])
    main(["rank", corpus_dir, "--max-iterations", "3"])
    main(["search", corpus_dir, "Rook", "--output", hits_dir])
    assert collect_sorted_rows(
        spark.read.parquet(hits_dir).select("hit_rank", "id")
    ) == [(1, 2), (2, 1)]
    main(["status", corpus_dir])
    assert {"words: 4", "rank_done: True"} <= set(capsys.readouterr().out.splitlines())


def test_recrawl_patch_updates_replica_and_compaction_purges_deleted_rows(
    spark, tmp_path, capsys
):
    corpus_dir, docs_dir, links_dir, fetches_dir, replica_dir, patch_path = (
        str(tmp_path / name) for name in "cdlfyp"
    )
    make_documents_df(
        spark, {1: "rook endgame", 2: "rook opening", 3: "pawn"}
    ).write.parquet(docs_dir)
    table(spark, "doc_links", [(1, 2), (3, 2)]).write.parquet(links_dir)
    table(spark, "page_fetches", [make_fetch_row(1, "2", text="queen")]).write.parquet(
        fetches_dir
    )
    main(["load", corpus_dir, docs_dir, links_dir])
    main(["index", corpus_dir])
    main(["copy-index", corpus_dir, replica_dir])
    main(["make-patch", corpus_dir, fetches_dir, patch_path])
    main(["apply-patch", replica_dir, patch_path])
    main(["suggest", replica_dir, "quean"])
    assert "queen" in capsys.readouterr().out
    main(["remove", corpus_dir, "3", "99"])
    main(["compact", corpus_dir, "--dead-share", "0"])
    removed_line, rewritten_line, *remaining_lines = (
        capsys.readouterr().out.splitlines()
    )
    assert removed_line == "removed: 1" and any(
        "waiting_texts" in line for line in remaining_lines
    )
    assert (
        rewritten_line
        == "rewritten: documents, indexed_texts, links, indexed_ids, postings"
    )


def test_phrase_search_excludes_removed_documents(spark, tmp_path):
    index_dir, docs_dir, before_dir, after_dir = (
        str(tmp_path / name) for name in "idba"
    )
    with pytest.raises(SystemExit, match="there is no index"):
        main(["phrase", index_dir, "rook pawn"])
    make_documents_df(
        spark, {1: "rook pawn", 2: "pawn rook", 3: "rook pawn"}
    ).write.parquet(docs_dir)
    main(["index-phrases", index_dir, docs_dir])
    main(["phrase", index_dir, "Rook pawn", "--top-k", "1", "--output", before_dir])
    main(["index-phrases", index_dir, "--remove", "1", "99"])
    main(["phrase", index_dir, "Rook pawn", "--output", after_dir])
    assert collect_sorted_rows(spark.read.parquet(before_dir).select("doc_id")) == [
        (1,)
    ]
    assert collect_sorted_rows(spark.read.parquet(after_dir).select("doc_id")) == [(3,)]


def test_search_does_not_create_missing_corpus(spark, tmp_path):
    with pytest.raises(SystemExit, match="there is no corpus"):
        main(["search", str(tmp_path / "typo"), "rook"])
    assert not (tmp_path / "typo").exists()


def test_predict_uses_saved_model(spark, tmp_path):
    input_path, model_path, predictions_path = (
        str(tmp_path / name) for name in ("points", "model", "scored")
    )
    small_table(spark, [(0, 1), (1, 3), (2, None)], "`x.1` int, y int").write.parquet(
        input_path
    )
    main(["fit", input_path, "y", "x.1", "--output", model_path])
    main(["predict", model_path, input_path, "--output", predictions_path])
    assert_rows(
        spark.read.parquet(predictions_path).drop("y"), [(0, 1.0), (1, 3.0), (2, 5.0)]
    )


def test_follow_processes_available_files_and_exits(spark, tmp_path):
    table(spark, "page_fetches", [make_fetch_row(1, "a", "a", "b")]).write.parquet(
        str(tmp_path / "in")
    )
    main(["follow", "links", str(tmp_path / "in"), str(tmp_path / "out")])
    edges_df = open_link_graph(spark, str(tmp_path / "out")).read("edges")
    assert collect_sorted_rows(edges_df) == [("https://e.test/a", "https://e.test/a")]


def test_queries_run_by_name_and_have_docstrings(spark, data_dir, capsys):
    main(["query", "upset_summary_job", data_dir])
    assert "hypothesis_confirmed" in capsys.readouterr().out
    assert all(query.__doc__ for query in discover_queries().values())
