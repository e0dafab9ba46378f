from collections import Counter
from itertools import batched

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rookmill.llm.tables import SCHEMAS
from rookmill.llm.tokenizing import get_tokenizer_path
from rookmill.sources import scratch
from rookmill.sources.tables import small_table, table_path
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

CLEAN = {n: generate_text(n, 2000 if n == 101 else n) for n in range(100, 220)}
# Deliberately corrupted versions of synthetic prose.
JUNK = {n: generate_text(n).upper().replace(" ", "$$$ ") for n in range(300, 330)}
DUPLICATES = {
    400: CLEAN[100].replace(" ", "\t", 3),
    401: f"{CLEAN[101]} more",
    402: CLEAN[102],
}


def write_tables(spark, data_dir, texts, labels):
    doc_rows = [
        (doc_id, text, "aa", f"s{doc_id % 3}", len(text))
        for doc_id, text in texts.items()
    ]
    for name, rows in (("documents", doc_rows), ("labels", labels)):
        small_table(spark, rows, SCHEMAS[name]).write.parquet(
            table_path(data_dir, name)
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    labels = [(doc_id, int(doc_id in CLEAN), 0) for doc_id in CLEAN | JUNK]
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), CLEAN | JUNK | DUPLICATES, labels
    )


def test_pipeline_drops_low_quality_and_duplicate_documents_and_preserves_tokens(
    spark, folder, tmp_path
):
    corpus_pipeline.write_sequences(spark, folder, str(tmp_path / "sequences"))
    piece_counts, repeat_counts = Counter(), Counter()
    for row in spark.read.parquet(str(tmp_path / "sequences")).collect():
        token_ids = np.frombuffer(row.ids, "<u4")
        assert len(token_ids) == sum(row.lengths) <= 4096
        piece_counts.update(
            zip(row.doc_ids, map(tuple, np.split(token_ids, np.cumsum(row.lengths))))
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    for doc_id in {doc_id for doc_id, _ in piece_counts}:
        pieces = batched(
            [*tokenizer.encode(CLEAN[doc_id], add_special_tokens=False).ids, 1], 4096
        )
        (repeat_counts[doc_id],) = {
            piece_counts.pop((doc_id, piece)) for piece in pieces
        }
    assert not piece_counts
    assert repeat_counts.keys() <= CLEAN.keys() and set(repeat_counts.values()) == {
        1,
        2,
    }
    assert all(repeat_counts[doc_id] == 2 for doc_id in CLEAN if doc_id % 3 == 0)
    word_counts = {doc_id: len(text.split()) for doc_id, text in CLEAN.items()}
    sampled_words = sum(
        word_counts[doc_id] * count for doc_id, count in repeat_counts.items()
    )
    assert sampled_words == pytest.approx(1.5 * sum(word_counts.values()), rel=0.05)


def test_every_stage_handles_edge_case_rows_and_column_name_collisions(spark, folder):
    rows = [*EDGE_CASE_ROWS, *(CLEAN | JUNK | DUPLICATES).items()]
    docs_df = documents(
        spark, [(*row, row[0] and "s" or None) for row in rows], ", source string"
    )
    docs_df = scratch.save(docs_df, "documents")
    results = {
        name: stage(spark, docs_df, folder) for name, stage in corpus_pipeline.STAGES
    }
    assert all(df.columns == docs_df.columns for df in list(results.values())[:-1])

    output_ids = {
        name: Counter(row.doc_id for row in df.collect())
        for name, df in results.items()
    }
    input_ids = Counter(doc_id for doc_id, _ in rows)
    assert CLEAN.keys() <= output_ids["quality_classifier"].keys() - JUNK.keys()
    assert not JUNK.keys() & output_ids["quality_classifier"].keys()
    assert input_ids - output_ids["exact_dedup"] == Counter(
        [1, 3, None, 50, 2**63 - 1, 400, 402]
    )
    assert output_ids["exact_dedup"] - output_ids["simhash_near_dedup"] == Counter(
        [2, 401]
    )
    assert input_ids <= output_ids["source_mixing"] <= input_ids + input_ids
    assert input_ids <= output_ids["best_fit_packing"]


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, {}, [])).count() == 0
    )
