import random
import re
from collections import defaultdict
from hashlib import sha256
from unittest.mock import patch

import pytest

from rookmill.llm.exact_dedup import (
    MAX_CHUNK_CHARS,
    find_exact_duplicates,
    split_chunks,
)
from rookmill.llm.selection import filter_documents
from rookmill.sources import scratch
from tests.llm.samples import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows

FIRST = generate_text(20, 400)
SECOND = generate_text(21, 400)
# Synthetic texts with no ASCII periods: prose, random Chinese characters and random hex digits.
TEXTS_WITHOUT_PERIODS = [
    generate_text(23, 9000).replace(".", ""),
    "".join(
        random.Random(1).choices([*map(chr, range(0x4E00, 0x4E40)), "。"], k=60_000)
    ),
    random.Random(2).randbytes(30_000).hex(),
]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(
        [
            *TEXTS_WITHOUT_PERIODS,
            *TEXTS_WITHOUT_PERIODS,
            TEXTS_WITHOUT_PERIODS[1][::-1],
        ],
        60,
    ),
    (100, f"{FIRST} {SECOND}"),
    (101, f"{SECOND} {FIRST}"),
    (102, f"{FIRST}\r\n\t{SECOND}".replace(" ", "  ")),
    (103, f"{FIRST} {SECOND} "),
    (104, f"{FIRST} {FIRST} {SECOND}"),
    (105, EDGE_CASE_TEXTS[-1] + "!"),
    (106, "x" * 20_001),
    (107, "two words"),
    *((n, "a hot group") for n in range(200, 230)),
]


def normalize_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def collect_chunks(spark, texts) -> list[list[str]]:
    chunked_df = split_chunks(documents(spark, enumerate(texts)))
    return [
        chunks
        for _, chunks in collect_sorted_rows(chunked_df.select("doc_id", "chunks"))
    ]


def expected_rows():
    groups = defaultdict(list)
    for doc_id, text in sorted(ROWS, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[normalize_whitespace(text)].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize(
    "options", [{}, {"digest_bits": 2}], ids=["default", "colliding digests"]
)
def test_duplicate_groups_match_brute_force(spark, options):
    result_df = find_exact_duplicates(documents(spark, ROWS), **options)
    assert_rows(result_df.drop("text_hash"), expected_rows())


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = filter_documents(docs_df, find_exact_duplicates(docs_df))
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id"), [row[:1] for row in expected_rows() if row[3]]
    )


def test_chunks_reconstruct_text_and_respect_max_length(spark):
    texts = [*EDGE_CASE_TEXTS, *TEXTS_WITHOUT_PERIODS, "😀" * 9000]
    for text, chunks in zip(texts, collect_chunks(spark, texts)):
        assert "".join(chunks) == normalize_whitespace(text) + "."
        assert max(map(len, chunks)) <= MAX_CHUNK_CHARS


def test_insertion_changes_only_nearby_chunks(spark):
    text = generate_text(22, 5000)
    original_chunks, edited_chunks = collect_chunks(
        spark, [text, f"A new start.{text}"]
    )
    assert (
        len(original_chunks) > 20
        and edited_chunks[-len(original_chunks) + 1 :] == original_chunks[1:]
    )


def test_text_without_periods_uses_content_defined_chunking(spark):
    edited_texts = [
        f"x{text[:30_000]}é{text[30_000:]}" for text in TEXTS_WITHOUT_PERIODS
    ]
    chunk_lists = collect_chunks(spark, TEXTS_WITHOUT_PERIODS + edited_texts)
    for original_chunks, edited_chunks in zip(
        chunk_lists, chunk_lists[len(TEXTS_WITHOUT_PERIODS) :]
    ):
        assert (
            len(original_chunks) > 50
            and len(set(original_chunks) - set(edited_chunks)) <= 4
        )


def test_each_text_is_read_and_chunked_once(spark):
    docs_df = scratch.save(documents(spark, ROWS), "documents")
    with patch.object(scratch, "save", wraps=scratch.save) as save_spy:
        dfs = [
            find_exact_duplicates(docs_df),
            *(call.args[0] for call in save_spy.call_args_list),
        ]
    assert sum(get_physical_plan(df).count("split(") for df in dfs) == 1


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
