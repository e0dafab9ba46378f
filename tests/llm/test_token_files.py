from io import BytesIO

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer
from xxhash import xxh64_digest

from rookmill.llm.elias_fano import EliasFano
from rookmill.llm.token_files import read_manifest, read_token_files, write_token_files
from rookmill.llm.token_shards import ShardReader, write_shard
from rookmill.llm.tokenizing import get_tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, settings

TOKENIZER = "byte_bpe_50k.json"


def stored(values) -> EliasFano:
    return EliasFano.read(BytesIO(EliasFano.encode(values).to_bytes()))


def file_order(row: tuple) -> tuple:
    doc_id, text = row
    text_hash = int.from_bytes(
        xxh64_digest((text or "").encode(), seed=42), signed=True
    )
    return doc_id is None, doc_id or 0, text_hash


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)).map(sorted))
def test_elias_fano_round_trips_sorted_lists(values):
    encoded = stored(values)
    assert list(encoded) == encoded.between(0, len(values)).tolist() == values


def test_elias_fano_selects_across_samples_in_near_optimal_space():
    values = np.random.default_rng(0).integers(0, 2000, 3000).cumsum()
    encoded = stored(values)
    assert list(encoded) == values.tolist()
    assert encoded.between(255, 1025).tolist() == values[255:1025].tolist()
    assert 8 * len(encoded.to_bytes()) / len(values) < 2.25 + np.log2(
        values[-1] / len(values)
    )


def test_elias_fano_rejects_decreasing_values():
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.encode([2, 1])


def test_shard_supports_large_token_ids_and_random_access():
    stream = BytesIO()
    doc_ids = pa.array([-5, 9, None])
    write_shard(stream, doc_ids, np.uint32([1, 70_000, 3, 4]), np.int64([0, 1, 3, 4]))
    shard = ShardReader(BytesIO(stream.getvalue()))
    assert [shard[index].tolist() for index in (2, 0, 1)] == [[4], [1], [70_000, 3]]
    assert shard.doc_ids(0, 3).to_pylist() == [-5, 9, None]


def test_edge_case_rows_round_trip_across_shards(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [(1300 - n, generate_text(n, 5)) for n in range(1200)]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in sorted(rows, key=file_order):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)

    output_dir = tmp_path / "with space"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            documents(spark, rows),
            str(output_dir),
            get_tokenizer_path(TOKENIZER),
            2,
            1000,
        )
    (output_dir / "000000-00000-99999.tokens").write_bytes(b"left by a lost executor")
    assert read_manifest(spark, str(output_dir)).count() > 8
    assert_rows(read_token_files(spark, str(output_dir)), expected)


def test_heavily_duplicated_row_is_distributed_across_tasks(spark, tmp_path):
    docs_df = spark.range(4000, numPartitions=8).selectExpr(
        "bigint(NULL) AS doc_id", "'a' AS text"
    )
    output_dir = str(tmp_path / "tokens")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(docs_df, output_dir, get_tokenizer_path(TOKENIZER), 2)
    docs_per_task = (
        read_manifest(spark, output_dir).groupBy("task").sum("documents").collect()
    )
    assert max(count for _, count in docs_per_task) <= 1000
    assert_rows(
        read_token_files(spark, output_dir).select("start"),
        [(2 * n,) for n in range(4000)],
    )


def test_writes_empty_table_and_rejects_existing_directory(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "tokens"),
        get_tokenizer_path(TOKENIZER),
        2,
    )
    write_token_files(*args)
    assert read_token_files(spark, args[1]).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(*args)
