"""Write a corpus as binary token id files sorted by ``doc_id``, and read them back.

Tasks write shards (see ``token_shards``) directly to shared storage, with file names unique to each
task attempt. A Parquet ``manifest``, written last, lists the shards from successful attempts and
their global token offsets. Orphan files left by a lost executor are never read.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookmill.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    split_batches,
    sanitize_text,
)
from rookmill.llm.prefix_sums import with_exclusive_prefix_sum
from rookmill.llm.selection import text_hash
from rookmill.llm.token_shards import ShardReader, write_shard
from rookmill.llm.tokenizing import TOKEN_ID_DTYPE, TEXT_BYTES_PER_CALL, SharedTokenizer
from rookmill.operators.partitioning import get_shuffle_partitions
from rookmill.sources import filesystem, scratch

SHARD_TOKENS = 2**23
DOCUMENTS_PER_READ = 512
WRITE_RESULT_SCHEMA = "task int, part int, file string, documents bigint, tokens bigint, first_doc_id bigint"
MANIFEST_SCHEMA = f"{WRITE_RESULT_SCHEMA}, start bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the shards to a new ``folder``.

    A shard is closed soon after it reaches ``shard_tokens``; documents never span shards. Null or
    empty text encodes to just ``end_id``. Null ids sort last, ties on id are broken by text hash,
    and duplicate rows are preserved. Empty input produces an empty manifest. Other columns are
    ignored. Raises ``FileExistsError`` if the folder already exists.
    """
    spark = documents.sparkSession
    hadoop_fs, hadoop_path = filesystem.get_filesystem_and_path(spark, folder)
    if hadoop_fs.exists(hadoop_path):
        raise FileExistsError(folder)
    hadoop_fs.mkdirs(hadoop_path)
    uri = filesystem.arrow_uri(spark, folder)
    tokenizer = SharedTokenizer(spark, tokenizer_file)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, path = FileSystem.from_uri(uri)
        task = TaskContext.get()
        slices = split_batches(batches, "text", min(TEXT_BYTES_PER_CALL, shard_tokens))
        encoded = (
            (batch["doc_id"], *tokenizer.encode(batch["text"], end_id))
            for batch in slices
        )
        for part, (doc_ids, token_ids, offsets) in enumerate(
            _buffer_into_shards(encoded, shard_tokens)
        ):
            file_name = (
                f"{task.partitionId():06d}-{part:05d}-{task.taskAttemptId()}.tokens"
            )
            with arrow_fs.open_output_stream(f"{path}/{file_name}") as stream:
                write_shard(stream, doc_ids, token_ids, offsets)
            yield pa.record_batch(
                {
                    "task": np.int32([task.partitionId()]),
                    "part": np.int32([part]),
                    "file": [file_name],
                    "documents": [len(doc_ids)],
                    "tokens": [len(token_ids)],
                    "first_doc_id": doc_ids[:1],
                }
            )

    shards = scratch.save(
        _sort_documents(documents).mapInArrow(write_partition, WRITE_RESULT_SCHEMA),
        "shards",
    )
    manifest = with_exclusive_prefix_sum(
        shards, "start", F.col("tokens"), block="task", order=["part"]
    )
    manifest.write.parquet(f"{folder}/manifest")
    scratch.discard(shards)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per shard, with its global token offset in ``start``."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``.

    Token ids are returned as little-endian unsigned 32-bit integers, regardless of on-disk width.
    """
    uri = filesystem.arrow_uri(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, path = FileSystem.from_uri(uri)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with arrow_fs.open_input_file(f"{path}/{entry['file']}") as stream:
                yield from _read_shard_documents(ShardReader(stream), entry["start"])

    shards = read_manifest(spark, folder).select("file", "start")
    return shards.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, DOCUMENT_SCHEMA
    )


def _sort_documents(documents: DataFrame) -> DataFrame:
    """Sort by id, adding text hash and input partition to split hot ids, even with duplicate rows."""
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        sanitize_text().alias("text"),
        text_hash(),
        F.spark_partition_id().alias("split"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "split"]
    return (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


def _read_shard_documents(
    shard: ShardReader, shard_start: int
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(shard), DOCUMENTS_PER_READ):
        stop = min(start + DOCUMENTS_PER_READ, len(shard))
        token_ids, offsets = shard.token_ids(start, stop)
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids(start, stop),
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    token_ids.astype(TOKEN_ID_DTYPE), offsets - offsets[0]
                ),
            }
        )


def _buffer_into_shards(encoded: Iterator[tuple], shard_tokens: int) -> Iterator[tuple]:
    """Concatenate (document ids, token ids, offsets) batches until they reach ``shard_tokens``."""
    for batch in encoded:
        buffer, num_tokens = [batch], len(batch[1])
        while num_tokens < shard_tokens and (batch := next(encoded, None)):
            buffer.append(batch)
            num_tokens += len(batch[1])
        doc_ids, token_ids, offsets = zip(*buffer)
        lengths = np.concatenate([np.diff(batch_offsets) for batch_offsets in offsets])
        yield pa.concat_arrays(doc_ids), np.concatenate(token_ids), lengths_to_offsets(
            lengths
        )
