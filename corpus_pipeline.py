"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. Its result is
materialized as Parquet and read back, so losing an executor never recomputes an earlier stage.

All stages treat null text as empty, never truncate text, and return empty output for empty input.
All but the last preserve their input columns, including any extra ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookmill.llm import exact_dedup, packing, quality, queries, simhash
from rookmill.llm.selection import filter_documents, resample_documents
from rookmill.llm.tables import repartition_if_small, read_table
from rookmill.sources import scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that score at least 0.7 with a classifier trained on the ``labels`` table.

    Scores depend only on the text. With no labels, every text scores 0.5 and all rows are dropped.
    """
    docs = repartition_if_small(docs)
    return quality.filter_by_quality(docs, queries.train_quality_model(docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id (nulls last)."""
    return filter_documents(
        docs, exact_dedup.find_exact_duplicates(repartition_if_small(docs))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id (nulls last) in each cluster linked by SimHash Hamming distance <= 3."""
    clusters = simhash.find_near_duplicates(
        repartition_if_small(docs), shingle_words=3, radius=3
    )
    return filter_documents(docs, clusters)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times so that every source, including null, meets its target.

    A document sampled twice yields two identical rows. Higher-quality text is more likely to be
    sampled. Rows that differ only in extra columns retain their own values.
    """
    return resample_documents(
        docs, queries.build_mixing_plan(repartition_if_small(docs)), also_by=["source"]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ``ids`` of every row, including duplicates, into 4096-token sequences."""
    pieces = queries.build_sequence_pieces(repartition_if_small(docs))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return each piece with its packed position."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch.discarding():
            result = scratch.keep(scratch.save(stage(spark, docs, sf_dir), name))
        scratch.discard(docs)
        docs = result
    return docs


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Run all stages and write one row of token ids per training sequence to a new directory."""
    packed = run(spark, sf_dir)
    packing.assemble_sequences(packed).write.parquet(output_dir)
    scratch.discard(packed)
