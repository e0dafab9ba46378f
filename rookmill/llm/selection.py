"""Filter or resample documents according to an operator's decisions.

Operators emit one narrow decision row per document row. The join key is ``doc_id`` plus
``text_hash``, so a decision matches the right text even when ids are null or duplicated. If the
relevant decisions are small enough they are broadcast; otherwise the documents are shuffled once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookmill.llm.batches import sanitize_text
from rookmill.operators.joins import lookup
from rookmill.operators.ordering import with_row_number
from rookmill.operators.partitioning import within_broadcast_limit
from rookmill.sources import scratch


def text_hash() -> Column:
    return F.xxhash64(sanitize_text()).alias("text_hash")


def dedup_sort_key() -> Column:
    """Return a sort key on ``doc_id``, nulls last. Deduplication keeps each group's minimum."""
    return F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")


def filter_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Keep one row per document marked ``kept`` by any of its decisions, and drop rejected ones.

    All columns are preserved. Rows without a matching decision are retained.
    """
    outcomes = decisions.groupBy(_document_key(F.col("text_hash"))).agg(
        F.count("*").alias("rows"), (F.count_if("kept") > 0).alias("kept")
    )
    affected = scratch.save(
        outcomes.filter("rows > 1 OR NOT kept").drop("rows"), "affected"
    )
    keyed = _with_document_key(documents, affected)
    if not within_broadcast_limit(affected):
        joined = _deduplicate_by_key(keyed).join(affected, "identity", "left")
        return joined.filter("kept IS NOT FALSE").select("row.*")

    retained = keyed.join(F.broadcast(affected), "identity", "left_anti")
    if not (duplicate_keys := affected.filter("kept")).isEmpty():
        retained = retained.union(
            _deduplicate_by_key(
                keyed.join(F.broadcast(duplicate_keys), "identity", "left_semi")
            )
        )
    return retained.select("row.*")


def resample_documents(
    documents: DataFrame, decisions: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Replicate each row according to its decision's ``times``, preserving all columns.

    Rows with the same id, text and ``also_by`` values split their total count evenly, with the
    remainder assigned deterministically, so one row is never substituted for another.
    """
    repeat_counts = decisions.groupBy(_document_key(F.col("text_hash"), also_by)).agg(
        F.expr("int(sum(times) DIV count(*)) AS times"),
        F.expr("sum(times) % count(*) AS spare"),
    )
    repeat_counts = scratch.save(
        repeat_counts.filter("times > 0 OR spare > 0"), "repeats"
    )
    keyed = _with_document_key(documents, repeat_counts, also_by)
    copies = F.explode(F.array_repeat("row", F.col("times"))).alias("row")
    resampled = lookup(keyed, repeat_counts, "identity").select(copies)
    if not (remainders := repeat_counts.filter("spare > 0")).isEmpty():
        candidates = lookup(keyed, scratch.save(remainders, "uneven"), "identity")
        resampled = resampled.union(_select_remainder_rows(candidates))
    return resampled.select("row.*")


def _document_key(hashed_text: Column, also_by: Sequence[str] = ()) -> Column:
    # A struct key makes the join null-safe.
    return F.struct("doc_id", hashed_text, *also_by).alias("identity")


def _with_document_key(
    documents: DataFrame, saved_decisions: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Pair each row with its join key, matching the saved key's nullability to avoid a reshuffle."""
    join_key = _document_key(text_hash(), also_by).cast(
        saved_decisions.schema["identity"].dataType
    )
    return documents.select(join_key.alias("identity"), F.struct("*").alias("row"))


def _deterministic_sort_key() -> Column:
    return F.xxhash64(F.col("row").cast("string"))


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per key. Spark prunes duplicates map-side; a join on the key reuses the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(_deterministic_sort_key())
    )
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def _select_remainder_rows(df: DataFrame) -> DataFrame:
    """Return the first ``spare`` rows per key, using a distributed sort to handle hot keys."""
    tiebreakers = {
        "tie": _deterministic_sort_key(),
        "serial": F.monotonically_increasing_id(),
    }
    df = scratch.save(df.withColumns(tiebreakers), "sharing")
    numbered = with_row_number(df, ["identity", *tiebreakers], "number")
    scratch.discard(df)
    group_starts = numbered.groupBy("identity").agg(F.min("number").alias("first"))
    return (
        lookup(numbered, group_starts, "identity")
        .filter("number - first < spare")
        .select("row")
    )
