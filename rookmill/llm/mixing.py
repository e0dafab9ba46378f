"""Mix sources according to target weights, using only built-in Spark expressions.

Each source first contributes as many full epochs as its target allows. The remainder is a weighted
sample without replacement (Efraimidis and Spirakis, Information Processing Letters 2006): each
document gets an exponentially distributed key divided by its quality weight, and documents are
selected in key order until the remaining budget is used up.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookmill.llm.batches import sanitize_text
from rookmill.llm.copies import replicate_rows
from rookmill.llm.prefix_sums import with_exclusive_prefix_sum
from rookmill.llm.selection import text_hash
from rookmill.operators.joins import lookup
from rookmill.operators.partitioning import get_shuffle_partitions
from rookmill.sources import scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LINE_PATTERN = r"[^\n]+"
# Matches from a word's first symbol, repeated !/? or run of capitals to the end of the word.
NOISY_WORD_PATTERN = r"(?=[^a-z ])(?:[\p{S}#%&*@\\_{}]|[!?]{2}|\p{Lu}{3})\S*+"
LONG_WORD_BYTES = 20
HEAPS_EXPONENT = 0.75
WEIGHT_POWER = 4
QUALITY_RANGE = (1e-6, 1e6)


def mix_sources(
    documents: DataFrame,
    weight: Column,
    total_share: float = 1.0,
    max_epochs: int = 1,
    quality: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Compute how many ``times`` each row appears in the mix. Sizes are in words.

    A budget of ``total_share`` of all words is allocated to sources by ``weight``, an expression
    over ``source``, ``source_size`` and ``source_rank`` (zero-based, by code point, nulls last).
    Each ``target`` is capped at ``max_epochs`` times the source size, and the excess is
    redistributed by weight. ``quality`` is an expression over the documents and defaults to
    ``prose_quality_weight``. Documents are never split, so each source's total is within half a
    document of its target.

    Returns every row with ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words,
    including repeats), ``times``, ``source`` and ``text_hash``. The result is deterministic for the
    same rows and ``seed``. Null text has size 0, and a null source is treated as its own source. A
    source with no words or no positive weight has target 0. Null or non-positive quality is clamped
    to the minimum. Key ties are broken by id, duplicate rows are selected sequentially, and other
    columns are ignored. Texts and words are never truncated. Empty input gives an empty result.
    """
    keyed_df = documents.select(
        "doc_id",
        text_hash(),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct("source").alias("origin"),
        F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
        (prose_quality_weight("text") if quality is None else quality)
        .cast("double")
        .alias("quality"),
    )
    keyed_df = keyed_df.withColumn("key", _sampling_key(seed)).drop("quality")
    # Duplicates share a key and can't be split across blocks, so collapse them into a row and count.
    keyed_df = scratch.save(
        keyed_df.groupBy(*keyed_df.columns).agg(F.count("*").alias("rows")), "keys"
    )
    targets = _with_target_sizes(
        _compute_source_weights(keyed_df, weight), total_share, max_epochs
    )

    # Equal-width buckets of log(key) each hold under 1 / partitions of a source, for any weights.
    block = F.floor(F.log("key") * get_shuffle_partitions(documents.sparkSession))
    sort_cols = ["key", "doc_id", "text_hash"]
    bucketed_df = keyed_df.withColumn("block", block)
    cumulative_df = with_exclusive_prefix_sum(
        bucketed_df, "before", F.expr("size * rows"), "block", sort_cols, ["origin"]
    )
    cumulative_df = scratch.save(
        lookup(cumulative_df, targets, "origin").drop("key", "block"), "queue"
    )
    scratch.discard(keyed_df)

    full_epochs = F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    remaining_budget = F.col("target") - full_epochs * F.col("source_size")
    repeat_count = full_epochs + (
        F.expr("before + (row - 1) * size + size / 2") < remaining_budget
    ).cast("bigint")
    return replicate_rows(cumulative_df, "rows", "row").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (repeat_count * F.col("size")).alias("taken"),
        repeat_count.alias("times"),
        "origin.source",
        "text_hash",
    )


def cycle_source_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` to sources cyclically, in ``source_rank`` order."""
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    return F.get(weight_array, (F.col("source_rank") % len(weights)).cast("int"))


def prose_quality_weight(text: Column | str) -> Column:
    """Return a language-agnostic quality weight from 0 to 1, based on Rae et al. (2021).

    Multiplies three ratios that are close to 1 for prose: the fraction of words without symbols,
    repeated !/? or runs of capitals; the fraction of distinct lines; and the vocabulary size
    relative to what Heaps' law predicts for the text's length. The product is raised to a power so
    that a single low ratio is penalised heavily. Text with no words has weight 0.
    """
    text = sanitize_text(text)
    words, lines = (
        F.regexp_extract_all(text, F.lit(pattern), 0)
        for pattern in (WORD_PATTERN, LINE_PATTERN)
    )
    # Scripts without spaces would otherwise count as a few long words.
    word_count = F.greatest(F.size(words), F.octet_length(text) / LONG_WORD_BYTES)
    clean_word_ratio = 1 - F.try_divide(
        F.regexp_count(text, F.lit(NOISY_WORD_PATTERN)), word_count
    )
    distinct_line_ratio = F.try_divide(F.size(F.array_distinct(lines)), F.size(lines))
    expected_vocab_size = F.pow(F.greatest(F.size(words), F.lit(1)), HEAPS_EXPONENT)
    vocab_ratio = F.least(
        F.size(F.array_distinct(words)) / expected_vocab_size, F.lit(1.0)
    )
    return F.coalesce(
        F.pow(clean_word_ratio * distinct_line_ratio * vocab_ratio, WEIGHT_POWER),
        F.lit(0.0),
    )


def _sampling_key(seed: int) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), 12)
    uniform = (bits + 0.5) / float(2**52)
    min_quality, max_quality = map(F.lit, QUALITY_RANGE)
    return -F.log(uniform) / F.least(
        F.greatest(F.nanvl("quality", min_quality), min_quality), max_quality
    )


def _compute_source_weights(keyed_df: DataFrame, weight: Column) -> DataFrame:
    """Compute each source's size, rank and weight.

    Sources are not collected to the driver, because a corpus may have one per website.
    """
    source_order = F.asc_nulls_last("source")
    sizes_df = keyed_df.groupBy("origin").agg(F.expr("sum(size * rows) AS source_size"))
    partitioned_df = sizes_df.withColumn(
        "source", F.col("origin.source")
    ).repartitionByRange(source_order)
    partitioned_df = scratch.save(
        partitioned_df.withColumn("range", F.spark_partition_id()), "sources"
    )
    ranked_df = with_exclusive_prefix_sum(
        partitioned_df, "source_rank", F.lit(1), "range", [source_order]
    )
    clamped_weight = F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    weighted_df = scratch.save(
        ranked_df.withColumn("weight", clamped_weight), "weights"
    )
    scratch.discard(partitioned_df)
    return weighted_df


def _with_target_sizes(
    sources: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Allocate target sizes by weight, redistributing the excess until no more sources are capped."""
    max_words = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (
            F.col("weight") * words_per_weight >= max_words
        )
        remaining_words, remaining_weight = sources.agg(
            F.sum("source_size") * total_share
            - F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not remaining_weight
            or remaining_words / remaining_weight <= words_per_weight
        ):
            target = F.least(F.col("weight") * words_per_weight, max_words)
            return sources.select("origin", "source_size", target.alias("target"))
        words_per_weight = remaining_words / remaining_weight
