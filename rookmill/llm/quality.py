"""A document quality classifier using boosted trees over statistics of the full text.

The forest is fitted on a bounded sample of the labelled documents. It has a fixed size of a few
kilobytes and is shipped in the task closure, so scoring is a single scan with no shuffle.
"""

import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookmill.llm.batches import lengths_to_offsets, make_text_udf
from rookmill.llm.boosted_trees import BoostingParams, Forest, fit_forest
from rookmill.llm.text_statistics import FEATURE_NAMES, compute_text_statistics

log = logging.getLogger(__name__)

MAX_EXAMPLES = 50_000
QUALITY_THRESHOLD = 0.7


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a classifier for ``labels.quality`` (0 or 1) on at most ``max_examples`` documents.

    The training set is the labelled documents with the smallest ``doc_id`` hashes. Label rows with
    a null or no matching document are skipped. Duplicate ids are reduced to one example, using the
    mean label and one deterministically chosen text. With no labels, every text scores 0.5.
    """
    sampled_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", extract_features("text").alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(examples):
        log.warning("no document has a label, so every text scores 0.5")
    features = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_forest(features, examples["label"].to_numpy(), params)


def score_quality(
    documents: DataFrame, forest: Forest, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``) per row.

    The score depends only on the full text. Null text is scored as empty text, whose features are
    all 0. Null ids and duplicate rows are preserved; other columns are ignored. Empty input gives
    an empty result.
    """
    scored_df = documents.select("doc_id", quality_score("text", forest).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    documents: DataFrame, forest: Forest, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose quality score is at least ``threshold``, preserving all columns."""
    return documents.filter(quality_score("text", forest) >= threshold)


def quality_score(text: Column | str, forest: Forest) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(forest.probabilities(compute_text_statistics(texts)))

    return make_text_udf(score_batch, "double")(text)


def extract_features(text: Column | str) -> Column:
    """Return the feature vector of a text, in ``text_statistics.FEATURE_NAMES`` order."""

    def featurize_batch(texts: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets([len(FEATURE_NAMES)] * len(texts))
        return pa.ListArray.from_arrays(offsets, compute_text_statistics(texts).ravel())

    return make_text_udf(featurize_batch, "array<float>")(text)
