"""Language identification with support for multilingual texts.

A text is modeled as a sequence of short monolingual spans, each scored by its character n-grams.
Expectation-maximization (EM) estimates the proportion of each language in a text. Languages are
added greedily to a text's mixture if they raise its log likelihood by more than a penalty (based on
Lui, Lau and Baldwin, TACL 2014).
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookmill.llm.batches import (
    SLICE_BYTES,
    flat,
    lengths_to_offsets,
    split_batches,
    to_struct_array,
    make_text_udf,
    sanitize_text,
    windows,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# N-gram hash buckets per language. The maximum is used unless the model would grow too large.
MAX_BUCKETS, MIN_BUCKETS = 2**17, 2**6
MAX_MODEL_BYTES = 64 * 2**20
# Likelihoods use memory per language, so text slices shrink as the number of languages grows.
LANGUAGES_PER_SLICE = 16
SPAN_LETTERS = 32
EM_ITERATIONS = 15
# Weight of the pooled distribution mixed into each language's own to smooth rare n-grams.
POOLED_SMOOTHING_WEIGHT = 0.01
# Cap on the log-likelihood ratio, in nats, that one span can contribute against a language.
SPAN_EVIDENCE = 30.0
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
SPACE = np.uint32(0x20)

PREDICTION_SCHEMA = """
    lang_pred string, score double, languages array<struct<lang: string, proportion: double>>
"""


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and log probabilities of the n-gram hash buckets."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    training_df: DataFrame, max_model_bytes: int = MAX_MODEL_BYTES
) -> LanguageModel:
    """Fit an n-gram model of ``text`` per ``lang``, ignoring rows with no label or no letters.

    The model takes at most ``max_model_bytes``, regardless of corpus size. The default allows about
    a quarter of a million distinct ``lang`` values; exceeding the limit raises a ``ValueError``.
    """
    labeled_df = training_df.filter("lang IS NOT NULL").select(
        "lang", sanitize_text().alias("text")
    )
    max_languages = max_model_bytes // (4 * MIN_BUCKETS)
    languages = sorted(
        row.lang for row in labeled_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    width = min(
        MAX_BUCKETS, 2 ** int(np.log2(max_model_bytes // (4 * max(len(languages), 1))))
    )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), width), np.int64)
        for batch in split_batches(batches, "text"):
            for lang in batch["lang"].unique():
                code_points, _ = _extract_code_points(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                lang_counts = counts[bisect_left(languages, lang.as_py())]
                for buckets in _iter_ngram_buckets(code_points, width):
                    lang_counts += np.bincount(buckets, minlength=width)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})

    partial_df = labeled_df.mapInArrow(count_ngrams, "cell bigint, count bigint")
    totals = partial_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), width))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return _build_smoothed_model(languages, counts)


def identify_languages(
    documents_df: DataFrame, model: LanguageModel, penalty: float = 12.0
) -> DataFrame:
    """Return each row's ``doc_id``, primary language ``lang_pred``, ``score`` and ``languages``.

    ``score`` is the primary language's proportion, smoothed with a uniform prior worth one span so
    that very short texts never get full confidence. Each additional language must improve the log
    likelihood by ``penalty`` nats plus half the log of the span count. Ties go to the language that
    sorts first.

    The result is ``und`` with score 0 if the text is null, empty or has no letters, or if the model
    has no languages. Texts are never truncated. Predictions depend only on the text, so null ids
    and duplicate rows are preserved; other columns are ignored. Empty input gives empty output.
    """
    broadcast_params = documents_df.sparkSession.sparkContext.broadcast(vars(model))
    predict_udf = make_text_udf(
        lambda texts: predict_languages(
            LanguageModel(**broadcast_params.value), texts, penalty
        ),
        PREDICTION_SCHEMA,
        SLICE_BYTES // (1 + len(model.languages) // LANGUAGES_PER_SLICE),
    )
    return documents_df.select("doc_id", predict_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


def predict_languages(
    model: LanguageModel, texts: pa.Array, penalty: float
) -> pa.StructArray:
    """Return one ``PREDICTION_SCHEMA`` struct per text."""
    labels = pa.array([*model.languages, UNDETERMINED])
    code_points, offsets = _extract_code_points(texts)
    span_text_indices, span_offsets = windows(offsets, SPAN_LETTERS)
    span_counts = np.bincount(span_text_indices, minlength=len(texts))
    proportions = np.zeros((len(texts), len(model.languages)))
    primary = np.full(len(texts), len(model.languages))
    score = np.zeros(len(texts))
    if model.languages and (has_spans := span_counts > 0).any():
        likelihoods = _compute_span_likelihoods(model, code_points, span_offsets)
        span_counts = span_counts[has_spans]
        mixtures = select_mixtures(likelihoods, span_counts, model.log_priors, penalty)
        proportions[has_spans], primary[has_spans] = mixtures.T, mixtures.argmax(axis=0)
        score[has_spans] = (mixtures.max(axis=0) * span_counts + 1 / len(mixtures)) / (
            span_counts + 1
        )

    is_present = proportions > 0
    components = to_struct_array(
        lang=labels.take(is_present.nonzero()[1]), proportion=proportions[is_present]
    )
    languages = pa.ListArray.from_arrays(
        lengths_to_offsets(is_present.sum(axis=1)), components
    )
    return to_struct_array(
        lang_pred=labels.take(primary), score=score.clip(0, 1), languages=languages
    )


def select_mixtures(
    likelihoods: np.ndarray,
    span_counts: np.ndarray,
    log_priors: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Greedily select mixture proportions (language x text) from likelihoods (language x span)."""
    monolingual_loglik = np.add.reduceat(
        np.log(likelihoods), lengths_to_offsets(span_counts)[:-1], axis=1
    )
    initial_lang = (monolingual_loglik + log_priors[:, None]).argmax(axis=0)
    proportions = (np.arange(len(likelihoods))[:, None] == initial_lang).astype(float)
    best_loglik = monolingual_loglik[initial_lang, np.arange(len(span_counts))]
    min_gain = penalty + np.log(span_counts) / 2

    unrestricted, max_loglik = fit_mixtures(
        likelihoods, span_counts, np.ones(proportions.shape, bool)
    )
    for candidates in np.argsort(-unrestricted, axis=0, kind="stable"):
        is_new = proportions[candidates, np.arange(len(span_counts))] == 0
        can_improve = is_new & (max_loglik - best_loglik > min_gain)
        if not len(active := np.flatnonzero(can_improve)):
            continue
        allowed = proportions[:, active] > 0
        allowed[candidates[active], np.arange(len(active))] = True
        proposed, loglik = fit_mixtures(
            likelihoods[:, can_improve.repeat(span_counts)],
            span_counts[active],
            allowed,
        )
        accepted = loglik - best_loglik[active] > min_gain[active]
        proportions[:, active[accepted]], best_loglik[active[accepted]] = (
            proposed[:, accepted],
            loglik[accepted],
        )
    return proportions


def fit_mixtures(
    likelihoods: np.ndarray, span_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's ``allowed`` languages and return proportions and log likelihoods."""
    starts = lengths_to_offsets(span_counts)[:-1]
    proportions = allowed / allowed.sum(axis=0)
    joint = proportions.repeat(span_counts, axis=1) * likelihoods
    for _ in range(EM_ITERATIONS):
        proportions = (
            np.add.reduceat(joint / joint.sum(axis=0), starts, axis=1) / span_counts
        )
        joint = proportions.repeat(span_counts, axis=1) * likelihoods
    return proportions, np.add.reduceat(np.log(joint.sum(axis=0)), starts)


def _build_smoothed_model(languages: list[str], counts: np.ndarray) -> LanguageModel:
    observed_langs = np.flatnonzero(counts.any(axis=1))
    totals = counts[observed_langs].sum(axis=1)
    frequencies = counts[observed_langs] / totals[:, None]
    pooled = (frequencies.sum(axis=0) + 1 / counts.shape[1]) / (len(observed_langs) + 1)
    probabilities = (
        1 - POOLED_SMOOTHING_WEIGHT
    ) * frequencies + POOLED_SMOOTHING_WEIGHT * pooled
    return LanguageModel(
        [languages[index] for index in observed_langs],
        np.log(totals / totals.sum()),
        np.log(probabilities).astype(np.float32),
    )


def _extract_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased, space-terminated words, and per-text offsets."""
    padded = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    code_points = np.frombuffer(
        flat(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    starts = lengths_to_offsets(pc.utf8_length(padded).to_numpy())[:-1]
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
    return np.where(is_letter, code_points, SPACE)[keep_mask], lengths_to_offsets(
        lengths
    )


def _iter_ngram_buckets(code_points: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each n, yield the hash bucket of the within-word n-gram ending at each position."""
    inside_word = np.roll(code_points, 1) != SPACE
    hashes = np.zeros(len(code_points), np.uint32)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        prefix_hashes = np.roll(hashes, 1) * inside_word
        hashes = (
            prefix_hashes + code_points + np.uint32(length << 24)
        ) * HASH_MULTIPLIER
        yield (hashes >> (33 - width.bit_length())).astype(np.intp)


def _compute_span_likelihoods(
    model: LanguageModel, code_points: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return likelihoods (language x span) relative to each span's most likely language."""
    loglik = np.zeros((len(model.languages), len(offsets) - 1))
    for buckets in _iter_ngram_buckets(code_points, model.log_probabilities.shape[1]):
        for lang_loglik, log_probs in zip(loglik, model.log_probabilities):
            lang_loglik += np.add.reduceat(log_probs.take(buckets), offsets[:-1])
    # Every character ends one n-gram of each length, so divide to avoid overcounting its evidence.
    return np.exp(
        ((loglik - loglik.max(axis=0)) / MAX_NGRAM_LENGTH).clip(min=-SPAN_EVIDENCE)
    )
