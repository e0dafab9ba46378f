"""Score texts with a hidden Markov language model over the whole vocabulary of a corpus.

States emit symbols, and symbols emit tokens. The most frequent tokens each have a dedicated symbol.
The rest share symbols by suffix, weighted by their add-one smoothed counts, as in a class-based
model (Brown et al., Computational Linguistics 1992). This keeps the emission table at a fixed size,
while the exact token counts grow with the corpus and stay in a distributed table.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookmill.llm.batches import (
    to_binary_array,
    flat,
    lengths_to_offsets,
    split_batches,
    iter_slices,
    to_struct_array,
    make_text_udf,
    sanitize_text,
)
from rookmill.llm.hidden_markov import (
    HiddenMarkovModel,
    fit_hidden_markov,
    get_symbol_dtype,
)
from rookmill.operators.joins import lookup
from rookmill.sources import scratch

NUM_STATES = 16
NUM_ITERATIONS = 6
# Symbol 0 marks the end of a text, followed by the suffix symbols and the dedicated token symbols.
SUFFIX_SYMBOLS = 8191
SUFFIX_BYTES = 4
TOKEN_SYMBOLS = 16384
MIN_SYMBOL_COUNT = 20
# The most frequent short tokens are broadcast (40 MB at most). Counts for the rest are joined.
MAX_CACHED_TOKENS = 2**19
MAX_CACHED_TOKEN_BYTES = 64
# Longer sequences go in a separate partition so that training can batch many of them per step.
LONG_SEQUENCE_BYTES = 4096
TEXT_BYTES_PER_CALL = 4 * 2**20

SCORED_SCHEMA = """
    n_tokens bigint, held_known bigint, held_log10 double, others array<string>, path_log10 double
"""


@dataclass(frozen=True)
class Vocabulary:
    """The ``counts`` of all training tokens, and the subset cached by broadcast (``held``)."""

    counts: DataFrame
    tokens: int
    distinct: int
    held: Broadcast


@dataclass(frozen=True)
class TextModel:
    """A fitted model. ``symbol_mass`` sums count + 1 over a symbol's tokens and one unseen token."""

    vocabulary: Vocabulary
    symbol_mass: np.ndarray
    chain: HiddenMarkovModel


def fit_text_model(
    documents_df: DataFrame,
    states: int = NUM_STATES,
    iterations: int = NUM_ITERATIONS,
    held_tokens: int = MAX_CACHED_TOKENS,
    token_symbols: int | None = TOKEN_SYMBOLS,
    seed: int = 42,
) -> TextModel:
    """Fit a model on all tokens in ``text``; duplicate rows are counted separately.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    Texts and words are never truncated. ``token_symbols`` sets the model size: the maximum number
    of tokens with a dedicated symbol. With ``None``, every cached token that occurs at least
    ``MIN_SYMBOL_COUNT`` times gets one.
    """
    vocabulary = _build_vocabulary(documents_df, held_tokens, token_symbols)
    mass = _compute_symbol_mass(vocabulary)
    sequences_df = documents_df.select(
        _symbols("text", vocabulary.held).alias("symbols")
    )
    is_long = F.length("symbols") > LONG_SEQUENCE_BYTES
    sequences_df = scratch.save(
        sequences_df.withColumn("long", is_long), "symbols", partitionBy="long"
    )
    hmm = fit_hidden_markov(sequences_df, mass / mass.sum(), states, iterations, seed)
    scratch.discard(sequences_df)
    return TextModel(vocabulary, mass, hmm)


def score_texts(documents_df: DataFrame, model: TextModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole text, marginalized over all state paths.
    ``base_score`` is its log10 probability under an add-one smoothed unigram model.

    A null or empty text has only the end-of-text token. Unseen tokens have a count of 0 before
    smoothing, so scores are finite even if the training set was empty. Null ids and duplicate rows
    are preserved; other columns are ignored. Texts and words are never truncated. Empty input gives
    empty output.
    """
    vocabulary = model.vocabulary
    broadcast_vocab = model.vocabulary.held
    # With these emission weights, P(token | state) = weight * (count + 1).
    scaled_params = {
        **vars(model.chain),
        "emissions": model.chain.emissions / model.symbol_mass,
    }
    broadcast_params = documents_df.sparkSession.sparkContext.broadcast(scaled_params)

    # Encode and score in one UDF, because separate UDFs would each get their own Python worker.
    @F.arrow_udf(SCORED_SCHEMA)
    def score_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            _encode_texts(texts[s], broadcast_vocab.value)
            for s in iter_slices(texts, TEXT_BYTES_PER_CALL)
        ]
        encoded = pa.RecordBatch.from_struct_array(pa.concat_arrays(chunks))
        hmm = HiddenMarkovModel(**broadcast_params.value)
        sequences = flat(encoded["symbols"], get_symbol_dtype(hmm.emissions.shape[1]))
        path_log10 = pa.array(hmm.log10_likelihoods(*sequences))
        return (
            encoded.drop_columns("symbols")
            .append_column("path_log10", path_log10)
            .to_struct_array()
        )

    scored_df = documents_df.select(
        "doc_id", score_batch(sanitize_text()).alias("text")
    )
    indexed_df = scored_df.select(
        "doc_id", "text.*", F.monotonically_increasing_id().alias("row")
    )
    materialized_df = scratch.save(indexed_df, "scored")

    uncached_tokens_df = materialized_df.select(
        "row", F.explode("others").alias("token")
    )
    uncached_scores_df = (
        lookup(uncached_tokens_df, vocabulary.counts, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("count") + 1)).alias("log10"),
        )
    )
    log10_counts = F.expr("held_log10 + coalesce(log10, 0)")
    log10_normalizer = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return materialized_df.join(uncached_scores_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        F.expr("held_known + coalesce(known, 0)").alias("n_known"),
        (log10_counts - F.col("n_tokens") * log10_normalizer).alias("base_score"),
        (log10_counts + F.col("path_log10")).alias("score"),
    )


def split_tokens(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text. The end-of-text token is the empty string, so no word collides with it."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def look_up_tokens(
    tokens: pa.Array, cached_vocab: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's symbol and count; the count is 0 for tokens not in ``cached_vocab``."""
    ranks = (
        pc.index_in(tokens, value_set=cached_vocab["token"])
        .fill_null(len(cached_vocab))
        .to_numpy()
    )
    token_bytes, offsets = flat(tokens)
    lengths = np.diff(offsets)
    suffixes = np.zeros(len(tokens), np.uint32)
    padded = np.append(token_bytes, np.uint8(0))
    for i in range(1, SUFFIX_BYTES + 1):
        suffixes = suffixes << 8 | padded.take(offsets[1:] - i, mode="clip") * (
            lengths >= i
        )
    symbols = np.where(lengths > 0, 1 + suffixes % SUFFIX_SYMBOLS, 0)
    num_token_symbols = len(_get_tokens_with_symbols(cached_vocab))
    symbols = np.where(
        (ranks < num_token_symbols) & (lengths > 0), 1 + SUFFIX_SYMBOLS + ranks, symbols
    )
    counts = np.append(cached_vocab["count"].to_numpy(), 0)[ranks]
    return (
        symbols.astype(get_symbol_dtype(1 + SUFFIX_SYMBOLS + num_token_symbols)),
        counts,
    )


def _get_tokens_with_symbols(cached_vocab: pa.Table) -> pa.Table:
    """Return the leading rows of ``cached_vocab``, whose tokens have dedicated symbols."""
    return cached_vocab[: pc.sum(cached_vocab["has_symbol"], min_count=0).as_py()]


def _build_vocabulary(
    documents_df: DataFrame, held_tokens: int, token_symbols: int | None
) -> Vocabulary:
    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", TEXT_BYTES_PER_CALL):
            token_counts = split_tokens(batch["text"]).flatten().value_counts()
            yield pa.record_batch(token_counts.flatten(), ["token", "count"])

    texts_df = documents_df.select(sanitize_text().alias("text"))
    partial_df = texts_df.mapInArrow(count_tokens, "token string, count bigint")
    counts_df = scratch.save(
        partial_df.groupBy("token").agg(F.sum("count").alias("count")), "tokens"
    )

    # The histogram is safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
    is_short = F.octet_length("token") <= MAX_CACHED_TOKEN_BYTES
    histogram = (
        counts_df.groupBy("count").agg(F.count("*"), F.count_if(is_short)).toArrow()
    )
    histogram = histogram.sort_by([("count", "descending")])
    frequencies, num_distinct, num_short = (
        column.to_numpy() for column in histogram.columns
    )
    count_cutoff = int(frequencies[num_short.cumsum() > held_tokens].max(initial=0))
    cached_vocab = counts_df.filter(
        is_short & (F.col("count") > count_cutoff)
    ).toArrow()
    cached_vocab = cached_vocab.sort_by(
        [("count", "descending"), ("token", "ascending")]
    ).combine_chunks()
    num_token_symbols = np.count_nonzero(
        cached_vocab["count"].to_numpy()[:token_symbols] >= MIN_SYMBOL_COUNT
    )
    cached_vocab = cached_vocab.append_column(
        "has_symbol", pa.array(np.arange(len(cached_vocab)) < num_token_symbols)
    )
    broadcast_vocab = documents_df.sparkSession.sparkContext.broadcast(cached_vocab)
    return Vocabulary(
        counts_df,
        int(frequencies @ num_distinct),
        int(num_distinct.sum()),
        broadcast_vocab,
    )


def _compute_symbol_mass(vocabulary: Vocabulary) -> np.ndarray:
    broadcast_vocab = vocabulary.held
    num_symbols = (
        1 + SUFFIX_SYMBOLS + len(_get_tokens_with_symbols(broadcast_vocab.value))
    )

    def compute_partial_mass(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokens_with_symbols = _get_tokens_with_symbols(broadcast_vocab.value)
        mass = np.zeros(num_symbols)
        for batch in batches:
            symbols, _ = look_up_tokens(batch["token"], tokens_with_symbols)
            mass += np.bincount(symbols, batch["count"].to_numpy() + 1, num_symbols)
        symbols = np.flatnonzero(mass)
        yield pa.record_batch({"symbol": symbols, "mass": mass[symbols]})

    partial_df = vocabulary.counts.mapInArrow(
        compute_partial_mass, "symbol bigint, mass double"
    )
    totals = partial_df.groupBy("symbol").agg(F.sum("mass").alias("mass")).toArrow()
    return 1.0 + np.bincount(
        totals["symbol"].to_numpy(), totals["mass"].to_numpy(), num_symbols
    )


def _symbols(text_col: Column | str, broadcast_vocab: Broadcast) -> Column:
    def encode(texts: pa.Array) -> pa.Array:
        token_lists = split_tokens(texts)
        symbols, _ = look_up_tokens(
            token_lists.flatten(), _get_tokens_with_symbols(broadcast_vocab.value)
        )
        return to_binary_array(
            symbols, lengths_to_offsets(token_lists.value_lengths().to_numpy())
        )

    return make_text_udf(encode, "binary")(text_col)


def _encode_texts(texts: pa.Array, cached_vocab: pa.Table) -> pa.StructArray:
    """Return each text's symbols, its partial score from cached tokens, and its uncached tokens."""
    token_lists = split_tokens(texts)
    tokens = token_lists.flatten()
    offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
    symbols, counts = look_up_tokens(tokens, cached_vocab)
    lengths = np.diff(offsets)
    num_cached = np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64)
    return to_struct_array(
        symbols=to_binary_array(symbols, offsets),
        n_tokens=lengths,
        held_known=num_cached,
        held_log10=np.add.reduceat(np.log10(counts + 1), offsets[:-1]),
        others=pa.ListArray.from_arrays(
            lengths_to_offsets(lengths - num_cached), tokens.filter(counts == 0)
        ),
    )
