"""A discrete hidden Markov model, trained with Baum-Welch on Spark (Rabiner, Proc. IEEE 1989).

Each task vectorizes over all sequences in a batch, so a time step is one small matrix product.
Forward probabilities are normalized at every step, and the product of the scaling factors is the
exact likelihood for a sequence of any length. Training holds the forward probabilities for one
window of steps at a time, and recomputes them from window checkpoints during the backward pass.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookmill.llm.batches import SLICE_BYTES, flat, lengths_to_offsets, split_batches

# Number of symbols, across all sequences in a batch, whose forward probabilities stay in memory.
WINDOW_SYMBOLS = 2**19
# A step costs about the same for one sequence as for this many, so long ones go in large batches.
SEQUENCES_PER_STEP = 256
MAX_BATCH_BYTES = 32 * 2**20
# A high initial value lets states converge on languages and topics within a few iterations.
INITIAL_SELF_TRANSITION_PROB = 0.98
# Smoothing weights: the background distribution for emissions, the uniform one for transitions.
BACKGROUND_SMOOTHING_WEIGHT = 0.02
UNIFORM_SMOOTHING_WEIGHT = 1e-4


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Initial state, transition and emission probabilities."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 marginal likelihood of each sequence delimited by ``offsets``."""
        totals = np.zeros(len(offsets) - 1)
        for scales, _, _ in self._forward(
            _PackedSequences(symbols, offsets).between(), self.initial[None]
        ):
            totals[: len(scales)] += np.log10(scales)
        return totals[np.argsort(_argsort_by_length_desc(offsets))]

    def expected_counts(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        window_symbols: int = WINDOW_SYMBOLS,
    ) -> np.ndarray:
        """Return the expected initial, transition and emission counts, one row per state."""
        packed = _PackedSequences(symbols, offsets)
        checkpoints = [self.initial[None]]
        windows = packed.windows(window_symbols)
        for window in windows[:-1]:
            ((_, _, state_probs),) = deque(
                self._forward(packed.between(*window), checkpoints[-1]), 1
            )
            checkpoints.append(state_probs @ self.transitions)

        transitions_t = np.ascontiguousarray(self.transitions.T)
        transition_sums = np.zeros(transitions_t.shape)
        next_weighted_beta = transitions_t[:0]
        emission_counts = np.zeros(self.emissions.shape)
        for window in reversed(windows):
            steps = list(packed.between(*window))
            forward = list(self._forward(steps, checkpoints.pop()))
            end = sum(map(len, steps))
            posteriors = np.empty((len(transitions_t), end), transitions_t.dtype)
            while forward:
                _, weights, state_probs = forward.pop()
                num_continuing = len(next_weighted_beta)
                transition_sums += state_probs[:num_continuing].T @ next_weighted_beta
                beta = next_weighted_beta @ transitions_t
                state_probs[:num_continuing] *= beta
                posteriors[:, end - len(state_probs) : end] = state_probs.T
                end -= len(state_probs)
                weights[:num_continuing] *= beta
                next_weighted_beta = weights
            observations = np.concatenate(steps, dtype=np.intp)
            for state_counts, state_posteriors in zip(emission_counts, posteriors):
                state_counts += np.bincount(
                    observations, state_posteriors, len(state_counts)
                )
        return np.column_stack(
            [
                state_probs.sum(axis=0),
                transition_sums * self.transitions,
                emission_counts,
            ]
        )

    def _forward(
        self, steps: Iterable[np.ndarray], predicted: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each step's scales, then scaled emissions and state probabilities (sequence x state)."""
        emissions_by_symbol = np.ascontiguousarray(self.emissions.T)
        # Repeats a row's sum in each column, as NumPy is slow to broadcast along such short rows.
        ones = np.ones_like(self.transitions)
        for observations in steps:
            weights = emissions_by_symbol.take(observations, axis=0)
            state_probs = weights * predicted[: len(observations)]
            scales = state_probs @ ones
            state_probs /= scales
            weights /= scales
            predicted = state_probs @ self.transitions
            yield scales[:, 0].copy(), weights, state_probs


def get_symbol_dtype(symbols: int) -> str:
    """Return the storage dtype for an alphabet of size ``symbols``."""
    return "<u2" if symbols <= 2**16 else "<u4"


def fit_hidden_markov(
    sequences_df: DataFrame,
    background: np.ndarray,
    num_states: int,
    num_iterations: int,
    seed: int,
) -> HiddenMarkovModel:
    """Train on the binary column ``symbols``; ``background`` is each symbol's overall probability.

    Each iteration scans all sequences once. Expected counts are pre-aggregated per task and summed
    by Spark, so the driver collects only a table the size of the model.
    """
    noise = np.random.default_rng(seed).exponential(size=(num_states, len(background)))
    model = HiddenMarkovModel(
        np.full(num_states, 1 / num_states),
        INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
        + (1 - INITIAL_SELF_TRANSITION_PROB) / num_states,
        _smooth_probabilities(
            background * noise, background, BACKGROUND_SMOOTHING_WEIGHT
        ),
    )
    uniform = np.full(num_states, 1 / num_states)
    for _ in range(num_iterations):
        initial, transitions, emissions = np.hsplit(
            aggregate_expected_counts(sequences_df, model), [1, 1 + num_states]
        )
        model = HiddenMarkovModel(
            _smooth_probabilities(initial.T, uniform, UNIFORM_SMOOTHING_WEIGHT)[0],
            _smooth_probabilities(transitions, uniform, UNIFORM_SMOOTHING_WEIGHT),
            _smooth_probabilities(emissions, background, BACKGROUND_SMOOTHING_WEIGHT),
        )
    return model


def aggregate_expected_counts(
    sequences_df: DataFrame, model: HiddenMarkovModel
) -> np.ndarray:
    """Sum ``HiddenMarkovModel.expected_counts`` over all partitions."""
    num_states, num_symbols = model.emissions.shape
    shape = (num_states, 1 + num_states + num_symbols)
    state_cols = [f"state_{state}" for state in range(num_states)]
    float32_params = {
        name: values.astype(np.float32) for name, values in vars(model).items()
    }
    broadcast_params = sequences_df.sparkSession.sparkContext.broadcast(float32_params)

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = HiddenMarkovModel(**broadcast_params.value)
        counts = np.zeros(shape)
        for batch in _batch_by_length(batches):
            counts += local_model.expected_counts(
                *flat(batch["symbols"], get_symbol_dtype(num_symbols))
            )
        events = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"event": events, **dict(zip(state_cols, counts.take(events, axis=1)))}
        )

    schema = ", ".join(["event bigint", *(f"{name} double" for name in state_cols)])
    partial_df = sequences_df.select("symbols").mapInArrow(
        compute_partial_counts, schema
    )
    totals = (
        partial_df.groupBy("event")
        .agg(*(F.sum(name).alias(name) for name in state_cols))
        .toArrow()
    )
    broadcast_params.destroy()
    counts = np.zeros(shape)
    counts[:, totals["event"].to_numpy()] = [
        totals[name].to_numpy() for name in state_cols
    ]
    return counts


def _batch_by_length(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sequences by length, since a batch takes as many steps as its longest sequence."""
    for batch in batches:
        lengths = pc.binary_length(batch["symbols"])
        batch_bytes = np.clip(
            SEQUENCES_PER_STEP * pc.max(lengths).as_py(), SLICE_BYTES, MAX_BATCH_BYTES
        )
        yield from split_batches(
            [batch.take(pc.sort_indices(lengths))], "symbols", batch_bytes
        )


def _argsort_by_length_desc(offsets: np.ndarray) -> np.ndarray:
    return np.argsort(-np.diff(offsets), kind="stable")


class _PackedSequences:
    """A time-major view of variable-length sequences, sorted by descending length."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        order = _argsort_by_length_desc(offsets)
        lengths = np.diff(offsets)[order]
        self._symbols = symbols
        self._starts = offsets[order]
        self._running = np.searchsorted(-lengths, -np.arange(lengths[0]))

    def between(self, start: int = 0, end: int | None = None) -> Iterator[np.ndarray]:
        for step, num_active in enumerate(self._running[start:end].tolist(), start):
            yield self._symbols[step:].take(self._starts[:num_active])

    def windows(self, size: int) -> list[tuple[int, int]]:
        """Return the (start, end) steps of consecutive windows of about ``size`` symbols each."""
        _, starts = np.unique(
            lengths_to_offsets(self._running)[:-1] // size, return_index=True
        )
        return list(pairwise([*starts.tolist(), len(self._running)]))


def _smooth_probabilities(
    counts: np.ndarray, prior: np.ndarray, weight: float
) -> np.ndarray:
    """Normalize and smooth each row of counts so no probability is below ``weight * prior``."""
    counts = counts + prior
    return (1 - weight) * counts / counts.sum(axis=1, keepdims=True) + weight * prior
