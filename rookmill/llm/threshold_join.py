"""Inner-product threshold joins with norm bounds, based on L2AP (Anastasiu and Karypis, ICDE 2014).

Each task builds inverted indexes over its own vectors, omitting any suffix whose norm is too small
for a query to reach its threshold. Queries accumulate partial scores from the postings, and by the
Cauchy-Schwarz inequality the product of the two suffix norms bounds the rest of the score. Exact
integer inner products are computed only for the candidate pairs that these bounds cannot prune.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookmill.llm.batches import lengths_to_offsets

# Limit task memory by capping the size of each index and of the intermediate scores.
CELLS_PER_INDEX = 2**19
CELLS_PER_STEP = 2**20
# Maximum number of distinct prefix lengths in an index.
CUTS = 16
# Within a task, queries and rows are joined only if their labels fall in the same bucket.
LABEL_CLASSES = 16
# Floating-point error tolerance, relative to the product of two norms.
ROUNDING_TOLERANCE = 1e-9

MATCH_SCHEMA = "window bigint, id bigint, score bigint"


class Queries(NamedTuple):
    """A batch of query vectors, stored as the rows of an integer matrix, with ids and labels."""

    ids: np.ndarray
    labels: pa.Array
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Queries":
        ids, labels, vectors = (
            table[name].combine_chunks() for name in ("id", "label", "vector")
        )
        return cls(ids.to_numpy(), labels, to_matrix(vectors))

    def take(self, indices: np.ndarray) -> "Queries":
        return Queries(
            self.ids[indices], self.labels.take(indices), self.vectors[indices]
        )


class Windows(NamedTuple):
    """Numbered, inclusive score ranges, each belonging to one ``query``, sorted by query."""

    number: np.ndarray
    query: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, selector: np.ndarray) -> "Windows":
        return Windows(*(values[selector] for values in self))


class PrefixIndex:
    """An inverted index of ``vectors``, omitting each one's longest suffix below ``norm_threshold``.

    Dimensions are sorted by descending sum of squares so that the suffixes are long. Vectors with
    the same prefix length form a tier, whose posting lists are stored as one dense matrix.
    """

    def __init__(self, vectors: np.ndarray, norm_threshold: float):
        self._vectors = vectors
        self._dimensions = np.argsort(
            -np.square(vectors, dtype=float).sum(axis=0), kind="stable"
        )
        values = vectors[:, self._dimensions].astype(float)
        suffix_norms = _compute_suffix_norms(values)
        self._longest = suffix_norms[:, 0].max(initial=0)
        width = vectors.shape[1]
        step = -(-width // CUTS)
        min_prefix_lens = np.count_nonzero(
            suffix_norms[:, :-1] >= norm_threshold * (1 - ROUNDING_TOLERANCE), axis=1
        )
        self.cuts = np.minimum(-(-min_prefix_lens // step) * step, width)
        self._tiers = []
        for prefix_len in np.unique(self.cuts[self.cuts > 0]):
            rows = np.flatnonzero(self.cuts == prefix_len)
            self._tiers.append(
                (
                    prefix_len,
                    rows,
                    values[rows, :prefix_len].T.copy(),
                    suffix_norms[rows, prefix_len],
                )
            )

    def candidates(
        self, queries: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return a 2 x N array of (query, vector) index pairs whose score may be in range."""
        values = queries[:, self._dimensions].astype(float)
        suffix_norms = _compute_suffix_norms(values)
        tolerance = ROUNDING_TOLERANCE * suffix_norms[:, 0] * self._longest
        low = (low - tolerance)[:, None]
        high = (high + tolerance)[:, None]
        pairs = [np.empty((2, 0), int)]
        for prefix_len, rows, postings, unindexed_norms in self._tiers:
            partial = values[:, :prefix_len] @ postings
            suffix_bound = np.outer(suffix_norms[:, prefix_len], unindexed_norms)
            query_idx, posting_idx = np.nonzero(
                (partial + suffix_bound >= low) & (partial - suffix_bound <= high)
            )
            pairs.append(np.stack([query_idx, rows[posting_idx]]))
        return np.hstack(pairs)

    def scores(self, queries: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Compute the exact inner product of each pair."""
        chunks = np.array_split(
            pairs, 1 + pairs.shape[1] * queries.shape[1] // CELLS_PER_STEP, 1
        )
        products = [
            np.einsum("ij,ij->i", queries[q], self._vectors[row]) for q, row in chunks
        ]
        return np.concatenate(products)


def threshold_join(
    rows: DataFrame, queries: Queries, windows: Windows, same_label: bool, k: int
) -> DataFrame:
    """Return each score window's top ``k`` of ``rows`` (``id``, ``label``, integer ``vector``).

    A row is eligible if its id differs from the query's and its label matches the query's (or
    differs, if ``same_label`` is false). The queries are broadcast to avoid shuffling ``rows``.
    """
    active_queries, remapped_indices = np.unique(windows.query, return_inverse=True)
    payload = tuple(queries.take(active_queries)), tuple(
        windows._replace(query=remapped_indices)
    )
    broadcast = rows.sparkSession.sparkContext.broadcast(payload)

    def join_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_batch = Queries(*broadcast.value[0])
        all_windows = Windows(*broadcast.value[1])
        labels = query_batch.labels.dictionary_encode()
        width = query_batch.vectors.shape[1]
        query_codes = labels.indices.to_numpy()
        chunk_size = 1 + CELLS_PER_INDEX // width
        num_buckets = LABEL_CLASSES if same_label else 1
        for chunk in (
            b[start : start + chunk_size]
            for b in batches
            for start in range(0, len(b), chunk_size)
        ):
            ids = chunk["id"].to_numpy()
            vectors = to_matrix(chunk["vector"], width)
            row_codes = (
                pc.index_in(chunk["label"], labels.dictionary).fill_null(-1).to_numpy()
            )
            for bucket in np.intersect1d(
                query_codes % num_buckets, row_codes % num_buckets
            ):
                bucket_rows = np.flatnonzero(row_codes % num_buckets == bucket)
                bucket_windows = all_windows.take(
                    query_codes[all_windows.query] % num_buckets == bucket
                )
                for matched, row, score in _iter_matches(
                    vectors[bucket_rows], query_batch.vectors, bucket_windows
                ):
                    row = bucket_rows[row]
                    eligible = (
                        row_codes[row] == query_codes[matched.query]
                    ) == same_label
                    eligible &= ids[row] != query_batch.ids[matched.query]
                    yield _select_local_top_k(
                        matched.number[eligible], ids[row][eligible], score[eligible], k
                    )

    return select_top_k_matches(
        rows.select("id", "label", "vector").mapInArrow(join_partition, MATCH_SCHEMA), k
    )


def select_top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each window's top ``k`` distinct matches with a ``rank`` by descending score, then id."""
    window_spec = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    return (
        matches.withColumn("rank", F.dense_rank().over(window_spec))
        .filter(f"rank <= {k}")
        .distinct()
    )


def to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded or truncated to ``width`` (default: max length)."""
    lengths = vectors.value_lengths().to_numpy()
    width = width or int(lengths.max(initial=1))
    matrix = np.zeros((len(vectors), width), np.int64)
    if lengths.max(initial=0) > width:
        vectors = pc.list_slice(vectors, 0, width)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _iter_matches(
    vectors: np.ndarray, queries: np.ndarray, windows: Windows
) -> Iterator[tuple]:
    """Yield (matching windows, vector indices, scores) in chunks of bounded size."""
    active_queries, window_starts, window_counts = np.unique(
        windows.query, return_index=True, return_counts=True
    )
    queries = queries[active_queries]
    low = np.minimum.reduceat(windows.low, window_starts)
    high = np.maximum.reduceat(windows.high, window_starts)
    index = PrefixIndex(
        vectors, (low / np.linalg.norm(queries, axis=1).clip(min=1)).min()
    )
    chunk_size = 1 + CELLS_PER_STEP // (len(vectors) * int(window_counts.max()))
    for start in range(0, len(active_queries), chunk_size):
        chunk = slice(start, start + chunk_size)
        pairs = index.candidates(queries[chunk], low[chunk], high[chunk])
        query = start + pairs[0]
        row = pairs[1]
        score = index.scores(queries[chunk], pairs)
        repeats = window_counts[query] * (
            (low[query] <= score) & (score <= high[query])
        )
        pair_idx = np.repeat(np.arange(len(score)), repeats)
        candidates = windows.take(
            window_starts[query[pair_idx]]
            + np.arange(len(pair_idx))
            - lengths_to_offsets(repeats)[pair_idx]
        )
        in_range = (candidates.low <= score[pair_idx]) & (
            score[pair_idx] <= candidates.high
        )
        yield candidates.take(in_range), row[pair_idx[in_range]], score[
            pair_idx[in_range]
        ]


def _select_local_top_k(
    windows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Apply the same selection as ``select_top_k_matches`` to one task's matches."""
    matches = np.stack([windows, ids, scores])[:, np.lexsort([ids, -scores, windows])]
    is_first_occurrence = np.ones(len(ids), bool)
    is_first_occurrence[1:] = (matches[:, 1:] != matches[:, :-1]).any(axis=0)
    matches = matches[:, is_first_occurrence]
    ranks = np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0])
    return pa.record_batch(
        [values[ranks < k] for values in matches], ["window", "id", "score"]
    )


def _compute_suffix_norms(values: np.ndarray) -> np.ndarray:
    """Return the L2 norm of every suffix of each row, ending with 0 for the empty suffix."""
    squares = np.pad(np.square(values), ((0, 0), (0, 1)))
    return np.sqrt(np.cumsum(squares[:, ::-1], axis=1))[:, ::-1]
