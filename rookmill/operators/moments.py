"""Vectorized per-group counts, means and centred cross products.

A row of moments holds a count, the means, and the upper triangle of the summed products of
deviations from those means. Each group is centred on its own means, which preserves precision for
values far from zero. Moments can be merged in any order (Chan, Golub and LeVeque, 1979).
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Per-task limits: input values buffered before a reduction, and moment values before a flush.
CELLS_PER_CHUNK = 2**19
MAX_BUFFERED_CELLS = 2**23
# Minimum average products per group that justify a separate matrix multiplication for each group.
PRODUCTS_PER_CALL = 4_000


def compute_moments(
    columns: np.ndarray, starts: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return a row of moments for each contiguous group beginning at an offset in ``starts``.

    ``columns`` has shape ``(n_columns, n_rows)``.
    """
    sizes = np.diff(starts, append=columns.shape[1])
    counts = sizes if weights is None else np.add.reduceat(weights, starts)
    # Shift by each group's first value so that a constant gets an exact mean and zero variance.
    origins = columns[:, starts]
    centred = columns - origins.repeat(sizes, axis=1)
    shifts = (
        np.add.reduceat(centred if weights is None else centred * weights, starts, 1)
        / counts
    )
    centred -= shifts.repeat(sizes, axis=1)
    if weights is not None:
        centred *= np.sqrt(weights)

    upper = np.triu_indices(len(columns))
    if columns.shape[1] * len(upper[0]) >= PRODUCTS_PER_CALL * len(starts):
        products = np.array(
            [(x @ x.T)[upper] for x in np.split(centred, starts[1:], axis=1)]
        )
    else:
        rows = [
            np.add.reduceat(centred[n:] * centred[n], starts, 1)
            for n in range(len(columns))
        ]
        products = np.vstack(rows).T
    return np.column_stack([counts, (origins + shifts).T, products])


def merge_moments(moments: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Merge each contiguous group of ``moments`` over ``width`` columns into a single row.

    Every count must be positive.
    """
    merged = compute_moments(
        np.ascontiguousarray(moments[:, 1 : 1 + width].T), starts, moments[:, 0]
    )
    merged[:, 1 + width :] += np.add.reduceat(moments[:, 1 + width :], starts)
    return merged


def reduce_batches(
    batches: Iterable[pa.RecordBatch], by: Sequence[str], width: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into a ``sums`` column of moments, grouped by the ``by`` columns.

    The input need not be sorted. Besides the keys, it has either ``width`` value columns or partial
    ``sums`` to merge. The buffer is flushed when full, so a group may yield several rows.
    """
    partials: list[pa.Table] = []
    for chunk in _coalesce_batches(batches):
        partials.append(_reduce_moments(chunk, by, width))
        if sum(map(len, partials[1:])) >= len(partials[0]):
            partials = [_reduce_moments(pa.concat_tables(partials), by, width)]
        if partials[0].nbytes > 8 * MAX_BUFFERED_CELLS:
            yield from partials.pop(0).to_batches()
    if partials:
        yield from _reduce_moments(pa.concat_tables(partials), by, width).to_batches()


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= 8 * CELLS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _reduce_moments(table: pa.Table, by: Sequence[str], width: int) -> pa.Table:
    starts = np.zeros(1, np.int64)
    if by:
        keys = (table[name].combine_chunks().dictionary_encode("encode") for name in by)
        codes = np.stack([key.indices.to_numpy() for key in keys])
        order = np.lexsort(codes.astype(np.min_scalar_type(codes.max())))
        starts = np.flatnonzero(np.diff(codes[:, order], prepend=-1).any(axis=0))
        table = table.take(order)
    values = table.drop_columns(list(by))
    if "sums" in values.column_names:
        partials = (
            values["sums"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        )
        moments = merge_moments(partials, starts, width)
    else:
        moments = compute_moments(
            np.stack([col.to_numpy() for col in values.columns]), starts
        )
    sums = pa.ListArray.from_arrays(
        np.arange(len(moments) + 1) * moments.shape[1], moments.ravel()
    )
    return pa.table({**{name: table[name].take(starts) for name in by}, "sums": sums})
