"""Process Arrow batches inside tasks, using size-limited slices to bound worker memory."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**20


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def quoted(name: str) -> str:
    """Quote a column name that may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap a function on Arrow string arrays as a UDF over a sanitized text column."""

    @F.arrow_udf(result_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts, slice_bytes)]
        )

    return lambda text: text_udf(sanitize_text(text))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``slice_bytes`` of data in ``column``."""
    for batch in batches:
        for row_slice in iter_slices(batch[column], slice_bytes):
            yield batch[row_slice]


def iter_slices(values: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Yield contiguous slices of at most ``slice_bytes``; an oversized value gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, side="right"))
            - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Split segments into windows of ``width`` and return their segment indices and offsets.

    The last window of each segment may be shorter.
    """
    window_counts = -(-np.diff(offsets) // width)
    segment_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    window_idx = (
        np.arange(len(segment_idx)) - lengths_to_offsets(window_counts)[segment_idx]
    )
    return segment_idx, np.append(
        offsets[segment_idx] + window_idx * width, offsets[-1]
    )


def flat(values: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return a flat NumPy view of a string or binary array, along with its value offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    flat_values = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def to_binary_array(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build one binary value per segment of ``flat_values``; the inverse of ``flat``."""
    byte_offsets = pa.array(offsets * flat_values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(flat_values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
