"""Apply a Python function row by row without materializing many rows as Python objects."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Flush results to Spark after reading this many characters or bytes.
SLICE_LENGTH = 2**18


def map_rows(
    func: Callable, column: Column | str, result_type: str, once: bool = False
) -> Column:
    """Call ``func`` with each value of a column, or with the fields of each struct.

    The input batch stays in Arrow format and results are yielded in small slices, so a worker needs
    little memory beyond that batch. ``once`` marks the UDF as nondeterministic, which prevents
    Spark from duplicating the call in filters.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def row_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in _iter_row_slices(batch):
                yield pa.array([func(*row) for row in rows], arrow_type)

    return (row_udf.asNondeterministic() if once else row_udf)(column)


def _iter_row_slices(batch: pa.Array) -> Iterator[list[tuple]]:
    fields = batch.flatten() if pa.types.is_struct(batch.type) else [batch]
    rows, length = [], 0
    for scalars in zip(*fields):
        rows.append(row := tuple(scalar.as_py() for scalar in scalars))
        length += sum(len(value) for value in row if isinstance(value, str | bytes))
        if length >= SLICE_LENGTH:
            yield rows
            rows, length = [], 0
    if rows:
        yield rows
