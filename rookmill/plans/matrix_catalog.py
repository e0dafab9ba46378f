"""Load named matrices from a cells table and a shapes table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookmill.operators.matrices import Matrix


def load_matrices(cells: DataFrame, shapes: DataFrame, *names: str) -> list[Matrix]:
    """Return the named matrices with their declared shapes, ready for multiplication."""
    name_col = F.col("matrix_name")
    shape_by_name = {
        row.matrix_name: row for row in shapes.filter(name_col.isin(*names)).collect()
    }
    if unknown_names := sorted(set(names) - set(shape_by_name)):
        raise ValueError(f"no shape is declared for {', '.join(unknown_names)}")
    return [
        Matrix(
            cells.filter(name_col == n),
            shape_by_name[n].n_rows,
            shape_by_name[n].n_cols,
        )
        for n in names
    ]
