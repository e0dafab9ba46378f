"""Multiplication of matrices stored in coordinate (COO) format as ``(i, j, v)`` cells.

Missing and null cells are treated as zero, duplicate cells count once, and cells outside the
declared shape are ignored. Products are returned as ``(i, k, v)`` cells.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rookmill.operators.joins import lookup, salted_join

BLOCK_SIDE = 1_024
# A right operand with at most this many declared cells is inlined into the plan as literals.
INLINE_CELLS = 512


@dataclass(frozen=True)
class Matrix:
    cells: DataFrame
    n_rows: int
    n_cols: int

    def stored(self) -> DataFrame:
        """Return the in-bounds cells, including nulls, zeros and duplicates."""
        return self.cells.where(_in_bounds(self.n_rows, self.n_cols)).select(
            "i", "j", "v"
        )

    def nonzero(self) -> DataFrame:
        """Return the distinct in-bounds cells that are neither null nor zero."""
        return self.stored().where("v != 0").distinct()


def multiply(a: Matrix, b: Matrix) -> DataFrame:
    """Return the dense product, with one row per cell, including zeros.

    The operands are split into blocks, and each matching pair of blocks is multiplied by NumPy in
    a task, so the individual products are never materialized as rows.
    """
    _check_inner_sizes(a, b)
    cell_ids = a.cells.sparkSession.range(a.n_rows * b.n_cols)
    zeros = cell_ids.selectExpr(
        f"id DIV {b.n_cols} AS i", f"id % {b.n_cols} AS k", "0D AS v"
    )
    return _sum_products(_block_products(a, b).unionByName(zeros))


def multiply_sparse(a: Matrix, b: Matrix) -> DataFrame:
    """Return the product cells to which at least one pair of non-zero cells contributes."""
    _check_inner_sizes(a, b)
    return _sum_products(_cell_products(a, b))


def multiply_rows(a: Matrix, b: Matrix) -> DataFrame:
    """Return a dense product row for each row of ``a`` that has a stored cell.

    A small ``b`` is inlined to avoid a join: one shuffle groups the cells of ``a`` by row, and each
    row is then multiplied independently.
    """
    _check_inner_sizes(a, b)
    if not 0 < b.n_rows * b.n_cols <= INLINE_CELLS:
        col_indices = F.expr(
            f"explode(slice(sequence(0L, {b.n_cols}), 1, {b.n_cols})) AS k"
        )
        zeros = (
            a.stored()
            .select("i")
            .distinct()
            .select("i", col_indices, F.lit(0.0).alias("v"))
        )
        return _sum_products(_cell_products(a, b).unionByName(zeros))
    terms = [["0D"] for _ in range(b.n_cols)]
    for j, k, value in sorted(b.nonzero().dropDuplicates(["i", "j"]).collect()):
        terms[k].append(f"a{j} * double('{value!r}')")
    entries = [
        F.expr(f"coalesce(max(if(j = {j}, v, NULL)), 0) AS a{j}")
        for j in range(a.n_cols)
    ]
    product_row = ", ".join(" + ".join(column_terms) for column_terms in terms)
    return (
        a.stored()
        .groupBy("i")
        .agg(*entries)
        .selectExpr("i", f"posexplode(array({product_row})) AS (k, v)")
        .selectExpr("i", "bigint(k) AS k", "v")
    )


def check_shapes(cells: DataFrame, shapes: DataFrame) -> DataFrame:
    """Report shape compatibility, out-of-bounds cells and multiplication count per matrix pair.

    ``cells`` must have a ``matrix_name`` column. The multiplication count is derived from the cell
    counts of each column and row, without computing the product.
    """
    # The result has a row for every pair, so cross join with a salted join on a constant key.
    left = shapes.selectExpr("0 AS catalog", "matrix_name AS left_name", "n_cols")
    right = shapes.selectExpr("0 AS catalog", "matrix_name AS right_name", "n_rows")
    pairs = salted_join(left, right, ["catalog"]).selectExpr(
        "*", "n_cols = n_rows AS compatible"
    )
    joined = lookup(cells, shapes, "matrix_name")
    in_bounds = _in_bounds(F.col("n_rows"), F.col("n_cols"))
    out_of_bounds = (
        joined.where(~in_bounds).groupBy("matrix_name").agg(F.count_distinct("i", "j"))
    )
    nonzero_cells = joined.where(in_bounds & (F.col("v") != 0)).drop("v").distinct()
    col_counts = nonzero_cells.groupBy("matrix_name", "n_cols", "j").count()
    row_counts = nonzero_cells.groupBy("matrix_name", "n_rows", "i").count()
    multiplication_counts = (
        col_counts.toDF("left_name", "size", "index", "left_cells")
        .join(
            row_counts.toDF("right_name", "size", "index", "right_cells"),
            ["size", "index"],
        )
        .groupBy("left_name", "right_name")
        .agg(F.expr("sum(left_cells * right_cells) AS multiplications"))
    )
    return (
        pairs.join(multiplication_counts, ["left_name", "right_name"], "left")
        .join(out_of_bounds.toDF("left_name", "left_stray"), "left_name", "left")
        .join(out_of_bounds.toDF("right_name", "right_stray"), "right_name", "left")
        .selectExpr(
            "left_name",
            "right_name",
            "compatible",
            "coalesce(left_stray, 0) AS left_stray",
            "coalesce(right_stray, 0) AS right_stray",
            "if(compatible, coalesce(multiplications, 0), NULL) AS multiplications",
        )
    )


def _in_bounds(n_rows: Column | int, n_cols: Column | int) -> Column:
    i, j = F.col("i"), F.col("j")
    return (i >= 0) & (i < n_rows) & (j >= 0) & (j < n_cols)


def _check_inner_sizes(a: Matrix, b: Matrix) -> None:
    if a.n_cols != b.n_rows:
        raise ValueError(
            f"cannot multiply a {a.n_rows} x {a.n_cols} matrix by a {b.n_rows} x {b.n_cols} matrix:"
            " the inner sizes differ"
        )


def _cell_products(a: Matrix, b: Matrix) -> DataFrame:
    factors = salted_join(
        a.nonzero().toDF("i", "j", "a"), b.nonzero().toDF("j", "k", "b"), ["j"]
    )
    return factors.selectExpr("i", "k", "a * b AS v")


def _block_products(a: Matrix, b: Matrix) -> DataFrame:
    def group_by_block(
        cells: DataFrame, other_axis: str, other_size: int
    ) -> GroupedData:
        block_ids = [
            f"{axis} DIV {BLOCK_SIDE} AS {axis}_block" for axis in cells.columns[:2]
        ]
        last_block = max(other_size - 1, 0) // BLOCK_SIDE
        replicas = f"explode(sequence(0L, {last_block})) AS {other_axis}_block"
        return cells.selectExpr("*", *block_ids, replicas).groupBy(
            "i_block", "j_block", "k_block"
        )

    left = group_by_block(a.nonzero(), "k", b.n_cols)
    right = group_by_block(b.nonzero().toDF("j", "k", "v"), "i", a.n_rows)
    return left.cogroup(right).applyInPandas(
        _multiply_blocks, "i bigint, k bigint, v double"
    )


def _multiply_blocks(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    inner_indices = np.union1d(left["j"], right["j"])

    def to_dense(cells: pd.DataFrame, axis: str) -> tuple[np.ndarray, np.ndarray]:
        labels, positions = np.unique(cells[axis], return_inverse=True)
        values = np.zeros((len(labels), len(inner_indices)))
        values[positions, np.searchsorted(inner_indices, cells["j"])] = cells["v"]
        return labels, values

    (row_indices, a), (col_indices, b) = to_dense(left, "i"), to_dense(right, "k")
    product = a @ b.T
    i, k = np.nonzero(product)
    return pd.DataFrame({"i": row_indices[i], "k": col_indices[k], "v": product[i, k]})


def _sum_products(terms: DataFrame) -> DataFrame:
    return terms.groupBy("i", "k").agg(F.sum("v").alias("v"))
