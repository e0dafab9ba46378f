"""The matrix products and regression sums in DuckDB SQL, over views of the input tables."""

_CELLS = """
placed AS (
    SELECT DISTINCT *, i >= 0 AND i < n_rows AND j >= 0 AND j < n_cols AS inside
    FROM matrix_cells JOIN matrix_shapes USING (matrix_name)
), factors AS (SELECT * FROM placed WHERE inside AND v != 0)"""


def _product_sql(left: str, right: str) -> str:
    return f"""
    SELECT a.i, b.j AS k, sum(a.v * b.v) AS v FROM factors a JOIN factors b ON a.j = b.i
    WHERE a.matrix_name = '{left}' AND b.matrix_name = '{right}' GROUP BY 1, 2"""


def _index_range_sql(matrix_name: str, dimension_col: str) -> str:
    return f"(SELECT range({dimension_col}) FROM matrix_shapes WHERE matrix_name = '{matrix_name}')"


DENSE_PRODUCT = f"""
WITH {_CELLS}
SELECT i, k, coalesce(v, 0) AS v
FROM (SELECT i, unnest({_index_range_sql("dense_b", "n_cols")}) AS k
      FROM (SELECT unnest({_index_range_sql("dense_a", "n_rows")}) AS i))
LEFT JOIN ({_product_sql("dense_a", "dense_b")}) USING (i, k)
"""

SPARSE_PRODUCT = f"WITH {_CELLS} {_product_sql('sparse_a', 'sparse_b')}"

TALL_PRODUCT = f"""
WITH {_CELLS}
SELECT i, k, coalesce(v, 0) AS v
FROM (SELECT DISTINCT i, unnest({_index_range_sql("small", "n_cols")}) AS k
      FROM placed WHERE inside AND matrix_name = 'tall')
LEFT JOIN ({_product_sql("tall", "small")}) USING (i, k)
"""

SHAPE_CHECK = f"""
WITH {_CELLS}
SELECT l.matrix_name AS left_name, r.matrix_name AS right_name, l.n_cols = r.n_rows AS compatible,
       (SELECT count(*) FROM placed WHERE NOT inside AND matrix_name = l.matrix_name) AS left_stray,
       (SELECT count(*) FROM placed WHERE NOT inside AND matrix_name = r.matrix_name)
           AS right_stray,
       if(l.n_cols = r.n_rows,
          (SELECT count(*) FROM factors a JOIN factors b ON a.j = b.i
           WHERE a.matrix_name = l.matrix_name AND b.matrix_name = r.matrix_name),
          NULL) AS multiplications
FROM matrix_shapes l, matrix_shapes r
"""

NORMAL_EQUATIONS = """
WITH usable AS (
    SELECT [1, x1, x2, x3, x4, x5, x6, x7, y] AS v FROM observations
    WHERE isfinite(COLUMNS('^(x[1-7]|y)$'))
)
SELECT (cell // 9)::INT AS row_idx, (cell % 9)::INT AS col_idx,
       (SELECT coalesce(sum(v[cell // 9 + 1] * v[cell % 9 + 1]), 0) FROM usable) AS total
FROM range(72) cells(cell)
"""
