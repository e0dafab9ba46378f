"""Predefined queries over a directory of Parquet tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that write tables use a new
scratch directory; call the job in ``rookmill.plans`` or ``rookmill.streaming`` to set the path.
The ``*_sql`` modules define equivalent DuckDB SQL queries, and the tests compare the results.
"""
