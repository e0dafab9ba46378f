"""Helpers for exploding computed array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prepare_for_explode(column_name: str) -> Column:
    """Wrap an expensive array column so that ``explode`` evaluates it only once.

    When a bare column is exploded, Spark infers a filter for empty arrays and pushes it down, which
    duplicates the underlying expression. No filter is inferred for other expressions.
    """
    return F.flatten(F.array(column_name))
