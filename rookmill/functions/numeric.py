"""Numeric helpers that handle nulls, non-finite values and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def all_finite(*columns: str) -> Column:
    """Return whether none of the columns is null, NaN or infinite; never null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    conditions = [f"abs(double(`{name}`)) < double('inf')" for name in columns]
    return F.expr(f"coalesce({' AND '.join(conditions) or 'true'}, false)")
