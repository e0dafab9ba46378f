"""Parse fields from raw CSV lines.

Spark's CSV reader maps both empty and missing fields to null, so it can't tell whether a line was
truncated. These expressions preserve the distinction.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The contents of a quoted field, where quotes are escaped by doubling.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def split_fields(line: Column) -> Column:
    """Split on commas outside quotes, keeping the quotes. An unclosed quote runs to end of line."""
    field_pattern = F.lit(f',((?:"{_QUOTED_TEXT_PATTERN})?+[^,]*+)')
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), field_pattern, 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    quoted_text, suffix = (
        F.regexp_extract(field, f'(?s)"({_QUOTED_TEXT_PATTERN})"?(.*)', n)
        for n in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_strict_integer(text: Column, data_type: str) -> Column:
    """Parse an optional sign and ASCII digits; return null for anything else or on overflow."""
    return F.regexp_extract(text, r"\A[+-]?[0-9]+\z", 0).try_cast(data_type)
