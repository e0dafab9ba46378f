"""Text tokenization for indexing and search."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English words too common to be worth indexing.
STOP_WORDS = """
    a an and are at be been being but by can could did do does for had has have
    in is may might must of on or shall should the to was were will with would
""".split()

# Java lookbehind works on whole code points only if the pattern contains a non-BMP literal.
_WORD_CHAR_PATTERN = "[\\p{L}\\p{N}_\N{MATHEMATICAL BOLD CAPITAL A}]"
_WORD_PATTERN = f"(?<!{_WORD_CHAR_PATTERN})[a-z]{{2,}}+(?!{_WORD_CHAR_PATTERN})"


def tokenize(text: Column | str) -> Column:
    """Extract lowercased whole words of two or more letters a-z, in order, excluding stop words.

    Words adjacent to a digit, an underscore or any other letter are skipped, so ``abc1`` and
    ``café`` produce no tokens. Null input returns an empty array.
    """
    words = F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0), F.array()
    )
    return F.filter(words, lambda word: ~word.isin(STOP_WORDS))
