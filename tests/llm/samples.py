"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookmill.sources.tables import small_table

SYLLABLES = {
    "aa": "ka to mi ra su ne ko ya".split(),
    "bb": "sch ung lich ver keit ö ß ei".split(),
    "cc": "да не по ст ро ви ль ще".split(),
}
# Output and intermediate column names used by the operators.
CLASHING_NAMES = """
    score kept times size taken target id fingerprint first row rows identity place text_hash chunk
    words cuts position digest recipe key block before origin weight quality piece start length ids
    offset sequence_id serial group symbols token count segment part found label statistics a.b
""".split()


def generate_text(seed: int, num_words: int = 120, language: str = "aa") -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=num_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "Two words",
    "123 456 !!!",
    " Leading and  doubled\n\nspace \n here ",
    "no break   wide 　space \x1c \x85  next \x00 nul",
    "İstanbul ΟΔΟΣ Straße é ́ 😀 😀 漢字かな it's we'll",
    "<|endoftext|> in <end of word> a text <|startoftext|>",
    "x" * 20_000,
    "again " * 5_000,
    generate_text(0, 30_000),
]
# The edge-case texts, plus null ids, a duplicate row, an id with two texts, and min/max bigint ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text(1)),
    (None, "Two words"),
    (50, generate_text(2)),
    (50, generate_text(2)),
    (51, generate_text(3)),
    (51, generate_text(4)),
    (-(2**63), generate_text(5)),
    (2**63 - 1, generate_text(5)),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``extra_ddl``, plus name-collision columns."""
    return with_clashing_columns(
        small_table(spark, rows, f"doc_id bigint, text string{extra_ddl}")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("x").alias(n) for n in CLASHING_NAMES if n not in df.columns)
    )
