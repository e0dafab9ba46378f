"""The index queries in DuckDB SQL, over views of the input tables."""

from rookmill.functions.text import STOP_WORDS


def tokenize_sql(text: str) -> str:
    # Unicode lowercases a dotted capital I (U+0130) to two characters, but DuckDB's lower() doesn't.
    lowered = f"lower(replace(coalesce({text}, ''), chr(304), 'i' || chr(775)))"
    return rf"""list_filter(regexp_extract_all({lowered}, '[\p{{L}}\p{{N}}_]+'),
        lambda run: regexp_full_match(run, '[a-z]{{2,}}') AND run NOT IN {tuple(STOP_WORDS)})"""


INDEX = f"""
tokenized AS (SELECT id, indexed, {tokenize_sql("content")} AS tokens FROM corpus_docs),
occurrences AS (
    SELECT id AS doc_id, indexed, len(tokens) AS length, unnest(tokens) AS word,
           generate_subscripts(tokens, 1) AS place
    FROM tokenized
), frequencies AS (
    SELECT doc_id, indexed, word, count(*) AS occurrences, count(*) / any_value(length) AS tf
    FROM occurrences GROUP BY 1, 2, 3
), words AS (
    SELECT word, count(*) AS df,
           ln(((SELECT count(*) FROM corpus_docs) + 1) / (count(*) + 1)) + 1 AS idf
    FROM frequencies GROUP BY 1
), postings AS (SELECT *, tf * idf AS weight FROM frequencies JOIN words USING (word))"""

TOKENS = f"WITH {INDEX} SELECT id, tokens FROM tokenized"
TERM_FREQUENCIES = f"WITH {INDEX} SELECT doc_id, word, occurrences, tf FROM frequencies"
DOCUMENT_FREQUENCIES = f"WITH {INDEX} SELECT * FROM words"
FULL_INDEX = f"WITH {INDEX} SELECT doc_id, word, tf, df, weight FROM postings"
FULL_INDEX_WEIGHTS = f"WITH {INDEX} SELECT doc_id, word, df, weight FROM postings"

VOCABULARY = f"""
WITH {INDEX}, firsts AS (
    SELECT * FROM occurrences
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY indexed DESC, doc_id, place) = 1
)
SELECT word, row_number() OVER (ORDER BY indexed DESC, doc_id, place) AS word_id,
       doc_id AS first_doc_id, NOT indexed AS is_new
FROM firsts
"""

BATCH_WEIGHTED_INDEX = f"""
WITH {INDEX},
sizes AS (SELECT indexed, count(*) AS n FROM corpus_docs GROUP BY 1),
batch_words AS (SELECT indexed, word, count(*) AS df FROM frequencies GROUP BY 1, 2),
latest AS (SELECT word, first(df ORDER BY indexed) AS stored_df FROM batch_words GROUP BY 1)
SELECT doc_id, word, tf * (ln((n + 1) / (df + 1)) + 1) AS weight, stored_df
FROM frequencies JOIN sizes USING (indexed) JOIN batch_words USING (indexed, word)
JOIN latest USING (word)
"""

WEIGHT_DRIFT = f"""
SELECT word, stored_df, df, max(abs(batch.weight / rebuilt.weight - 1)) AS max_drift
FROM ({BATCH_WEIGHTED_INDEX}) batch JOIN ({FULL_INDEX_WEIGHTS}) rebuilt USING (doc_id, word)
GROUP BY 1, 2, 3 HAVING stored_df != df OR max_drift > 1e-9
"""

KEYWORDS = f"""
WITH {INDEX}
SELECT doc_id,
       (row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, word))::INT
           AS word_rank,
       word, weight
FROM postings QUALIFY word_rank <= 5
"""
