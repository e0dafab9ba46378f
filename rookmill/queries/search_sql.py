"""The search queries in DuckDB SQL, over views of the input tables."""

from rookmill.queries.index_sql import INDEX, tokenize_sql

_SEARCH = f"""
{INDEX},
requests AS (SELECT DISTINCT *, {tokenize_sql("query_text")} AS tokens FROM search_log),
terms AS (
    SELECT query_id, query_text, asked_at, unnest(tokens) AS word,
           generate_subscripts(tokens, 1)::INT AS token_no
    FROM requests
), scores AS (
    SELECT query_id, doc_id, sum(weight * idf) AS text_score,
           0.7 * text_score + 30 * any_value(pagerank) AS score
    FROM terms JOIN postings USING (word) JOIN corpus_docs ON id = doc_id GROUP BY 1, 2
)"""


def _rank_by_score_sql(score_expr: str) -> str:
    return f"(row_number() OVER (PARTITION BY query_id ORDER BY -round({score_expr}, 9), doc_id))::INT"


RESOLVED_QUERY_TERMS = (
    f"WITH {_SEARCH} SELECT query_id, token_no, word, df FROM terms NATURAL JOIN words"
)

CANDIDATES = f"""
WITH {_SEARCH}
SELECT query_text, doc_id, count(*)::INT AS shared_words
FROM (SELECT DISTINCT query_text, word FROM terms) JOIN frequencies USING (word) GROUP BY 1, 2
"""

WEIGHT_SUM_HITS = f"""
WITH {_SEARCH}
SELECT query_id, {_rank_by_score_sql("sum(weight)")} AS hit_rank, doc_id, sum(weight) AS score
FROM (SELECT DISTINCT query_id, word FROM terms) JOIN postings USING (word)
GROUP BY query_id, doc_id QUALIFY hit_rank <= 100
"""

BLENDED_HITS = f"""
WITH {_SEARCH}
SELECT query_id, hit_rank, id, url, title, pagerank, score, tokens AS matched_words
FROM (SELECT *, {_rank_by_score_sql("score")} AS hit_rank FROM scores)
JOIN requests USING (query_id) JOIN corpus_docs ON id = doc_id
WHERE coalesce(search_method IN ('doc_at_a_time', 'term_at_a_time'), true)
  AND hit_rank <= coalesce(top_k, 10)
"""

BLENDED_SCORES = f"SELECT query_id, hit_rank, id AS doc_id, score FROM ({BLENDED_HITS})"

PAGERANK_EFFECT = f"""
WITH {_SEARCH}
SELECT query_id, doc_id, text_score, score,
       if(by_text <= 10, by_text, NULL) AS text_rank,
       if(blended <= 10, blended, NULL) AS blended_rank
FROM (SELECT *, {_rank_by_score_sql("text_score")} AS by_text, {_rank_by_score_sql("score")} AS blended FROM scores)
WHERE by_text <= 10 OR blended <= 10
"""

UNKNOWN_WORDS = f"""
WITH {_SEARCH}
SELECT word, count(DISTINCT query_id) AS queries,
       count(DISTINCT query_id) FILTER (
           query_id NOT IN (SELECT query_id FROM terms JOIN words USING (word))) AS empty_queries,
       max(asked_at) AS last_asked_at
FROM terms ANTI JOIN words USING (word) GROUP BY 1
"""

SPELLING_SUGGESTIONS = f"""
WITH {_SEARCH}, fixes AS (
    SELECT typo.word, words.word AS correction, levenshtein(typo.word, words.word) AS edits
    FROM (SELECT word FROM terms EXCEPT SELECT word FROM words) typo
    JOIN words ON levenshtein(typo.word, words.word) <= 2
    QUALIFY row_number() OVER (PARTITION BY typo.word ORDER BY edits, df DESC, correction) = 1
), corrected AS (
    SELECT *, coalesce(correction, word) AS suggested FROM terms LEFT JOIN fixes USING (word)
)
SELECT query_id, string_agg(suggested, ' ' ORDER BY token_no) AS suggestion,
       sum(edits)::INT AS edits,
       (SELECT count(DISTINCT doc_id) FROM terms t JOIN frequencies USING (word)
        WHERE t.query_id = c.query_id) AS matches_before,
       (SELECT count(DISTINCT doc_id) FROM corrected t JOIN frequencies f ON f.word = t.suggested
        WHERE t.query_id = c.query_id) AS matches_after
FROM corrected c GROUP BY query_id HAVING sum(c.edits) > 0
"""
