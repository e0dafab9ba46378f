"""The corpus queries in DuckDB SQL, over views of the input tables."""

from rookmill.queries.index_sql import INDEX

LINKS_WITH_URLS = """
WITH owned AS (SELECT id, url, min(id) OVER (PARTITION BY url) AS owner FROM corpus_docs)
SELECT DISTINCT s.owner AS source_id, t.owner AS target_id, s.url AS source_url, t.url AS target_url
FROM doc_links l JOIN owned s ON s.id = l.source_id JOIN owned t ON t.id = l.target_id
"""

UPDATED_RANKS = """
SELECT id, url, coalesce(latest, pagerank) AS pagerank, indexed, latest IS NOT NULL AS updated
FROM corpus_docs
LEFT JOIN (SELECT doc_id AS id, arg_max(pagerank, update_id) AS latest FROM rank_updates GROUP BY 1)
    USING (id)
"""

PENDING_DOCUMENTS = "SELECT id, content FROM corpus_docs WHERE NOT indexed"

REQUESTED_DOCUMENTS = """
SELECT DISTINCT request_id, id, url, title, pagerank
FROM doc_requests JOIN corpus_docs ON id = doc_id
"""

TOP_RANKS = """
SELECT list_name,
       (row_number() OVER (PARTITION BY list_name ORDER BY pagerank DESC, id))::INT AS place,
       id, url, title, pagerank
FROM (SELECT *, unnest(['all', 'ranked']) AS list_name FROM corpus_docs)
WHERE list_name = 'all' OR pagerank != 1 QUALIFY place <= 10
"""

CORPUS_COUNTS = f"""
WITH {INDEX}
SELECT (SELECT count(*) FROM corpus_docs) AS documents, count(DISTINCT word) AS words,
       (SELECT count(*) FROM doc_links) AS links, count(*) AS indexed_terms,
       count(DISTINCT doc_id) AS indexed_documents
FROM frequencies WHERE indexed
"""

READINESS = f"""
SELECT documents > 5 AND links + indexed_terms > 0 AS has_data, documents > 10 AS crawl_done,
       indexed_terms > 0 AS index_done,
       EXISTS (SELECT 1 FROM corpus_docs WHERE pagerank != 1) AS rank_done,
       (SELECT count(*) FROM corpus_docs WHERE NOT indexed) AS pending_documents,
       (SELECT count(*) FROM corpus_docs WHERE pagerank = 1) AS unranked_documents
FROM ({CORPUS_COUNTS})
"""
