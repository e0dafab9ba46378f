"""The non-iterative graph queries in DuckDB SQL, over views of the input tables."""

_GRAPH = """
edges AS (
    SELECT * FROM doc_links
    WHERE source_id IN (SELECT id FROM corpus_docs) AND target_id IN (SELECT id FROM corpus_docs)
), vertices AS (
    SELECT id, pagerank, regexp_extract(url, '://([^/]*)', 1) AS host,
           (SELECT count(*) FROM edges WHERE source_id = id) AS out_degree
    FROM corpus_docs
)"""

OUTGOING_LINKS = """
SELECT DISTINCT source_id AS doc_id, target_id FROM doc_links
WHERE source_id IN (SELECT doc_id FROM doc_requests)
"""

INCOMING_LINKS = """
SELECT DISTINCT target_id AS doc_id, source_id FROM doc_links
WHERE target_id IN (SELECT doc_id FROM doc_requests)
"""

ADJACENCY = f"""
WITH {_GRAPH}, pairs AS (SELECT DISTINCT * FROM edges)
SELECT id, list_sort(array(SELECT target_id FROM pairs WHERE source_id = id)) AS targets,
       (SELECT count(*) FROM pairs WHERE source_id = id) AS out_degree,
       (SELECT count(*) FROM pairs WHERE target_id = id) AS in_degree
FROM vertices
"""

HOST_SUMMARY = f"""
WITH {_GRAPH}, hops AS (
    SELECT s.host AS origin, t.host AS destination
    FROM edges JOIN vertices s ON s.id = source_id JOIN vertices t ON t.id = target_id
)
SELECT host, documents,
       (SELECT count(*) FROM hops WHERE origin = host AND destination = host) AS internal_links,
       (SELECT count(*) FROM hops WHERE origin = host AND destination != host) AS outgoing_links,
       (SELECT count(*) FROM hops WHERE origin != host AND destination = host) AS incoming_links,
       (SELECT count(DISTINCT origin) FROM hops WHERE origin != host AND destination = host)
           AS linking_hosts
FROM (SELECT host, count(*) AS documents FROM vertices GROUP BY 1)
"""

COCITATIONS = f"""
WITH {_GRAPH}
SELECT id,
       (row_number() OVER (PARTITION BY id ORDER BY shared_sources DESC, related_id))::INT AS place,
       related_id, shared_sources
FROM (SELECT a.target_id AS id, b.target_id AS related_id,
             count(DISTINCT source_id) AS shared_sources
      FROM edges a JOIN edges b USING (source_id) WHERE a.target_id != b.target_id GROUP BY 1, 2)
QUALIFY place <= 5
"""

PAGERANK_STEP = f"""
WITH {_GRAPH}, ranks AS (
    SELECT id, out_degree, count(*) OVER () AS n,
           if(sum(pagerank) OVER () > 0, pagerank / sum(pagerank) OVER (), 1 / n) AS old_rank
    FROM vertices
), received AS (
    SELECT target_id AS id, sum(old_rank / out_degree) AS shares
    FROM edges JOIN ranks ON id = source_id GROUP BY 1
)
SELECT id, old_rank,
       0.15 / n + 0.85 * (coalesce(shares, 0) + sum(if(out_degree = 0, old_rank, 0)) OVER () / n)
           AS new_rank
FROM ranks LEFT JOIN received USING (id)
"""
