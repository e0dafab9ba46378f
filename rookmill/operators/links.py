"""Non-iterative queries on the link table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookmill.functions.urls import url_host
from rookmill.operators.joins import lookup


def filter_valid_links(documents: DataFrame, links: DataFrame) -> DataFrame:
    """Return the link graph's edges: the links whose source and target are both documents."""
    for id_col in ("source_id", "target_id"):
        links = lookup(
            links, documents.selectExpr(f"id AS {id_col}"), id_col, "left_semi"
        )
    return links.select("source_id", "target_id")


def get_outgoing_links(links: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``(doc_id, target_id)`` for each distinct link from a requested ``doc_id``."""
    return _filter_requested_links(
        links.selectExpr("source_id AS doc_id", "target_id"), requests
    ).distinct()


def get_incoming_links(links: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``(doc_id, source_id)`` for each distinct link to a requested ``doc_id``."""
    return _filter_requested_links(
        links.selectExpr("target_id AS doc_id", "source_id"), requests
    ).distinct()


def with_link_targets(documents: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``targets`` to each document: the ids that it links to, ascending, empty if none."""
    adjacency_lists = edges.groupBy(F.col("source_id").alias("id")).agg(
        F.sort_array(F.collect_list("target_id")).alias("targets")
    )
    joined = documents.join(adjacency_lists, "id", "left")
    return joined.withColumn("targets", F.coalesce("targets", F.array()))


def build_adjacency_lists(documents: DataFrame, links: DataFrame) -> DataFrame:
    """Build deduplicated adjacency lists with degrees for export. Algorithms use edge rows."""
    edges = filter_valid_links(documents, links).distinct()
    in_degrees = edges.groupBy(F.col("target_id").alias("id")).count()
    return (
        with_link_targets(documents.select("id"), edges)
        .join(in_degrees, "id", "left")
        .fillna({"count": 0})
        .selectExpr(
            "id", "targets", "bigint(size(targets)) AS out_degree", "count AS in_degree"
        )
    )


def summarize_hosts(documents: DataFrame, links: DataFrame) -> DataFrame:
    """Count each host's documents, internal, outgoing and incoming links, and referring hosts."""
    hosts = documents.select("id", url_host(F.col("url")).alias("host"))
    for endpoint in ("source", "target"):
        links = lookup(links, hosts.toDF(f"{endpoint}_id", endpoint), f"{endpoint}_id")
    host_pairs = links.groupBy("source", "target").agg(F.count("*").alias("n"))
    link_facts = host_pairs.selectExpr("""inline(if(source = target,
            array(struct(source AS host, 'internal' AS fact, n)),
            array(struct(source AS host, 'outgoing' AS fact, n),
                  struct(target AS host, 'incoming' AS fact, n))))""")
    facts = link_facts.unionByName(
        hosts.selectExpr("host", "'document' AS fact", "1L AS n")
    )
    return facts.groupBy("host").agg(
        F.expr("count_if(fact = 'document') AS documents"),
        F.expr("sum(if(fact = 'internal', n, 0)) AS internal_links"),
        F.expr("sum(if(fact = 'outgoing', n, 0)) AS outgoing_links"),
        F.expr("sum(if(fact = 'incoming', n, 0)) AS incoming_links"),
        F.expr("count_if(fact = 'incoming') AS linking_hosts"),
    )


def _filter_requested_links(links: DataFrame, requests: DataFrame) -> DataFrame:
    return lookup(links, requests.select("doc_id").distinct(), "doc_id", "left_semi")
