"""Queries over the link graph, whose edges are the links between two existing documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookmill.operators import cocitation, components, links, pagerank, vertex_programs
from rookmill.operators.graph import LinkGraph, build_graph, flag_start_documents
from rookmill.plans import ranking
from rookmill.sources.corpus import create_scratch_corpus
from rookmill.sources.tables import read_table


def _read_documents_and_links(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "corpus_docs"), read_table(
        spark, data_dir, "doc_links"
    )


def _load_graph(spark: SparkSession, data_dir: str, *attributes: str) -> LinkGraph:
    return build_graph(*_read_documents_and_links(spark, data_dir), *attributes)


def _load_graph_with_starts(spark: SparkSession, data_dir: str) -> LinkGraph:
    documents, all_links = _read_documents_and_links(spark, data_dir)
    flagged = flag_start_documents(documents, read_table(spark, data_dir, "start_urls"))
    return build_graph(flagged, all_links, "is_start")


def links_outgoing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outgoing links of the requested documents."""
    requests = read_table(spark, data_dir, "doc_requests")
    return links.get_outgoing_links(read_table(spark, data_dir, "doc_links"), requests)


def links_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming links of the requested documents."""
    requests = read_table(spark, data_dir, "doc_requests")
    return links.get_incoming_links(read_table(spark, data_dir, "doc_links"), requests)


def graph_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's adjacency list, out-degree and in-degree."""
    return links.build_adjacency_lists(*_read_documents_and_links(spark, data_dir))


def host_link_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents and internal, outgoing and incoming links per host."""
    return links.summarize_hosts(*_read_documents_and_links(spark, data_dir))


def link_cocitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five documents most often co-cited with each document."""
    return cocitation.find_top_cocited(_load_graph(spark, data_dir))


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the link graph and their sizes."""
    return components.connected_components(*_read_documents_and_links(spark, data_dir))


def link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's shortest-path distance in hops from the nearest start page."""
    return vertex_programs.compute_shortest_distances(
        _load_graph_with_starts(spark, data_dir)
    )


def vertex_min_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id from which it is reachable."""
    return vertex_programs.propagate_min_label(_load_graph(spark, data_dir))


def vertex_program_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's most likely click path from a start page via a custom vertex program."""
    return vertex_programs.find_most_likely_paths(
        _load_graph_with_starts(spark, data_dir)
    )


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one PageRank iteration from the stored ranks and return the old and new ranks."""
    return pagerank.run_single_iteration(_load_graph(spark, data_dir, "pagerank"))


def pagerank_power_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iterate PageRank until it converges, write it to the document table and read it back."""
    corpus = create_scratch_corpus(spark, data_dir)
    deltas = ranking.rank_by_power_iteration(corpus)
    return corpus.read("documents").select(
        "id", "pagerank", F.lit(len(deltas)).alias("rounds")
    )


def pagerank_vertex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank as a vertex program, write it to the document table and read it back."""
    corpus = create_scratch_corpus(spark, data_dir)
    ranking.rank_by_vertex_program(corpus)
    return corpus.read("documents").select("id", "pagerank")


def pagerank_methods_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each document's score and rank position under both PageRank variants."""
    return pagerank.compare_methods(_load_graph(spark, data_dir))


def pagerank_personalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank with the start pages as the teleport set."""
    return pagerank.personalized_pagerank(_load_graph_with_starts(spark, data_dir))


def approx_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate PageRank to within a total error of 0.02, using fewer iterations."""
    return pagerank.approximate_pagerank(_load_graph(spark, data_dir))
