"""Compute PageRank for a corpus and atomically write the ranks to its documents."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rookmill.operators import pagerank
from rookmill.operators.documents import apply_rank_updates
from rookmill.operators.graph import LinkGraph, build_graph
from rookmill.sources import scratch
from rookmill.sources.store import Store

log = logging.getLogger(__name__)


def write_ranks(corpus: Store, ranks: DataFrame) -> int:
    """Write ``(id, pagerank)`` rows, ignoring unknown ids; return the updated document count."""
    with corpus.change() as txn:
        ranked_docs = apply_rank_updates(txn.read("documents"), ranks)
        observation = Observation()
        txn.replace(
            "documents",
            ranked_docs.observe(observation, F.count_if("updated").alias("updated")),
        )
    updated_count = observation.get["updated"]
    log.info("updated the rank of %d documents", updated_count)
    return updated_count


@scratch.discarding()
def rank_by_power_iteration(
    corpus: Store,
    damping: float = pagerank.DAMPING,
    tolerance: float = pagerank.TOLERANCE,
    max_iterations: int = pagerank.MAX_ITERATIONS,
) -> list[float]:
    """Rank by power iteration over deduplicated links, and return each iteration's rank delta."""
    graph = _load_graph(corpus, distinct=True)
    result = pagerank.run_power_iteration(graph, damping, tolerance, max_iterations)
    write_ranks(corpus, result.ranks)
    return result.changes


@scratch.discarding()
def rank_by_vertex_program(
    corpus: Store,
    damping: float = pagerank.DAMPING,
    tolerance: float = pagerank.VERTEX_TOLERANCE,
    max_iterations: int = pagerank.VERTEX_MAX_STEPS,
) -> int:
    """Rank by the vertex program and return the number of updated documents."""
    ranks = pagerank.vertex_program_pagerank(
        _load_graph(corpus), damping, tolerance, max_iterations
    )
    return write_ranks(corpus, ranks)


def _load_graph(corpus: Store, distinct: bool = False) -> LinkGraph:
    """Load the link graph. Jobs write unique pairs, so only external links can have duplicates."""
    snapshot = corpus.snapshot()
    links = snapshot.read("links")
    if distinct and snapshot.is_attached("links"):
        links = links.distinct()
    return build_graph(snapshot.read("documents"), links)
