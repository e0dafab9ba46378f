"""The link graph, materialized once for reuse by iterative algorithms."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookmill.operators.joins import lookup
from rookmill.operators.links import filter_valid_links
from rookmill.operators.partitioning import get_shuffle_partitions
from rookmill.session import STATIC_PLAN_SETTINGS, create_isolated_session
from rookmill.sources import scratch

log = logging.getLogger(__name__)

Step = Callable[[DataFrame], DataFrame]

# Broadcast graphs with at most this many vertices and edges combined (about 30 MB).
BROADCAST_ROWS = 500_000
# A vertex with more out-edges than this has them split into shards of about this size.
SHARD_EDGES = 100_000
MIN_PARTITION_ROWS = 50_000

# Steps per Spark job. On small graphs, job startup costs more than the steps. On large graphs,
# shorter jobs lose less work on failure and run fewer unnecessary steps after convergence.
STEPS_PER_JOB = 10
STEPS_PER_LARGE_JOB = 3
LARGE_ABOVE_ROWS = 5_000_000


@dataclass(frozen=True)
class LinkGraph:
    """Materialized vertex and edge tables, with their size statistics.

    ``vertices`` has ``id``, ``out_degree`` and any attributes. ``routes`` has an
    ``(id, target_id)`` row per edge, plus a self-loop per vertex flagged as ``_own``.
    """

    vertices: DataFrame
    routes: DataFrame
    vertex_count: int
    edge_count: int
    max_out_degree: int

    @property
    def edges(self) -> DataFrame:
        return self.routes.filter("NOT _own").selectExpr("id AS source_id", "target_id")

    @property
    def is_large(self) -> bool:
        """Whether a step over the whole graph costs more than starting a few Spark jobs."""
        return self.vertex_count + self.edge_count > LARGE_ABOVE_ROWS


def build_graph(documents: DataFrame, links: DataFrame, *attributes: str) -> LinkGraph:
    """Build a graph of documents and their ``attributes``; drop links with an unknown endpoint."""
    self_loops = documents.selectExpr("id", "id AS target_id", "true AS _own")
    routes = self_loops.union(
        filter_valid_links(documents, links).selectExpr("*", "false")
    )
    routes = scratch.save(routes, "routes")
    vertices = routes.groupBy("id").agg(F.expr("count_if(NOT _own) AS out_degree"))
    if attributes:
        vertices = vertices.join(documents.select("id", *attributes), "id")
    metric_exprs = "count(*)", "sum(out_degree)", "max(out_degree)"
    vertices, metrics = scratch.save_with_metrics(vertices, "vertices", *metric_exprs)
    graph = LinkGraph(vertices, routes, *(metric or 0 for metric in metrics))
    log.info(
        "the link graph has %d vertices and %d edges",
        graph.vertex_count,
        graph.edge_count,
    )
    return graph


def flag_start_documents(documents: DataFrame, start_urls: DataFrame) -> DataFrame:
    """Add an ``is_start`` flag, true if the document's URL exactly matches a start URL."""
    start_flags = (
        start_urls.select("url").distinct().withColumn("is_start", F.lit(True))
    )
    return lookup(documents, start_flags, "url", "left").fillna({"is_start": False})


class MessagePasser:
    """Builds steps that send one message along each edge, as a join followed by an aggregation.

    Vertex state is passed along self-loops, so each step reads the previous state only once and
    several steps can run as one Spark job whose plan grows only linearly. Messages to a skewed
    target are combined map-side before the shuffle.
    """

    def __init__(
        self, vertices: DataFrame, routes: DataFrame, sharded: bool, steps_per_job: int
    ):
        self.vertices = vertices
        self.steps_per_job = steps_per_job
        self._routes = routes
        self._sharded = sharded

    def step(
        self,
        carried: Sequence[str],
        message: Column,
        combine: Callable[[Column], Column],
        inbox: str = "inbox",
    ) -> Step:
        """Return a function mapping vertex state to ``id``, the ``carried`` columns and ``inbox``.

        ``inbox`` holds the ``message`` values on a vertex's in-edges, aggregated with ``combine``.
        """
        receiver = F.expr("target_id AS id")
        # Pushed into the join condition, so edges with a null message produce no rows.
        should_send = F.col("_own") | message.isNotNull()
        state_aggs = [
            F.expr(f"max(if(_own, `{name}`, NULL)) AS `{name}`") for name in carried
        ]
        message_agg = combine(F.when(F.expr("NOT _own"), message)).alias(inbox)

        def aggregate_messages(state: DataFrame) -> DataFrame:
            if self._sharded:
                shards = F.expr(f"explode(sequence(0, out_degree DIV {SHARD_EDGES}))")
                joined = self._routes.join(
                    state.withColumn("_shard", shards), ["id", "_shard"]
                )
            else:
                joined = self._routes.join(state, "id")
            return (
                joined.filter(should_send)
                .groupBy(receiver)
                .agg(*state_aggs, message_agg)
            )

        return aggregate_messages


@contextmanager
def messenger_for(graph: LinkGraph) -> Iterator[MessagePasser]:
    """Yield a ``MessagePasser`` whose edge table is broadcast if small, or partitioned and cached.

    Sizes and skewed keys are already known, so adaptive query execution (AQE) adds nothing, and
    replanning each step can take longer than running it. Steps therefore run in an isolated session
    with AQE disabled. Use ``scratch.reopen`` to read a result from another session.
    """
    spark = graph.routes.sparkSession
    row_count = graph.vertex_count + graph.edge_count
    num_partitions = min(
        get_shuffle_partitions(spark), 2 + row_count // MIN_PARTITION_ROWS
    )
    session = create_isolated_session(
        spark,
        {**STATIC_PLAN_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)},
    )

    sharded = row_count > BROADCAST_ROWS and graph.max_out_degree >= SHARD_EDGES
    routes = scratch.reopen(_save_shards(graph) if sharded else graph.routes, session)
    if row_count > BROADCAST_ROWS:
        join_keys = ["id", "_shard"] if sharded else ["id"]
        routes = (
            routes.repartition(*join_keys).sortWithinPartitions(*join_keys).persist()
        )
    try:
        yield MessagePasser(
            scratch.reopen(graph.vertices, session),
            routes.hint("merge" if routes.is_cached else "broadcast"),
            sharded,
            STEPS_PER_LARGE_JOB if graph.is_large else STEPS_PER_JOB,
        )
    finally:
        routes.unpersist()


def _save_shards(graph: LinkGraph) -> DataFrame:
    high_degree_vertices = graph.vertices.filter(
        F.col("out_degree") >= SHARD_EDGES
    ).select("id", "out_degree")
    shard_expr = f"coalesce(pmod(xxhash64(target_id), out_degree DIV {SHARD_EDGES} + 1), 0) AS _shard"
    routes = lookup(graph.routes, high_degree_vertices, "id", "left").selectExpr(
        *graph.routes.columns, shard_expr
    )
    return scratch.save(routes, "routes")
