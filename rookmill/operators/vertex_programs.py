"""Pregel-style vertex programs: synchronous message passing and updates as column expressions."""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookmill.operators.graph import LinkGraph, messenger_for
from rookmill.operators.joins import lookup
from rookmill.operators.ordering import top_k
from rookmill.sources import scratch
from rookmill.sources.buckets import BucketedTable, Buckets, small_page_options

log = logging.getLogger(__name__)

# While at most this fraction of a large graph's vertices is active, only the frontier is processed.
FRONTIER_SHARE = 0.05


@dataclass(frozen=True)
class VertexProgram:
    """The computation each vertex runs in a superstep.

    The expressions may use the vertex's ``id``, ``out_degree`` and attributes. All but ``start``
    may also use the state columns, ``active`` and the 1-based ``step``. ``update`` and ``halt``
    see the state from before the step, and ``inbox``, the aggregated messages.

    Attributes:
        start: The state columns and their initial values. Every vertex starts active.
        message: Sent along each out-edge at the beginning of a step; null sends nothing. It may
            use the edge's ``target_id``.
        combine: An aggregate function that ignores nulls and returns null for empty input, such as
            ``F.sum`` or ``F.min``.
        update: New values of state columns.
        halt: Whether the vertex becomes inactive after this update.
        wake: If true, a halted vertex sends nothing until a message reactivates it. If false,
            its state is final and it keeps sending its last message.
    """

    start: Mapping[str, Column]
    message: Column
    combine: Callable[[Column], Column]
    update: Mapping[str, Column]
    halt: Column
    wake: bool = True


def run_program(
    graph: LinkGraph, program: VertexProgram, max_steps: int | None = None
) -> DataFrame:
    """Run until no vertex is active, or for ``max_steps``; return ``id`` and the state columns.

    Several steps run as one Spark job, after which the state is checkpointed and checked for active
    vertices. Steps after the last vertex has halted are no-ops. With ``wake``, once few vertices of
    a large graph are active, a step processes only those vertices and their receivers, and reads
    only the matching buckets of the edge and base state tables.
    """
    return run_program_with_aggregates(graph, program, max_steps)[0]


def run_program_with_aggregates(
    graph: LinkGraph, program: VertexProgram, max_steps: int | None, *aggregates: str
) -> tuple[DataFrame, list]:
    """Like ``run_program``, but also return the values of SQL ``aggregates`` over the final state."""
    spark = graph.vertices.sparkSession
    metric_exprs = ("count_if(active)", *aggregates)
    message = (
        F.when(F.col("active"), program.message) if program.wake else program.message
    )
    max_frontier_size = (
        FRONTIER_SHARE * graph.vertex_count if program.wake and graph.is_large else 0
    )
    step_limit = math.inf if max_steps is None else max_steps
    if not graph.vertex_count:
        step_limit = 0

    buckets = Buckets.for_rows(graph.vertex_count + graph.edge_count)
    edges = BucketedTable(
        graph.edges.withColumnRenamed("source_id", "id"), buckets, "target_id"
    )
    with messenger_for(graph) as messenger:
        initial_values = {**program.start, "active": F.lit(True), "step": F.lit(1)}
        state = checkpoint = messenger.vertices.withColumns(initial_values)
        deliver_messages = messenger.step(
            state.drop("id").columns, message, program.combine
        )
        next_state = _next_state(program, state.columns)
        steps, active_count = 0, math.inf
        while True:
            if active_count <= max_frontier_size:
                frontier = _Frontier(
                    program, edges, buckets, scratch.reopen(checkpoint, spark)
                )
                while steps < step_limit and 0 < frontier.active <= max_frontier_size:
                    steps += 1
                    frontier.advance(steps)
                state, (active_count, *agg_values) = frontier.save_state(
                    steps, metric_exprs
                )
            else:
                for _ in range(min(messenger.steps_per_job, step_limit - steps)):
                    state = deliver_messages(state).select(*next_state)
                    steps += 1
                state, (active_count, *agg_values) = scratch.save_with_metrics(
                    state, "vertex-state", *metric_exprs
                )
            scratch.discard(checkpoint)
            checkpoint, state = state, scratch.reopen(
                state, messenger.vertices.sparkSession
            )
            log.info("the vertex program has finished step %d", steps)
            if steps >= step_limit or not active_count:
                break
    edges.discard()
    return scratch.reopen(checkpoint, spark).select("id", *program.start), agg_values


def _next_state(program: VertexProgram, columns: list[str]) -> list[Column]:
    """Build expressions for the next state's ``columns`` from the current state and ``inbox``."""
    should_update = F.expr("active OR inbox IS NOT NULL" if program.wake else "active")
    updates = {
        c: F.when(should_update, expr).otherwise(F.col(c))
        for c, expr in program.update.items()
    }
    updates["active"] = should_update & ~F.coalesce(program.halt, F.lit(False))
    updates["step"] = F.expr("step + 1")
    return [updates.get(name, F.col(name)).alias(name) for name in columns]


class _StateDelta(NamedTuple):
    """A delta layer holding the saved states of activated vertices."""

    rows: DataFrame
    size: int


class _Frontier:
    """Runs supersteps with I/O proportional to the active vertices and their receivers.

    Each step saves the updated vertices as a delta layer over the base state, and the latest row
    per vertex takes precedence. A step compacts layers that aren't much larger than its own, which
    keeps the layer count logarithmic. The buckets to read next are collected during each write.
    """

    def __init__(
        self,
        program: VertexProgram,
        edges: BucketedTable,
        buckets: Buckets,
        state: DataFrame,
    ):
        self._program = program
        self._edges = edges
        self._buckets = buckets
        self._state = state
        self._resting = BucketedTable(state, buckets)
        self._layers: list[_StateDelta] = []
        self._add_layer(state.filter("active"))

    def advance(self, step: int) -> None:
        senders = self._layers[-1].rows.filter("active").drop("_bucket")
        messages = lookup(self._edges.holding(self._sending), senders, "id")
        messages = messages.withColumn("_message", self._program.message).filter(
            "_message IS NOT NULL"
        )
        by_receiver = messages.groupBy(F.col("target_id").alias("id"))
        inboxes = by_receiver.agg(
            self._program.combine(F.col("_message")).alias("inbox")
        )
        inboxes, (size, receiver_buckets) = scratch.save_with_metrics(
            self._buckets.mark(inboxes), "inboxes", "count(*)", "collect_set(_bucket)"
        )

        size, layers_to_compact = size + self.active, []
        while self._layers and self._layers[-1].size <= 2 * size:
            size += self._layers[-1].size
            layers_to_compact.append(self._layers.pop().rows)
        pruned_layers = [
            self._buckets.only(layer.rows, receiver_buckets) for layer in self._layers
        ]
        receivers = _union_states(
            [self._resting.holding(receiver_buckets), *pruned_layers]
        ).join(inboxes, "id", "semi")
        latest_states = _get_latest_states(
            [receivers, senders, *layers_to_compact]
        ).withColumn("step", F.lit(step))
        next_state = _next_state(self._program, self._state.columns)
        self._add_layer(latest_states.join(inboxes, "id", "left").select(*next_state))
        for table in (inboxes, *layers_to_compact):
            scratch.discard(table)

    def save_state(
        self, steps: int, metric_exprs: Sequence[str]
    ) -> tuple[DataFrame, list]:
        """Merge the delta layers with the base state and return the saved table and its metrics."""
        layers = [layer.rows for layer in self._layers]
        unchanged = self._state.join(_union_states(layers), "id", "left_anti")
        state = (
            _get_latest_states(layers)
            .unionByName(unchanged)
            .withColumn("step", F.lit(steps + 1))
        )
        state_and_metrics = scratch.save_with_metrics(
            state, "vertex-state", *metric_exprs
        )
        self._resting.discard()
        for table in layers:
            scratch.discard(table)
        return state_and_metrics

    def _add_layer(self, states: DataFrame) -> None:
        sorted_states = self._buckets.mark(states).sortWithinPartitions("_bucket")
        metric_exprs = (
            "count(*)",
            "count_if(active)",
            "collect_set(if(active, _bucket, NULL))",
        )
        saved_states, (size, self.active, self._sending) = scratch.save_with_metrics(
            sorted_states, "frontier", *metric_exprs, **small_page_options()
        )
        self._layers.append(_StateDelta(saved_states, size))


def _union_states(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, (table.drop("_bucket") for table in tables))


def _get_latest_states(tables: list[DataFrame]) -> DataFrame:
    return top_k(_union_states(tables), "id", [F.desc("step")], 1, "_place").drop(
        "_place"
    )


def propagate_min_label(graph: LinkGraph) -> DataFrame:
    """Label each vertex with the smallest id that reaches it; ``settled_round`` is the step that set it."""
    has_smaller_label = "coalesce(inbox < label, false)"
    program = VertexProgram(
        start={"label": F.col("id"), "settled_round": F.lit(0)},
        message=F.col("label"),
        combine=F.min,
        update={
            "label": F.least("label", "inbox"),
            "settled_round": F.expr(f"if({has_smaller_label}, step, settled_round)"),
        },
        halt=~F.expr(has_smaller_label),
    )
    return run_program(graph, program)


def compute_shortest_distances(graph: LinkGraph) -> DataFrame:
    """Find each vertex's nearest ``is_start`` vertex and hop count from it, breaking ties by lowest id."""
    program = VertexProgram(
        start={
            "distance": F.expr("if(is_start, 0, NULL)"),
            "nearest_start_id": F.expr("if(is_start, id, NULL)"),
        },
        message=F.col("nearest_start_id"),
        combine=F.min,
        update={
            "distance": F.expr("coalesce(distance, if(inbox IS NULL, NULL, step))"),
            "nearest_start_id": F.coalesce("nearest_start_id", "inbox"),
        },
        halt=F.expr("distance IS NOT NULL OR inbox IS NULL"),
    )
    return run_program(graph, program)


def find_most_likely_paths(graph: LinkGraph, damping: float = 0.85) -> DataFrame:
    """Compute the probability of the most likely click path from a start page to each document.

    A random surfer starts at an ``is_start`` vertex and, with probability ``damping``, follows a
    uniformly chosen link at each step. ``probability`` is 0 for unreachable vertices.
    """
    program = VertexProgram(
        start={"probability": F.expr("if(is_start, 1D, 0D)")},
        message=F.expr(f"nullif(probability, 0) * {damping!r}D / out_degree"),
        combine=F.max,
        update={"probability": F.greatest("probability", "inbox")},
        halt=F.expr("coalesce(inbox <= probability, true)"),
    )
    return run_program(graph, program)
