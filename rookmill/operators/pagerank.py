"""PageRank by power iteration and as a vertex program.

Each iteration sets a vertex's rank to ``(1 - d) * p + d * (S + D * p)``, where ``d`` is the damping
factor, ``p`` the vertex's teleport probability, ``S`` the sum of rank over out-degree of the
vertices linking to it, and ``D`` the total rank of dangling vertices (those without out-edges).
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookmill.operators.graph import LinkGraph, MessagePasser, Step, messenger_for
from rookmill.operators.joins import lookup
from rookmill.operators.ordering import with_rank
from rookmill.operators.vertex_programs import (
    VertexProgram,
    run_program_with_aggregates,
)
from rookmill.sources import scratch

log = logging.getLogger(__name__)

# Power iteration defaults.
DAMPING = 0.85
TOLERANCE = 1e-6
MAX_ITERATIONS = 100

# Vertex program defaults.
VERTEX_TOLERANCE = 1e-4
VERTEX_MAX_STEPS = 30

RANKING_DECIMALS = 12


@dataclass(frozen=True)
class PowerIterationResult:
    """The final ``ranks`` as ``(id, pagerank)``, and the L1 change of each computed iteration."""

    ranks: DataFrame
    changes: list[float]


def run_power_iteration(
    graph: LinkGraph,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    jump_share: Column | None = None,
) -> PowerIterationResult:
    """Compute PageRank starting from the teleport distribution ``jump_share``.

    ``jump_share`` must sum to 1 and is uniform by default. The run stops at the first iteration
    whose L1 change is below ``tolerance`` and returns the ranks from before it, which sum to 1.
    """
    if not 0 <= damping <= 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    if jump_share is None:
        jump_share = F.lit(1 / max(graph.vertex_count, 1))
    changes: list[float] = []
    with messenger_for(graph) as passer:
        state = passer.vertices.select("id", "out_degree", jump_share.alias("rank0"))
        rank_idx = 0
        for change, state, rank_idx in _generate_iterations(
            passer, state, damping, max_iterations
        ):
            changes.append(change)
            log.info(
                "PageRank iteration %d changed the ranks by %.3g", len(changes), change
            )
            if change < tolerance:
                rank_idx -= 1
                break
        ranks = scratch.save(
            state.selectExpr("id", f"rank{rank_idx} AS pagerank"), "ranks"
        )
    return PowerIterationResult(
        scratch.reopen(ranks, graph.vertices.sparkSession), changes
    )


def _generate_iterations(
    passer: MessagePasser, ranks: DataFrame, damping: float, max_iterations: int
) -> Iterator[tuple[float, DataFrame, int]]:
    """Yield ``(change, state, n)`` for each iteration from ``rank<n - 1>`` to ``rank<n>``.

    Each ``state`` DataFrame is valid only until the generator is advanced.
    """
    steps = [
        _build_propagation_step(passer, damping, n)
        for n in range(min(passer.steps_per_job, max_iterations))
    ]
    teleport_walks = walks = None
    for completed in range(0, max_iterations, passer.steps_per_job):
        n_steps = min(passer.steps_per_job, max_iterations - completed)
        previous_walks = walks
        walks = _propagate_ranks(ranks, steps[:n_steps])
        # The initial ranks are the teleport distribution, so all later jobs reuse their walks.
        teleport_walks = teleport_walks or walks
        if previous_walks not in (None, teleport_walks):
            scratch.discard(previous_walks.table)
        state = _add_teleportation(walks, teleport_walks)
        changes = _compute_totals(
            state, [f"abs(rank{n + 1} - rank{n})" for n in range(n_steps)]
        )
        for n, change in enumerate(changes, 1):
            yield change, state, n
        ranks = state.selectExpr("id", "out_degree", f"rank{n_steps} AS rank0")


def _compute_totals(df: DataFrame, exprs: list[str]) -> tuple[float, ...]:
    return df.selectExpr(*[f"coalesce(sum({expr}), 0)" for expr in exprs]).first()


@dataclass(frozen=True, eq=False)
class _Walks:
    """Column ``walk<n>`` is the rank mass reaching a vertex in ``n`` hops without teleporting."""

    table: DataFrame
    totals: tuple[float, ...]


def _build_propagation_step(passer: MessagePasser, damping: float, n: int) -> Step:
    """Build the step that adds ``walk<n + 1>`` to a state with columns up to ``walk<n>``."""
    return passer.step(
        carried=["out_degree", *(f"walk{hop}" for hop in range(n + 1))],
        message=F.expr(f"walk{n} / out_degree"),
        combine=lambda contribs: damping * F.coalesce(F.sum(contribs), F.lit(0.0)),
        inbox=f"walk{n + 1}",
    )


def _propagate_ranks(ranks: DataFrame, steps: list[Step]) -> _Walks:
    """Propagate ranks along the edges for several steps in one job, without teleportation.

    Teleportation depends on a sum over all vertices, which would force a job for every iteration.
    """
    state = ranks.withColumnRenamed("rank0", "walk0")
    for step in steps:
        state = step(state)
    walks_df = scratch.save(state, "walks")
    return _Walks(
        walks_df, _compute_totals(walks_df, [f"walk{n}" for n in range(len(steps) + 1)])
    )


def _add_teleportation(walks: _Walks, teleport_walks: _Walks) -> DataFrame:
    """Reconstruct the exact iterates ``rank<n>`` from ``walks`` and ``teleport_walks``.

    The update is linear, so iterate ``n`` is ``walk<n>`` plus the rank mass that teleported in each
    iteration up to ``n``, propagated along the edges since then. The mass that teleports in an
    iteration is the amount needed to bring the total to 1.
    """
    teleport_masses: list[float] = []
    rank_exprs = ["walk0 AS rank0"]
    for n, walk_mass in enumerate(walks.totals[1:], 1):
        propagated = sum(
            m * total for m, total in zip(teleport_masses, teleport_walks.totals[1:])
        )
        teleport_masses.insert(0, max(1 - walk_mass - propagated, 0.0))
        teleport_sql = " + ".join(
            f"{m!r}D * jump{hop}" for hop, m in enumerate(teleport_masses)
        )
        rank_exprs.append(f"walk{n} + {teleport_sql} AS rank{n}")
    teleport_cols = [f"walk{hop} AS jump{hop}" for hop in range(len(teleport_masses))]
    if walks is teleport_walks:
        combined = walks.table.selectExpr("*", *teleport_cols)
    else:
        combined = walks.table.join(
            teleport_walks.table.selectExpr("id", *teleport_cols), "id"
        )
    return combined.selectExpr("id", "out_degree", *rank_exprs)


def personalized_pagerank(graph: LinkGraph, damping: float = DAMPING) -> DataFrame:
    """Compute PageRank teleporting only to ``is_start`` vertices; return no rows if none exist."""
    seed_count = graph.vertices.filter("is_start").count()
    if not seed_count:
        return graph.vertices.selectExpr("id", "0D AS pagerank").limit(0)
    teleport_prob = F.when(F.col("is_start"), 1 / seed_count).otherwise(0.0)
    return run_power_iteration(graph, damping, jump_share=teleport_prob).ranks


def approximate_pagerank(
    graph: LinkGraph, max_error: float = 0.02, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank with a guaranteed L1 error of at most ``max_error``.

    Each iteration multiplies the error by at most ``damping``, so ranks that the next iteration
    would change by ``c`` in total are within ``c / (1 - damping)`` of the fixed point.
    """
    return run_power_iteration(
        graph, damping, tolerance=max_error * (1 - damping)
    ).ranks


def run_single_iteration(graph: LinkGraph, damping: float = DAMPING) -> DataFrame:
    """Normalize the ``pagerank`` attribute as ``old_rank`` and iterate once to get ``new_rank``."""
    n = max(graph.vertex_count, 1)
    total, dangling_total, dangling_count = graph.vertices.selectExpr(
        "sum(pagerank)",
        "sum(if(out_degree = 0, pagerank, 0))",
        "count_if(out_degree = 0)",
    ).first()
    if total and total > 0:
        old_rank = F.col("pagerank") / total
        dangling_mass = dangling_total / total
    else:
        old_rank = F.lit(1 / n)
        dangling_mass = dangling_count / n
    ranks = graph.vertices.withColumn("old_rank", old_rank)
    contribs = ranks.selectExpr(
        "id AS source_id", "try_divide(old_rank, out_degree) AS share"
    )
    incoming = (
        lookup(graph.edges, contribs, "source_id")
        .groupBy(F.col("target_id").alias("id"))
        .agg(F.sum("share").alias("inbox"))
    )
    new_rank = (1 - damping) / n + damping * (
        F.coalesce("inbox", F.lit(0)) + dangling_mass / n
    )
    return ranks.join(incoming, "id", "left").select(
        "id", "old_rank", new_rank.alias("new_rank")
    )


def vertex_program_pagerank(
    graph: LinkGraph,
    damping: float = DAMPING,
    tolerance: float = VERTEX_TOLERANCE,
    max_steps: int = VERTEX_MAX_STEPS,
) -> DataFrame:
    """Compute PageRank, halting each vertex permanently once it changes by less than ``tolerance``.

    The first superstep has no messages, and the rank of dangling vertices is not redistributed.
    The final values are normalized to sum to 1.
    """
    new_value = (1 - damping) + damping * F.coalesce("inbox", F.lit(0.0))
    program = VertexProgram(
        start={"value": F.lit(1 / max(graph.vertex_count, 1))},
        message=F.expr("if(step > 1, value / out_degree, NULL)"),
        combine=F.sum,
        update={"value": new_value},
        halt=F.abs(new_value - F.col("value")) < tolerance,
        wake=False,
    )
    values, (total,) = run_program_with_aggregates(
        graph, program, max_steps, "coalesce(sum(value), 0D)"
    )
    return values.select("id", F.try_divide("value", F.lit(total)).alias("pagerank"))


def compare_methods(graph: LinkGraph) -> DataFrame:
    """Return each vertex's PageRank and ranking under power iteration and the vertex program."""

    def with_ranking(ranks: DataFrame, method: str) -> DataFrame:
        ranked = with_rank(
            ranks, F.round("pagerank", RANKING_DECIMALS), f"{method}_place"
        )
        return ranked.withColumnRenamed("pagerank", f"{method}_rank")

    joined = with_ranking(run_power_iteration(graph).ranks, "power").join(
        with_ranking(vertex_program_pagerank(graph), "vertex"), "id"
    )
    return joined.select(
        "id", "power_rank", "vertex_rank", "power_place", "vertex_place"
    )
