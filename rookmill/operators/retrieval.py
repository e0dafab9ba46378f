"""Find the best documents for many bags of words at once.

``terms`` has a row ``(bag_id, depth, word, repeats, df)`` for each known word of a bag that wants
``depth`` hits. ``impacts`` has a row ``(word, doc_id, value, prior)`` for each posting of those
words. A document's score is its ``relevance``, the sum of ``repeats * value``, plus its ``prior``.

Joining every term to all its postings costs bags times documents once many bags share a frequent
word. Such bags are answered in two steps instead, after the threshold algorithm (Fagin, Lotem and
Naor, PODS 2001):

1. Score only the champions, the documents with the highest ``value + prior`` for each word. The
   last hit among them is the score to beat.
2. Of the other postings, read just those that could still beat it if the bag's remaining words
   contributed their most.

The result is the same as that of the full join.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookmill.operators.joins import lookup, salted_join
from rookmill.operators.ordering import (
    SCORE_MARGIN,
    order_by_score_desc,
    get_window_group_limit,
    top_k,
)
from rookmill.operators.partitioning import fits_broadcast, get_shuffle_partitions
from rookmill.sources import scratch

# Pruning pays once the full join has this many rows and reads each posting this often on average.
PRUNE_ABOVE_ROWS = 50_000_000
PRUNE_ABOVE_PASSES = 4
MIN_CHAMPIONS = 16


@dataclass(frozen=True)
class QuerySize:
    """The longest list that the terms ask for, and the rows of their full join."""

    AGGREGATES = (
        "coalesce(max(if(df IS NULL, NULL, depth)), 1)",
        "coalesce(sum(df), 0)",
    )

    depth: int
    joined_rows: int


def retrieve_top_documents(
    terms: DataFrame,
    impacts: DataFrame,
    extent: QuerySize,
    prune: bool | None = None,
    requests: DataFrame | None = None,
    miss_share: float = 0.0,
) -> DataFrame:
    """``(bag_id, hit_rank, doc_id, relevance, score)``, best first and then by smaller id.

    ``terms`` should be a saved table. ``prune`` overrides the choice of method. A ``miss_share``
    takes the two steps at every size, and skips the second for as many bags as it can while at most
    that share of the hits of all ``requests``, rows of ``(bag_id, top_k)``, may be displaced.
    """
    terms = terms.withColumn("reach", F.expr(f"greatest(2L * depth, {MIN_CHAMPIONS})"))
    split = (
        _plan_pruning_by_depth(terms, extent)
        if miss_share
        else _plan_pruning_by_cost(terms, extent, prune)
    )
    parts = []
    if split.pruned is not None:
        impacts = scratch.save(impacts, "impacts")
        parts.append(
            _retrieve_with_pruning(
                split.pruned, impacts, split.reach, requests, miss_share
            )
        )
    if split.joined is not None:
        parts.append(_retrieve_exhaustive(split.joined, impacts, extent.depth))
    return reduce(DataFrame.union, parts)


def top_k_per_bag(
    terms: DataFrame, score: Callable[[DataFrame], DataFrame], max_depth: int
) -> DataFrame:
    """Each bag's best rows of ``score(terms)``, with their ``hit_rank``.

    Only the bags that want a long list have all their scores sorted. The others are cut to length
    before the shuffle, whatever else is asked for.
    """
    limit = get_window_group_limit(terms)
    short = _take_top_hits(
        score(terms.filter(F.col("depth") <= limit)), min(max_depth, limit)
    )
    if max_depth <= limit:
        return short
    return short.union(
        _take_top_hits(score(terms.filter(F.col("depth") > limit)), max_depth)
    )


def join_postings(terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Join each term to all postings of its word, ready to be added up for each document.

    Few terms are broadcast to postings that are partitioned by document, so that the matches need
    no shuffle. Many terms meet the postings in tiles.
    """
    if fits_broadcast(terms):
        by_document = postings.repartition(
            get_shuffle_partitions(terms.sparkSession), "doc_id"
        )
        return by_document.join(F.broadcast(terms), "word")
    sizes = terms.groupBy("word").agg(F.count("*"), F.max("df"))
    return salted_join(terms, postings, ["word"], sizes)


class _PruningPlan(NamedTuple):
    """The terms that are ``pruned`` to at most ``reach`` champions, and those ``joined`` whole."""

    pruned: DataFrame | None
    reach: int
    joined: DataFrame | None


def _plan_pruning_by_depth(terms: DataFrame, extent: QuerySize) -> _PruningPlan:
    """Prune every bag whose champions are a short list. This takes no job."""
    reach = max(2 * extent.depth, MIN_CHAMPIONS)
    limit = get_window_group_limit(terms)
    if reach <= limit:
        return _PruningPlan(terms, reach, None)
    return _PruningPlan(
        terms.filter(f"reach <= {limit}"), limit, terms.filter(f"reach > {limit}")
    )


def _plan_pruning_by_cost(
    terms: DataFrame, extent: QuerySize, prune: bool | None
) -> _PruningPlan:
    """Prune the bags that have far more postings than champions, if together they repay it."""
    unpruned = _PruningPlan(None, 0, terms)
    if prune is False or (prune is None and extent.joined_rows <= PRUNE_ABOVE_ROWS):
        return unpruned
    bags = terms.groupBy("bag_id", "reach").agg(
        F.expr("sum(df) AS postings"), F.expr("count(*) AS words")
    )
    bags = bags.filter(
        f"postings > words * words * reach AND reach <= {get_window_group_limit(terms)}"
    )
    costly_rows, reach = bags.selectExpr(
        "coalesce(sum(postings), 0)", "max(reach)"
    ).first()
    if prune is None and costly_rows > PRUNE_ABOVE_ROWS:
        (postings,) = terms.select("word", "df").distinct().agg(F.sum("df")).first()
        prune = costly_rows > PRUNE_ABOVE_PASSES * postings
    if not (prune and costly_rows):
        return unpruned
    if costly_rows == extent.joined_rows:
        return _PruningPlan(terms, reach, None)
    costly = scratch.save(terms.join(bags, "bag_id", "left_semi"), "terms")
    return _PruningPlan(costly, reach, terms.join(costly, "bag_id", "left_anti"))


def _retrieve_exhaustive(
    terms: DataFrame, impacts: DataFrame, max_depth: int
) -> DataFrame:
    return top_k_per_bag(
        terms, lambda some: _score_matches(join_postings(some, impacts)), max_depth
    )


def _retrieve_with_pruning(
    terms: DataFrame,
    impacts: DataFrame,
    reach: int,
    requests: DataFrame | None,
    miss_share: float,
) -> DataFrame:
    ranked = impacts.withColumn("impact", F.expr("value + prior"))
    champions = top_k(ranked, "word", [F.desc("impact"), "doc_id"], reach, "place")
    champions = scratch.save(
        champions.select("word", "place", "doc_id", "impact"), "champions"
    )
    found = scratch.save(
        _take_top_hits(_score_champions(terms, champions, impacts), reach), "hits"
    )
    tails = _find_candidate_tails(terms, champions, ranked, found)
    if miss_share:
        tails = _prune_tails_within_miss_budget(
            tails, found, terms, requests, miss_share
        )
        if tails is None:
            return found
    tails, (open_terms,) = scratch.save_with_metrics(tails, "tails", "count(*)")
    if not open_terms:
        return found
    rescued = _score_tails(tails, ranked)
    merged = (
        found.select(*rescued.columns)
        .union(rescued)
        .groupBy("bag_id", "depth", "doc_id")
        .agg(F.max("relevance").alias("relevance"), F.max("score").alias("score"))
    )
    return _take_top_hits(merged, reach)


def _score_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("bag_id", "depth", "doc_id").agg(
        F.expr("sum(repeats * value) AS relevance"),
        F.expr("sum(repeats * value) + max(prior) AS score"),
    )


def _take_top_hits(scores: DataFrame, max_depth: int) -> DataFrame:
    ranked = top_k(
        scores, "bag_id", order_by_score_desc("score", "doc_id"), max_depth, "hit_rank"
    )
    return ranked.filter("hit_rank <= depth")


def _score_champions(
    terms: DataFrame, champions: DataFrame, impacts: DataFrame
) -> DataFrame:
    nominated = lookup(terms, champions, "word").filter("place <= reach")
    candidates = nominated.select("bag_id", "doc_id").distinct()
    return _score_matches(
        lookup(lookup(candidates, terms, "bag_id"), impacts, ["word", "doc_id"])
    )


def _find_candidate_tails(
    terms: DataFrame, champions: DataFrame, impacts: DataFrame, found: DataFrame
) -> DataFrame:
    """The terms whose remaining postings, with impacts from ``floor`` to ``cut``, may hold a hit.

    ``ceiling`` bounds the score of any document that is no champion for the bag.
    """
    extremes = impacts.groupBy("word").agg(
        F.expr("min(impact) AS lowest"),
        F.expr("max(impact) AS highest"),
        F.expr("max(value) AS max_value"),
        F.expr("min(prior) AS min_prior"),
    )
    cuts = champions.selectExpr("word", "bigint(place) AS reach", "impact AS cut")
    to_beat = found.filter("hit_rank = depth").selectExpr("bag_id", "score AS to_beat")
    tails = lookup(
        lookup(terms.filter("df > reach"), cuts, ["word", "reach"]), extremes, "word"
    )

    bag = Window.partitionBy("bag_id")
    best_value = F.expr("least(max_value, cut - min_prior)")
    slack = F.sum(F.col("repeats") * best_value).over(bag) - best_value + SCORE_MARGIN
    return (
        tails.join(to_beat, "bag_id")
        .withColumn("slack", slack)
        .withColumn("floor", F.expr("to_beat - slack"))
        .withColumn("ceiling", F.max(F.expr("cut + slack")).over(bag))
        .filter("cut >= floor")
    )


def _score_tails(tails: DataFrame, impacts: DataFrame, tiers: int = 32) -> DataFrame:
    """Score the postings from ``floor`` up, joining by bands of impact so as to skip the rest.

    A true hit passes the floor for every word it holds, so its score is complete. Other scores may
    be too low, which does no harm.
    """

    def tier(impact: str) -> Column:
        share = (
            f"coalesce(try_divide(greatest({impact} - lowest, 0), highest - lowest), 0)"
        )
        return F.expr(f"floor({tiers} * {share})")

    ranges = tails.select("word", "lowest", "highest").distinct()
    banded = lookup(impacts, ranges, "word").select(
        *impacts.columns, tier("impact").alias("tier")
    )
    wanted_tiers = F.explode(F.sequence(tier("floor"), tier("cut"))).alias("tier")
    wanted = tails.select("bag_id", "depth", "word", "repeats", "floor", wanted_tiers)
    needed = lookup(
        banded, wanted.select("word", "tier").distinct(), ["word", "tier"], "left_semi"
    )
    matches = salted_join(wanted, scratch.save(needed, "impacts"), ["word", "tier"])
    return _score_matches(matches.filter("impact >= floor"))


def _prune_tails_within_miss_budget(
    tails: DataFrame,
    found: DataFrame,
    terms: DataFrame,
    requests: DataFrame,
    miss_share: float,
) -> DataFrame | None:
    """Drop the tails that cost most for each hit they might improve; return those left, if any."""
    bags = tails.groupBy("bag_id", "ceiling").agg(F.sum("df").alias("cost"))
    certain = (
        found.join(bags, "bag_id")
        .groupBy("bag_id", "cost")
        .agg(F.expr("count_if(score > ceiling) AS certain"))
    )
    demand = requests.groupBy("bag_id", "top_k").count()
    risks = (
        demand.join(
            terms.groupBy("bag_id").agg(F.max("df").alias("at_least")), "bag_id"
        )
        .join(certain, "bag_id", "left")
        .groupBy("bag_id", "cost")
        .agg(
            F.expr("sum(count * least(top_k, at_least)) AS hits"),
            F.expr("sum(count * greatest(top_k - certain, 0)) AS at_risk"),
        )
        .withColumn("grade", F.expr("floor(4 * log2(greatest(at_risk, 1) / cost))"))
    )
    # Grades are logarithms of 64-bit counts, so there are a few hundred at most.
    totals = risks.groupBy("grade").sum("hits", "at_risk").collect()
    allowance = miss_share * sum(hits for _, hits, _ in totals)
    skipped = []
    open_grades = sorted(
        (grade, at_risk) for grade, _, at_risk in totals if grade is not None
    )
    for grade, at_risk in open_grades:
        if at_risk <= allowance:
            allowance -= at_risk
            skipped.append(grade)
    if len(skipped) == len(open_grades):
        return None
    return tails.join(risks.filter(F.col("grade").isin(skipped)), "bag_id", "left_anti")
