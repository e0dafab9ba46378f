"""Find related documents by co-citation: the number of sources that link to both.

Results are exact, but avoid enumerating all target pairs of sources with a very high out-degree
(``width``). Sources are split into two groups:

* Narrow (low out-degree) sources have all their target pairs enumerated.
* Wide (high out-degree) sources define equivalence classes: documents cited by the same set of
  wide sources. Class members that share no narrow source with a given document all tie, and ties
  go to the smallest id, so the first few members can represent the whole class.

Each additional wide source can double the number of classes, so the out-degree threshold is chosen
to minimize the combined number of target pairs and class pairs.

Pairs far outnumber links, so they are shuffled only once: the task that counts a document's
co-citations also prunes the candidates that cannot reach its top k.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookmill.functions.sketches import set_fingerprint
from rookmill.operators.graph import LinkGraph
from rookmill.operators.joins import lookup, salted_join
from rookmill.operators.ordering import get_window_group_limit, top_k
from rookmill.operators.partitioning import get_shuffle_partitions, spread
from rookmill.sources import scratch

# Target number of pairs per task. A document that may exceed this on its own is treated as skewed.
PAIRS_PER_TASK = 250_000
MAX_HOT_DOCUMENTS = 100_000


def find_top_cocited(
    graph: LinkGraph, k: int = 5, max_narrow_links: int = 256
) -> DataFrame:
    """Return each document's top ``k`` others by ``shared_sources``; ties go to the smaller id."""
    out_degrees = graph.vertices.selectExpr("id AS source_id", "out_degree AS width")
    is_low_degree = F.col("width") <= max_narrow_links
    tier = F.expr("int(log2(width))")
    max_list_size = min(max_narrow_links, graph.max_out_degree)
    pair_estimates = graph.edges.selectExpr(
        "target_id AS id", f"{max_list_size} AS width"
    )
    if graph.max_out_degree <= max_narrow_links:
        low_degree_citations = _select_citations(graph, out_degrees).withColumn(
            "class", F.lit(None).cast("bigint")
        )
        regular_counts, skewed_counts = _count_pairs(
            _build_list_pairs(low_degree_citations), pair_estimates, out_degrees
        )
        counts = regular_counts.union(skewed_counts)
    else:
        # Materialize so Spark knows the size and shuffles the links only if it can't broadcast.
        high_degree_sources = scratch.save(
            out_degrees.filter(~is_low_degree), "long-sources"
        )
        low_degree_citations = _select_citations(
            graph, high_degree_sources, "left_anti"
        )
        high_degree_citations = _select_citations(
            graph, high_degree_sources
        ).withColumn("tier", tier)
        high_degree_citations = scratch.save(
            high_degree_citations.distinct(), "wide-citations"
        )
        is_wide = tier >= _choose_wide_tier(high_degree_citations)
        tiled_citations = high_degree_citations.filter(~is_wide)
        wide_citations = high_degree_citations.filter(is_wide)
        class_members = scratch.save(
            _assign_equivalence_classes(wide_citations), "classes"
        )
        pairs = _build_list_pairs(
            lookup(low_degree_citations, class_members, "id", "left")
        ).unionByName(
            _build_tiled_pairs(lookup(tiled_citations, class_members, "id", "left"))
        )
        pair_estimates = pair_estimates.union(tiled_citations.select("id", "width"))
        out_degrees = out_degrees.filter(is_low_degree | ~is_wide)
        counts = _add_wide_sources(
            pairs, pair_estimates, out_degrees, wide_citations, class_members, k
        )
    top_related = top_k(
        counts, "id", [F.desc("shared_sources"), "related_id"], k, "place"
    )
    return top_related.select("id", "place", "related_id", "shared_sources")


def _select_citations(
    graph: LinkGraph, sources: DataFrame, how: str = "inner"
) -> DataFrame:
    return lookup(graph.edges, sources, "source_id", how).withColumnRenamed(
        "target_id", "id"
    )


def _build_list_pairs(citations: DataFrame) -> DataFrame:
    """Return one row per citation, with its source's targets as ``partners`` and their classes."""
    targets = F.collect_set(F.struct("id", "class")).alias("cited")
    adjacency_lists = spread(citations.groupBy("source_id").agg(targets))
    return adjacency_lists.selectExpr(
        "inline(cited)",
        "cited.id AS partners",
        "cited.class AS classes",
        "1 AS sources",
    )


def _build_tiled_pairs(citations: DataFrame) -> DataFrame:
    """Return one row per pair via a salted self-join, for sources too large to collect as lists."""
    targets = citations.select("source_id", "id", "class")
    pairs = salted_join(
        targets, targets.toDF("source_id", "related_id", "related_class"), ["source_id"]
    )
    return _to_partner_lists(pairs, sources=1)


def _to_partner_lists(pairs: DataFrame, sources: int) -> DataFrame:
    """Convert pairs to single-element partner lists, each with a weight of ``sources``."""
    array_exprs = "array(related_id) AS partners", "array(related_class) AS classes"
    return pairs.selectExpr("id", "class", *array_exprs, f"{sources} AS sources")


def _find_skewed_documents(pair_estimates: DataFrame) -> DataFrame:
    """Return ids that may have too many pairs for one task, given up to ``width`` pairs per row.

    The result is limited to the most skewed ids so it can always be broadcast. Any other document
    accounts for too small a share of the work to matter.
    """
    totals = pair_estimates.groupBy("id").agg(F.sum("width").alias("pairs"))
    skewed = totals.filter(F.col("pairs") > PAIRS_PER_TASK).orderBy(
        F.desc("pairs"), "id"
    )
    return scratch.save(skewed.limit(MAX_HOT_DOCUMENTS).select("id"), "hot-documents")


def _estimate_task_count(out_degrees: DataFrame) -> int:
    """Estimate the number of tasks needed to count the pairs these sources generate."""
    (pair_count,) = out_degrees.agg(F.expr("ifnull(sum(pow(width, 2)), 0)")).first()
    return max(
        get_shuffle_partitions(out_degrees.sparkSession),
        math.ceil(pair_count / PAIRS_PER_TASK),
    )


def _count_pairs(
    pairs: DataFrame, pair_estimates: DataFrame, out_degrees: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Count ``shared_sources`` per pair, returning regular and skewed documents separately.

    Regular documents are partitioned by id, so one task can count and rank a document's partners
    without another shuffle. Pairs of skewed documents are aggregated map-side and distributed
    across all tasks. ``pair_estimates`` identifies the skewed documents, and the sources'
    ``out_degrees`` determine the number of tasks.
    """

    def count_shared_sources(partner_lists: DataFrame) -> DataFrame:
        explode_expr = (
            "inline(arrays_zip(partners, classes)) AS (related_id, related_class)"
        )
        exploded = partner_lists.selectExpr("*", explode_expr).filter(
            "id != related_id"
        )
        by_pair = exploded.groupBy("id", "class", "related_id", "related_class")
        return by_pair.agg(F.sum("sources").alias("shared_sources"))

    # Partner classes are only needed for documents cited by a wide source.
    pairs = pairs.withColumn("classes", F.expr("if(class IS NULL, array(), classes)"))
    skewed_ids = F.broadcast(_find_skewed_documents(pair_estimates))
    regular_pairs = pairs.join(skewed_ids, "id", "left_anti").repartition(
        _estimate_task_count(out_degrees), "id"
    )
    return count_shared_sources(regular_pairs), count_shared_sources(
        pairs.join(skewed_ids, "id", "left_semi")
    )


def _select_top_k_per_class(counts: DataFrame, k: int) -> DataFrame:
    """Prune each document's partners to the top ``k`` per class.

    Wide sources add the same count to every member of a class, so the rest cannot reach the top k.
    """
    if k > get_window_group_limit(counts):
        # For a k this large, Spark won't apply the limit before shuffling all of a skewed
        # document's rows into one task.
        return counts
    window = Window.partitionBy("id", "related_class")
    rank = F.row_number().over(window.orderBy(F.desc("shared_sources"), "related_id"))
    return counts.withColumn("place", rank).filter(F.col("place") <= k).drop("place")


def _choose_wide_tier(citations: DataFrame) -> int:
    """Return the tier threshold for wide sources that minimizes the estimated number of pairs.

    Tiers are log2 buckets of out-degree, so there are few candidates to evaluate.
    """
    target_pair_counts = dict(
        citations.groupBy("tier").agg(F.expr("sum(double(width))")).collect()
    )
    if len(target_pair_counts) == 1:
        return min(target_pair_counts)
    candidates = citations.withColumn(
        "split", F.explode(F.lit(list(target_pair_counts)))
    )
    candidates = candidates.filter("tier >= split")
    classes = candidates.groupBy("split", "id").agg(
        set_fingerprint("source_id").alias("class")
    )
    class_pair_counts = (
        lookup(candidates, classes, ["split", "id"])
        .groupBy("split", "source_id")
        .agg(F.expr("pow(approx_count_distinct(class), 2) AS pairs"))
        .groupBy("split")
        .sum("pairs")
    )
    costs = {
        threshold: wide_cost
        + sum(
            narrow_cost
            for tier, narrow_cost in target_pair_counts.items()
            if tier < threshold
        )
        for threshold, wide_cost in sorted(class_pair_counts.collect())
    }
    return min(costs, key=costs.get)


def _add_wide_sources(
    narrow_pairs: DataFrame,
    pair_estimates: DataFrame,
    narrow_out_degrees: DataFrame,
    wide_citations: DataFrame,
    class_members: DataFrame,
    k: int,
) -> DataFrame:
    """Sum narrow and wide co-citation counts, including candidates that share only wide sources."""
    # Keep k + 1, because a document may be a representative of its own class.
    representatives = scratch.save(
        top_k(class_members, "class", ["id"], k + 1, "place"), "stand-ins"
    )
    first_members = representatives.filter("place = 1")
    class_sources = scratch.save(
        lookup(wide_citations, first_members, "id"), "class-sources"
    )
    overlaps = scratch.save(_count_class_overlaps(class_sources), "overlaps")

    def with_wide_count(pairs: DataFrame) -> DataFrame:
        """Add ``shared_wide`` to rows with ``class``, ``widest`` and ``related_class`` columns."""
        widest_lookup = class_sources.selectExpr(
            "source_id AS widest", "class AS related_class", "1 AS by_widest"
        )
        pairs = lookup(pairs, overlaps, ["class", "related_class"], "left")
        pairs = lookup(pairs, widest_lookup, ["widest", "related_class"], "left")
        return pairs.withColumn(
            "shared_wide", F.expr("ifnull(overlap, 0) + ifnull(by_widest, 0)")
        )

    first_targets = top_k(wide_citations, "source_id", ["id"], k + 1, "place")
    widest_candidates = lookup(
        first_members,
        first_targets.selectExpr("source_id AS widest", "id AS related_id"),
        "widest",
    )
    overlap_candidates = lookup(
        lookup(overlaps, first_members, "class"),
        representatives.selectExpr("class AS related_class", "id AS related_id"),
        "related_class",
    )
    candidate_cols = ["class", "widest", "related_id"]
    candidates = (
        widest_candidates.select(*candidate_cols)
        .union(overlap_candidates.select(*candidate_cols))
        .distinct()
    )
    related_classes = class_members.selectExpr(
        "id AS related_id", "class AS related_class"
    )
    candidates = with_wide_count(
        lookup(candidates, related_classes, "related_id", "left")
    )
    top_candidates = top_k(
        candidates, "class", [F.desc("shared_wide"), "related_id"], k + 1, "place"
    )
    top_candidates = scratch.save(
        top_candidates.select("class", "related_class", "related_id"), "offers"
    )
    pairs = narrow_pairs.unionByName(
        _to_partner_lists(lookup(class_members, top_candidates, "class"), sources=0)
    )
    regular_counts, skewed_counts = _count_pairs(
        pairs, pair_estimates, narrow_out_degrees
    )
    counts = _select_top_k_per_class(regular_counts, k).union(
        _select_top_k_per_class(skewed_counts, k)
    )
    counts = lookup(counts, first_members.select("class", "widest"), "class", "left")
    return with_wide_count(counts).selectExpr(
        "id", "related_id", "shared_sources + shared_wide AS shared_sources"
    )


def _assign_equivalence_classes(wide_citations: DataFrame) -> DataFrame:
    """Return each cited document's ``class`` and its highest out-degree source (``widest``).

    The class is the smallest id among the documents cited by the same set of wide sources.
    """
    fingerprints = wide_citations.groupBy("id").agg(
        set_fingerprint("source_id").alias("fingerprint"),
        F.expr("max(struct(width, source_id)).source_id AS widest"),
    )
    fingerprints = scratch.save(fingerprints, "fingerprints")
    classes = fingerprints.groupBy("fingerprint").agg(F.min("id").alias("class"))
    return lookup(fingerprints, classes, "fingerprint").select("id", "class", "widest")


def _count_class_overlaps(class_sources: DataFrame) -> DataFrame:
    """Count the wide sources shared by each class pair, excluding the first class's ``widest``.

    That source would generate the most pairs, and a single lookup shows whether it cites a partner.
    """
    class_pairs = salted_join(
        class_sources.filter("source_id != widest").select("source_id", "class"),
        class_sources.selectExpr("source_id", "class AS related_class"),
        ["source_id"],
    )
    return class_pairs.groupBy("class", "related_class").agg(
        F.count("*").alias("overlap")
    )
