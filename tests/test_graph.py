import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rookmill.operators import graph as link_graph
from rookmill.operators import links as link_lists
from rookmill.operators import pagerank, vertex_programs
from rookmill.operators.cocitation import find_top_cocited
from rookmill.operators.components import connected_components
from rookmill.operators.vertex_programs import VertexProgram, run_program
from rookmill.plans import ranking
from rookmill.sources import buckets, scratch
from rookmill.sources.corpus import open_corpus
from tests.brute_force.graph import Graph
from tests.support import (
    assert_rows,
    make_documents_df,
    collect_sorted_rows,
    saved_tables,
    count_scanned_rows,
    table,
)


def make_graph_tables(spark, ids, links):
    return make_documents_df(spark, dict.fromkeys(ids)), table(
        spark, "doc_links", links
    )


def make_graph(spark, ids, links):
    return link_graph.build_graph(*make_graph_tables(spark, ids, links))


@pytest.fixture(scope="module")
def tangle(spark):
    """Return a random Spark graph and its brute-force reference.

    Includes hubs, hubs with shared targets, a high in-degree vertex, self-loops,
    duplicate edges, dangling vertices and unknown ids.
    """
    rng = random.Random(3)
    ids = rng.sample(range(-50, 500), 80)
    links = {(rng.choice(ids[:60]), rng.choice([*ids, 999])) for _ in range(150)}
    links |= {(source, ids[0]) for source in ids[:40]}
    for hub, fan_out in enumerate([70, 40, 25, 12, 12]):
        links |= {(ids[hub], target) for target in rng.sample(ids, fan_out)}
    links |= {(ids[hub], target) for hub in (5, 6) for target in ids[20:50]}
    links = sorted(links) + sorted(links)[::9]
    return make_graph(spark, ids, links), Graph(ids, links)


def test_pagerank_with_dangling_vertex_matches_known_values(spark):
    graph = make_graph(spark, [1, 2, 3], [(2, 1), (3, 1), (3, 2)])
    expected = [(1, 0.520869), (2, 0.281551), (3, 0.197580)]
    assert_rows(pagerank.run_power_iteration(graph).ranks, expected, 1e-5)
    assert_rows(pagerank.vertex_program_pagerank(graph), expected, 1e-5)


def test_halted_vertices_keep_sending_messages(spark):
    graph = make_graph(spark, [1, 2, 3], [(1, 1), (2, 1), (2, 2), (3, 2), (3, 3)])
    assert_rows(
        pagerank.vertex_program_pagerank(graph),
        [(1, 0.76), (2, 0.152382), (3, 0.087618)],
        1e-5,
    )


@pytest.mark.parametrize(
    "damping, tolerance, limit",
    [(0.85, 0.0, 7), (0.5, 1e-3, 100), (0.85, 10.0, 100), (0.85, 1e-6, 0)],
    ids=["limit", "tolerance", "at once", "no iteration"],
)
def test_power_iteration_stops_at_tolerance_or_iteration_limit(
    tangle, monkeypatch, damping, tolerance, limit
):
    monkeypatch.setattr(link_graph, "LARGE_ABOVE_ROWS", 0)
    graph, reference = tangle
    ranks, changes = reference.power_ranks(
        damping=damping, tolerance=tolerance, limit=limit
    )
    result = pagerank.run_power_iteration(graph, damping, tolerance, limit)
    assert result.changes == pytest.approx(changes)
    assert_rows(result.ranks, ranks.items())


@pytest.mark.parametrize("last", [6, 7], ids=["last of its job", "first of its job"])
def test_power_iteration_returns_previous_ranks_on_convergence(
    tangle, monkeypatch, last
):
    monkeypatch.setattr(link_graph, "STEPS_PER_JOB", 3)
    graph, reference = tangle
    tolerance = 1.001 * reference.power_ranks(limit=last)[1][-1]
    result = pagerank.run_power_iteration(graph, tolerance=tolerance)
    assert len(result.changes) == last
    assert_rows(result.ranks, reference.power_ranks(limit=last - 1)[0].items())


@pytest.mark.parametrize("shard_edges", [10, 1000], ids=["hubs split", "no hubs"])
def test_large_graph_layout_gives_the_same_results(
    spark, tangle, monkeypatch, shard_edges
):
    monkeypatch.setattr(link_graph, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(link_graph, "SHARD_EDGES", shard_edges)
    graph, reference = tangle
    ranks = pagerank.run_power_iteration(graph, max_iterations=3).ranks
    assert_rows(ranks, reference.power_ranks(limit=3)[0].items())
    assert_rows(vertex_programs.propagate_min_label(graph), reference.min_labels())
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_pagerank_tolerates_cache_eviction_between_jobs(spark, tangle, monkeypatch):
    original_save, evicted = scratch.save, []

    def save_and_evict_cache(df, label):
        saved = original_save(df, label)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            evicted.append(rdd.unpersist(True))
        return saved

    monkeypatch.setattr(link_graph, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(link_graph, "STEPS_PER_JOB", 2)
    monkeypatch.setattr(scratch, "save", save_and_evict_cache)
    graph, reference = tangle
    ranks = pagerank.run_power_iteration(graph, max_iterations=4).ranks
    assert evicted
    assert_rows(ranks, reference.power_ranks(limit=4)[0].items())


def test_custom_vertex_program_counts_walks(spark):
    program = VertexProgram(
        start={"walks": F.lit(1)},
        message=F.col("walks"),
        combine=F.sum,
        update={"walks": F.coalesce("inbox", F.lit(0))},
        halt=F.lit(False),
    )
    graph = make_graph(spark, [1, 2, 3], [(1, 1), (1, 2), (2, 1)])
    walk_counts = run_program(graph, program, max_steps=5)
    assert collect_sorted_rows(walk_counts) == [(1, 13), (2, 8), (3, 0)]


def test_personalized_pagerank_is_empty_without_start_vertices(spark):
    documents, links = make_graph_tables(spark, [1, 2], [(1, 2)])
    flagged_docs = link_graph.flag_start_documents(
        documents, table(spark, "start_urls", [("https://e.test/1/",)])
    )
    assert pagerank.personalized_pagerank(
        link_graph.build_graph(flagged_docs, links, "is_start")
    ).isEmpty()


def test_single_iteration_uses_uniform_ranks_when_total_is_not_positive(spark):
    documents = make_documents_df(spark, {1: None, 2: None}, pagerank={1: -1.0})
    graph = link_graph.build_graph(
        documents, table(spark, "doc_links", [(1, 2)]), "pagerank"
    )
    assert_rows(
        pagerank.run_single_iteration(graph), [(1, 0.5, 0.2875), (2, 0.5, 0.7125)]
    )


def test_components_follow_long_chains_but_not_unknown_ids(spark):
    ids = [*range(300), *range(301, 305), 400]
    links = [(n, n + 1) if n % 3 else (n + 1, n) for n in range(304)] + [(400, 400)]
    expected = [(n, 0, 300) for n in range(300)] + [
        (n, 301, 4) for n in range(301, 305)
    ]
    assert_rows(
        connected_components(*make_graph_tables(spark, ids, links)),
        [*expected, (400, 400, 1)],
    )


@pytest.mark.parametrize(
    "max_narrow_links", [0, 10, 1000], ids=["all wide", "mixed", "all narrow"]
)
def test_cocitation_is_exact_regardless_of_hub_threshold(tangle, max_narrow_links):
    graph, reference = tangle
    assert_rows(find_top_cocited(graph, 3, max_narrow_links), reference.cocitations(3))


def test_cocitation_intermediates_stay_bounded_with_hubs_and_smaller_sources(spark):
    rng, ids = random.Random(4), range(400)
    links = [(hub, target) for hub in range(3) for target in rng.sample(ids, 300)]
    links += [
        (source, target) for source in range(3, 60) for target in rng.sample(ids, 20)
    ]
    graph = make_graph(spark, ids, links)
    with saved_tables() as saved:
        assert_rows(
            find_top_cocited(graph, max_narrow_links=10),
            Graph(ids, links).cocitations(5),
        )
    assert saved["overlaps"][0].count() <= 7 * 7
    assert all(df.count() <= len(links) for tables in saved.values() for df in tables)


@pytest.mark.parametrize("share", [0.05, 0.02], ids=["to the end", "merged on the way"])
def test_sparse_frontier_in_large_graph_updates_only_reachable_vertices(
    spark, monkeypatch, share
):
    monkeypatch.setattr(link_graph, "LARGE_ABOVE_ROWS", 0)
    monkeypatch.setattr(vertex_programs, "FRONTIER_SHARE", share)
    chain = [(n, n + 1) for n in range(7)] + [(6, 2), (5, 5), (4, 20), (20, 6)]
    documents, links = make_graph_tables(
        spark, range(150), chain + [(n, n + 1) for n in range(30, 149)]
    )
    flagged_docs = documents.withColumn("is_start", F.col("id") == 0)
    graph = link_graph.build_graph(flagged_docs, links, "is_start")
    original_save = scratch.save
    row_counts = defaultdict(list)

    def save_and_count(df, label, **options):
        row_counts[label].append((saved := original_save(df, label, **options)).count())
        return saved

    monkeypatch.setattr(scratch, "save", save_and_count)
    distances = {n: n for n in range(8)} | {20: 5}
    expected = [
        (n, distances.get(n), 0 if n in distances else None) for n in range(150)
    ]
    assert_rows(vertex_programs.compute_shortest_distances(graph), expected)
    assert row_counts["inboxes"] == [1, 2, 2, 2, 0]
    assert max(row_counts["frontier"]) <= len({3, 4, 5, 20, 6, 7, 2})
    assert len(row_counts["vertex-state"]) <= 4


def test_bucket_pruning_limits_scanned_rows_despite_key_skew(spark):
    edges = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "id AS target_id"
    )
    layout = buckets.Buckets.for_rows(600_000)
    bucketed = buckets.BucketedTable(edges, layout, "target_id")
    assert bucketed.holding(range(layout.count)) is edges
    bucket_ids = [row._bucket for row in layout.mark(spark.range(1, 3)).collect()]
    assert collect_sorted_rows(bucketed.holding(bucket_ids).filter("id IN (1, 2)")) == [
        (1, 1),
        (2, 2),
    ]
    assert (
        count_scanned_rows(bucketed.holding(bucket_ids)) <= 6 * buckets.ROWS_PER_BUCKET
    )


def test_repeated_label_updates_match_reference_with_bucket_pruning(spark, monkeypatch):
    monkeypatch.setattr(link_graph, "LARGE_ABOVE_ROWS", 0)
    monkeypatch.setattr(vertex_programs, "FRONTIER_SHARE", 1)
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 1)
    chain = [(n, n + 1) for n in range(8)] + [(8, 30), (7, 3)]
    links = chain + [(2, n) for n in range(20, 60)] + [(30, 70)]
    with saved_tables() as saved:
        labels = vertex_programs.propagate_min_label(
            make_graph(spark, range(80), links)
        )
    assert_rows(labels, Graph(range(80), links).min_labels())
    assert len(saved["buckets"]) == 2


def test_adjacency_lists_and_power_iteration_deduplicate_links(spark, tmp_path):
    pairs = [(1, 2), (1, 2), (1, 3), (3, 3), (3, 3)]
    documents, links = make_graph_tables(spark, [1, 2, 3], pairs)
    expected = [(1, [2, 3], 2, 0), (2, [], 0, 1), (3, [3], 1, 2)]
    assert (
        collect_sorted_rows(link_lists.build_adjacency_lists(documents, links))
        == expected
    )
    assert collect_sorted_rows(
        link_lists.get_incoming_links(links, table(spark, "doc_requests", [(1, 2)]))
    ) == [(2, 1)]
    documents.write.parquet(f"{tmp_path}/documents")
    links.write.parquet(f"{tmp_path}/links")
    corpus = open_corpus(
        spark, f"{tmp_path}/corpus", f"{tmp_path}/documents", f"{tmp_path}/links"
    )
    ranking.rank_by_power_iteration(corpus, max_iterations=2)
    ranks, _ = Graph([1, 2, 3], set(pairs)).power_ranks(limit=2)
    assert_rows(corpus.read("documents").select("id", "pagerank"), ranks.items())


def test_growing_frontier_falls_back_to_full_supersteps(spark, monkeypatch):
    monkeypatch.setattr(link_graph, "LARGE_ABOVE_ROWS", 0)
    fan_out_links = [(5, n) for n in range(10, 40)] + [
        (n, n + 30) for n in range(10, 40)
    ]
    documents, links = make_graph_tables(
        spark, range(70), [(n, n + 1) for n in range(5)] + fan_out_links
    )
    flagged_docs = documents.withColumn("is_start", F.col("id") == 0)
    with saved_tables() as saved:
        graph = link_graph.build_graph(flagged_docs, links, "is_start")
        distances = vertex_programs.compute_shortest_distances(graph).select(
            "id", "distance"
        )
    assert_rows(distances, enumerate([*range(6), *[None] * 4, *[6] * 30, *[7] * 30]))
    assert len(saved["inboxes"]) == 3


def test_null_messages_add_no_rows_to_superstep(tangle):
    graph, _ = tangle
    sender = graph.vertices.filter("out_degree > 0").orderBy("out_degree", "id").first()
    message = F.when(F.col("id") == sender.id, 1)
    with link_graph.messenger_for(graph) as messenger:
        result = messenger.step([], message, lambda _: F.count("*"))(messenger.vertices)
        assert (
            result.agg(F.sum("inbox")).first()[0]
            == graph.vertex_count + sender.out_degree
        )
