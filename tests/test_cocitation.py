import random
from itertools import permutations

import pytest

from rookmill.operators import cocitation
from rookmill.operators.cocitation import find_top_cocited
from rookmill.operators.graph import build_graph
from rookmill.sources import scratch
from rookmill.sources.tables import small_table
from tests.brute_force.graph import Graph
from tests.support import (
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
    saved_tables,
    settings,
    table,
)


def make_graph(spark, ids, links):
    docs_df = small_table(spark, [(doc_id,) for doc_id in ids], "id bigint")
    return build_graph(docs_df, table(spark, "doc_links", links))


def random_targets(ids, out_degrees):
    rng = random.Random(5)
    return {
        source: rng.sample(ids, out_degree)
        for source, out_degree in zip(ids, out_degrees)
    }


def targets_to_links(targets):
    return [
        (source, target)
        for source, cited_ids in targets.items()
        for target in cited_ids
    ]


def count_shuffled_rows(plan) -> int:
    """Count the shuffle records written by an executed plan. Requires AQE to be disabled."""
    node_rows = (
        plan.longMetric("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    children = plan.children()
    return node_rows + sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )


@pytest.mark.parametrize("hubs", [[], [300]], ids=["no hub", "hub"])
def test_shuffled_row_count_is_under_half_the_pair_count(spark, hubs):
    ids = range(400)
    targets = random_targets(ids, [100] * 20 + hubs)
    pairs = {pair for source in range(20) for pair in permutations(targets[source], 2)}
    graph = make_graph(spark, ids, targets_to_links(targets))
    large_input_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_input_conf):
        cocited_df = find_top_cocited(graph)
        assert_rows(cocited_df, Graph(ids, targets_to_links(targets)).cocitations(5))
    assert (
        0
        < count_shuffled_rows(cocited_df._jdf.queryExecution().executedPlan())
        < len(pairs) / 2
    )


@pytest.mark.parametrize("max_narrow_links", [10, 1000], ids=["mixed", "all narrow"])
def test_results_are_exact_when_hot_documents_exceed_limit(
    spark, monkeypatch, max_narrow_links
):
    monkeypatch.setattr(cocitation, "PAIRS_PER_TASK", 500)
    monkeypatch.setattr(cocitation, "MAX_HOT_DOCUMENTS", 2)
    ids = range(100)
    links = targets_to_links(random_targets(ids, [70] * 2 + [12] * 20 + [3] * 78))
    links += [(source, target) for target in (7, 8) for source in ids]
    links += [(source, 9) for source in range(60)]
    with saved_tables() as scratch_tables:
        cocited_df = find_top_cocited(
            make_graph(spark, ids, links), 4, max_narrow_links
        )
    assert_rows(cocited_df, Graph(ids, links).cocitations(4))
    assert collect_sorted_rows(scratch_tables["hot-documents"][0]) == [(7,), (8,)]


def test_partition_count_scales_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr(cocitation, "PAIRS_PER_TASK", 100)
    ids = range(100)
    graph = make_graph(spark, ids, targets_to_links(random_targets(ids, [10] * 30)))
    assert ", 30), REPARTITION_BY_NUM" in get_physical_plan(find_top_cocited(graph))


def test_small_set_of_high_degree_sources_uses_broadcast_join(spark, monkeypatch):
    ids = range(20_000)
    graph = make_graph(
        spark, ids, [(0, n) for n in range(300)] + [(n, n + 1) for n in ids]
    )
    original_save, plans = scratch.save, {}

    def save_and_record_plan(df, label):
        plans[label] = get_physical_plan(df)
        return original_save(df, label)

    monkeypatch.setattr(scratch, "save", save_and_record_plan)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        find_top_cocited(graph)
    assert "BroadcastHashJoin" in plans["wide-citations"]
    assert "SortMergeJoin" not in plans["wide-citations"]


def test_results_are_exact_when_top_k_exceeds_window_group_limit(spark):
    ids = range(40)
    links = targets_to_links(random_targets(ids, [30, 20] + [5] * 20))
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        cocited_df = find_top_cocited(make_graph(spark, ids, links), 3, 10)
        assert_rows(cocited_df, Graph(ids, links).cocitations(3))


@pytest.mark.parametrize("max_narrow_links", [3, 256], ids=["mixed", "all narrow"])
def test_null_unknown_and_duplicate_ids_do_not_affect_counts(spark, max_narrow_links):
    links = [(1, 1), (1, 2), (1, 3), (1, 3), (4, 2), (4, 2), (4, 3)]
    links += [(None, 2), (None, 3), (4, None), (None, None), (9, 2), (9, 3), (4, 9)]
    graph = make_graph(spark, [1, 1, 2, 2, 3, 4, None], links)
    expected = [
        (1, 1, 2, 1),
        (1, 2, 3, 1),
        (2, 1, 3, 2),
        (2, 2, 1, 1),
        (3, 1, 2, 2),
        (3, 2, 1, 1),
    ]
    assert_rows(find_top_cocited(graph, max_narrow_links=max_narrow_links), expected)


@pytest.mark.parametrize(
    "ids, links",
    [([], []), ([1, 2], []), ([1, 2], [(1, 2), (1, 2), (2, 2)])],
    ids=["no documents", "no links", "single targets"],
)
def test_returns_no_rows_without_cocitations(spark, ids, links):
    assert find_top_cocited(make_graph(spark, ids, links)).collect() == []
