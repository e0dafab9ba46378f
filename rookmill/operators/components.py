"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every vertex into the vertex with the smallest hash among itself and its
neighbours. This removes a constant fraction of the vertices on average, so the number of iterations
is logarithmic in the graph's size regardless of its diameter, and each runs on a smaller graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookmill.operators.joins import lookup
from rookmill.operators.links import filter_valid_links
from rookmill.sources import scratch


def connected_components(documents: DataFrame, links: DataFrame) -> DataFrame:
    """Label each document with the smallest id and the size of its weakly connected component."""
    linked_roots = find_component_roots(filter_valid_links(documents, links))
    roots = scratch.save(
        _propagate_roots(documents.selectExpr("id", "id AS root"), linked_roots),
        "components",
    )
    components = roots.groupBy("root").agg(
        F.min("id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup(roots, components, "root").drop("root")


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each ``id`` that is paired with another to a ``root`` shared by its whole component."""
    edges = _save_undirected_edges(pairs.toDF("a", "b"))
    root_mappings = []
    while not edges.isEmpty():
        mapping = scratch.save(_choose_roots(edges, seed=len(root_mappings)), "roots")
        root_mappings.append(mapping)
        remapped = lookup(edges, mapping.toDF("a", "new_a"), "a")
        remapped = lookup(remapped, mapping.toDF("b", "new_b"), "b")
        previous_edges = edges
        edges = _save_undirected_edges(remapped.selectExpr("new_a AS a", "new_b AS b"))
        scratch.discard(previous_edges)

    # Compose the mappings in reverse, smallest first, so each join is only as large as its mapping.
    roots = root_mappings.pop() if root_mappings else edges.toDF("id", "root")
    for mapping in reversed(root_mappings):
        roots = _propagate_roots(mapping, roots)
    return roots


def _propagate_roots(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    joined = lookup(mapping, next_mapping.toDF("root", "later_root"), "root", "left")
    return joined.selectExpr("id", "coalesce(later_root, root) AS root")


def _choose_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each vertex's parent by smallest hash, then pointer-jump once to save iterations."""
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS id",
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS root",
    )
    parents = candidates.groupBy("id").agg(
        F.expr(f"min_by(root, xxhash64({seed}, root)) AS via")
    )
    parents = scratch.save(parents, "roots")
    return lookup(parents, parents.toDF("via", "root"), "via").select("id", "root")


def _save_undirected_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return scratch.save(canonical_edges.distinct(), "edges")
