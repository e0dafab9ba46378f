import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from rookmill.llm.selection import filter_documents
from rookmill.llm.simhash import (
    build_covering_masks,
    find_near_duplicates,
    find_spanning_edges,
)
from rookmill.sources.tables import small_table
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def find_near_pairs(values, radius):
    pairs = combinations(values, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= radius]


def components(nodes, edges) -> dict[int, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_at_each_level(radius):
    fixed_mask = 0
    while (
        len(free_bits := [1 << bit for bit in range(64) if not fixed_mask >> bit & 1])
        > radius
    ):
        masks = build_covering_masks(radius, fixed_mask)
        assert len(masks) == 2 ** (radius + 1) - 1
        assert all(mask & fixed_mask == fixed_mask != mask for mask in masks)
        differences = np.array(
            [sum(bits) for bits in combinations(free_bits, radius)], np.uint64
        )
        assert (
            ((differences[:, None] & np.int64(masks).view(np.uint64)) == 0)
            .any(axis=1)
            .all()
        )
        fixed_mask = masks[-1]


@pytest.mark.parametrize(("radius", "bucket_size"), [(3, 1024), (3, 16), (5, 64)])
def test_spanning_edges_preserve_connected_components(spark, radius, bucket_size):
    rng, values = random.Random(3), set()
    for cluster_size in [600, *[5] * 60]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            values.add((centre ^ flip_mask) - 2**63)
    edges_df = find_spanning_edges(
        small_table(spark, zip(values), "f bigint"), radius, bucket_size
    )
    assert components(values, edges_df.collect()) == components(
        values, find_near_pairs(values, radius)
    )


def test_edge_cases_and_edit_chain_match_brute_force(spark):
    words = generate_text(9, 300).split()
    rows = list(EDGE_CASE_ROWS)
    for step in range(40):
        words[7 * step] = "edited"
        rows.append((200 - step, " ".join(words)))
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    component_by_fp = components(fingerprints, find_near_pairs(fingerprints, 3))
    assert max(map(len, component_by_fp.values())) > 10

    def get_component_id(fp):
        ids = {
            doc_id
            for doc_id, other_fp in doc_fingerprints
            if other_fp in component_by_fp[fp]
        }
        return min(ids - {None}, default=None)

    docs_df = documents(spark, rows)
    result_df = find_near_duplicates(docs_df)
    expected = [(doc_id, fp, get_component_id(fp)) for doc_id, fp in doc_fingerprints]
    assert_rows(result_df.select("doc_id", "fingerprint", "component_id"), expected)
    retained_ids = [
        (get_component_id(min(group)),) for group in set(component_by_fp.values())
    ]
    assert_rows(filter_documents(docs_df, result_df).select("doc_id"), retained_ids)


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
