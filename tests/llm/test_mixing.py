import math
import struct
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rookmill.llm.mixing import mix_sources, prose_quality_weight, cycle_source_weights
from rookmill.llm.selection import resample_documents
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, collect_sorted_rows, settings

SOURCES = ["b", "B", None, "é", "a"]


def make_source_documents_df(spark, rows):
    return documents(spark, rows, ", source string")


def group_by_source(mix_df):
    rows_by_source = defaultdict(list)
    for row in mix_df.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 45, "b": 100, "é": 145, None: 100}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs_df = make_source_documents_df(
        spark, [(n, "word " * 10, source) for n, source in enumerate(sources)]
    )
    rows_by_source = group_by_source(
        mix_sources(docs_df, cycle_source_weights([5, 2, 1]), 1.5, 2)
    )

    # Of 6,000 words, "B" is capped at 200. Its excess pushes "a" past its cap of 900, leaving 4,900 for a total weight of 8.
    targets = {"B": 200, "a": 900, "b": 612.5, "é": 3062.5, None: 1225}
    # "é" now exceeds its cap of 2,900, so the last two sources split the remaining 2,000.
    targets |= {"é": 2900, "b": 2000 / 3, None: 4000 / 3}
    assert {
        source: rows[0].target for source, rows in rows_by_source.items()
    } == pytest.approx(targets)
    sampled_words = {
        source: sum(row.taken for row in rows)
        for source, rows in rows_by_source.items()
    }
    assert sampled_words == {"B": 200, "a": 900, "b": 670, "é": 2900, None: 1330}
    assert {row.times for row in rows_by_source[None]} == {1, 2} and {
        row.times for row in rows_by_source["b"]
    } == {0, 1}


def brute_force_repeat_counts(rows, targets, quality_fn, seed):
    """Yield repeat counts: full epochs, plus one in ascending key order while over half the document fits."""

    def compute_sampling_key(doc_id, text):
        hash_value = 42
        for field in (
            ("<i", seed),
            ("<q", doc_id),
            ("<Q", xxh64_intdigest(text.encode(), 42)),
        ):
            hash_value = xxh64_intdigest(struct.pack(*field), hash_value)
        return -math.log(((hash_value >> 12) + 0.5) / 2**52) / quality_fn(doc_id)

    for source, target in targets.items():
        ranked_docs = sorted(
            (compute_sampling_key(n, text), n, len(text.split()))
            for n, text, s in rows
            if s == source
        )
        epochs, budget = divmod(target, sum(size for _, _, size in ranked_docs))
        for _, doc_id, size in ranked_docs:
            yield doc_id, int(epochs) + (size / 2 < budget)
            budget -= size


def test_sampled_documents_match_brute_force(spark):
    rows = [(n, generate_text(n, 1 + n % 37), "ab"[n % 2]) for n in range(-50, 350)]
    total_words = sum(len(text.split()) for _, text, _ in rows)
    quality = F.expr("1 + pmod(doc_id, 5)")
    mix_df = mix_sources(
        make_source_documents_df(spark, rows),
        cycle_source_weights([5, 2]),
        1.1,
        2,
        quality,
        seed=7,
    )
    targets = {"a": 1.1 * total_words * 5 / 7, "b": 1.1 * total_words * 2 / 7}
    expected = list(
        brute_force_repeat_counts(rows, targets, lambda n: 1 + n % 5, seed=7)
    )
    assert {repeat_count for _, repeat_count in expected} == {0, 1, 2}
    assert_rows(mix_df.select("doc_id", "times"), expected)


def test_default_weight_separates_prose_from_low_quality_text(spark):
    clean_texts = [
        generate_text(1, 30),
        generate_text(2, 3000),
        generate_text(3, 200, "bb"),
        generate_text(4, 200, "cc"),
    ]
    clean_texts.append("".join(map(chr, range(0x4E00, 0x5400))) + "+1")
    # Deliberately corrupted versions of synthetic prose.
    text = generate_text(5, 200)
    line = generate_text(6, 12).replace("\n", " ") + "\n"
    corrupted_texts = [
        text.upper(),
        text.replace(" ", "## "),
        text.replace(" ", " | "),
        "buy " * 99,
        line * 9,
    ]
    docs_df = documents(
        spark, enumerate([*clean_texts, *corrupted_texts, None, "", " \n"])
    )
    weights = [
        weight
        for _, weight in collect_sorted_rows(
            docs_df.select("doc_id", prose_quality_weight("text"))
        )
    ]
    assert (
        min(weights[: len(clean_texts)]) > 0.8
        and max(weights[len(clean_texts) :]) < 0.1
    )


def test_higher_quality_documents_are_sampled_more_often(spark):
    docs_df = make_source_documents_df(spark, [(n, "one", "s") for n in range(4000)])
    mix_df = mix_sources(
        docs_df, F.lit(1), total_share=0.1, quality=F.expr("if(doc_id % 2 = 0, 4, 1)")
    )
    sampled_parities = [row.doc_id % 2 for row in mix_df.filter("times = 1").collect()]
    assert len(sampled_parities) == 400 and sampled_parities.count(
        0
    ) / 400 == pytest.approx(0.79, abs=0.06)


def test_edge_case_mix_approximates_targets_regardless_of_partitioning(spark):
    rows = [(*row, SOURCES[(row[0] or 0) % 5]) for row in EDGE_CASE_ROWS]
    rows += [(n, generate_text(n, n), SOURCES[n % 7 % 5]) for n in range(100, 400)] + [
        (9, None, "empty")
    ]
    docs_df = make_source_documents_df(spark, rows)
    mix_df = mix_sources(docs_df, cycle_source_weights([5, 2, 1]), 1.5, 2)
    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows]
    assert_rows(mix_df.select("doc_id", "size"), sizes)

    rows_by_source = group_by_source(mix_df)
    total_words = sum(size for _, size in sizes)
    assert sum(
        source_rows[0].target for source_rows in rows_by_source.values()
    ) == pytest.approx(1.5 * total_words)
    for source_rows in rows_by_source.values():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert all(
            row.taken == row.times * row.size and row.times <= 2 for row in source_rows
        )
        deviation = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert deviation <= max(row.size for row in source_rows) / 2

    resampled_df = resample_documents(docs_df, mix_df, also_by=["source"])
    expected = [
        (row.doc_id, row.source) for row in mix_df.collect() for _ in range(row.times)
    ]
    assert resampled_df.columns == docs_df.columns
    assert_rows(resampled_df.select("doc_id", "source"), expected)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_df = mix_sources(
            make_source_documents_df(spark, rows[::-1]),
            cycle_source_weights([5, 2, 1]),
            1.5,
            2,
        )
        assert collect_sorted_rows(rerun_df) == collect_sorted_rows(mix_df)


def test_null_weight_source_is_not_sampled_even_when_others_are_exhausted(spark):
    docs_df = make_source_documents_df(
        spark, [(1, "a b", "wanted"), (2, "c d e", "other")]
    )
    mix_df = mix_sources(
        docs_df, F.expr("CASE source WHEN 'wanted' THEN 1 END"), 3.0, max_epochs=2
    )
    assert_rows(mix_df.select("doc_id", "target", "taken"), [(1, 4.0, 4), (2, 0.0, 0)])


def test_empty_table(spark):
    assert mix_sources(make_source_documents_df(spark, []), F.lit(1)).count() == 0
