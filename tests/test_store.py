import random
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import unquote, urlsplit

import pytest
from pyspark.sql import functions as F

from rookmill.session import create_isolated_session
from rookmill.sources import filesystem, scratch
from rookmill.sources.store import Store
from rookmill.sources.tables import small_table
from tests.support import get_physical_plan, collect_sorted_rows, stopping_before_commit

SCHEMA = "key bigint, value string"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"), {"left": SCHEMA, "right": SCHEMA})


def make_key_value_df(spark, **keys_by_value):
    return small_table(
        spark, [(key, value) for value, key in keys_by_value.items()], SCHEMA
    )


def test_reader_finds_latest_version_then_needs_one_exists_call(spark, store):
    reader = Store(spark, store.path, store.schemas)
    for commit_count, expected_version in ((1, 2), (3, 5), (4, 9), (17, 26)):
        for _ in range(commit_count):
            with store.change() as change:
                change.notes["changes"] = change.notes.get("changes", 0) + 1
        assert reader.version() == expected_version
    with patch.object(filesystem, "exists", wraps=filesystem.exists) as exists_spy:
        assert reader.snapshot().notes == {"changes": 25}
    assert exists_spy.call_count == 1


def test_new_tables_are_empty_and_reopening_preserves_data(spark, store):
    assert store.read("left").dtypes == [("key", "bigint"), ("value", "string")]
    assert store.read("left").isEmpty()
    with store.change() as change:
        change.append("left", make_key_value_df(spark, a=1))
    assert collect_sorted_rows(
        Store(spark, store.path, store.schemas).read("left")
    ) == [(1, "a")]


def test_uncommitted_change_is_not_visible(spark, store):
    with store.change() as change:
        change.append("left", make_key_value_df(spark, old=1))
    with stopping_before_commit(), store.change() as change:
        change.replace("left", make_key_value_df(spark, new=1))
        change.append("right", make_key_value_df(spark, new=2))
        change.notes["done"] = True
    assert collect_sorted_rows(store.read("left").union(store.read("right"))) == [
        (1, "old")
    ]
    assert store.snapshot().notes == {}


def test_second_concurrent_commit_fails(store):
    with pytest.raises(FileExistsError), store.change() as slow_change:
        slow_change.notes["writer"] = "slow"
        with store.change() as quick_change:
            quick_change.notes["writer"] = "quick"
    assert store.snapshot().notes == {"writer": "quick"}


def test_each_change_increments_version_unless_noop(store):
    for expected_version in range(2, 20):
        for _ in range(2):
            with store.change() as change:
                change.notes["number"] = expected_version
        assert store.version() == expected_version


def test_only_folders_with_affected_rows_are_rewritten(spark, store, tmp_path):
    external_path = str(tmp_path / "outside")
    make_key_value_df(spark, a=1, b=2).write.parquet(external_path)
    with store.change() as change:
        change.attach("left", external_path)
        change.append("left", make_key_value_df(spark, c=3, d=4))
        change.upsert("left", make_key_value_df(spark, changed=3, e=5), "key")
    before_df = store.read("left")
    folders = store.snapshot().tables["left"]
    assert folders[0].endswith(external_path)

    with store.change() as change:
        change.update("left", F.col("key") == 1, {"value": F.lit("first")})
        assert not change.delete(
            "left", make_key_value_df(spark, absent=9).select("key")
        )
    assert store.snapshot().tables["left"][:-1] == folders[1:]
    assert collect_sorted_rows(store.read("left")) == list(
        enumerate(["first", "b", "changed", "d", "e"], 1)
    )
    assert collect_sorted_rows(before_df) == list(
        enumerate(["a", "b", "changed", "d", "e"], 1)
    )


def test_delete_rewrites_no_data_and_keys_can_be_reinserted(spark, store, tmp_path):
    make_key_value_df(spark, a=1, b=2, c=3).write.parquet(str(tmp_path / "outside"))
    with store.change() as change:
        change.attach("left", str(tmp_path / "outside"))
        change.append("left", make_key_value_df(spark, d=4, e=4))
    old_snapshot = store.snapshot()
    with store.change() as change:
        deleted_keys_df = change.delete(
            "left", make_key_value_df(spark, x=2, y=4, z=None, absent=9).select("key")
        )
        change.delete("left", make_key_value_df(spark, c=0).select("value"))
    assert (
        collect_sorted_rows(deleted_keys_df) == [(2,), (4,)]
        and store.snapshot().tables == old_snapshot.tables
    )
    assert (
        collect_sorted_rows(store.read("left")) == [(1, "a")]
        and old_snapshot.count("left") == 5
    )
    with store.change() as change:
        change.append("left", make_key_value_df(spark, c=2))
        change.upsert("left", make_key_value_df(spark, again=2, back=4), "key")
    assert collect_sorted_rows(store.read("left")) == [
        (1, "a"),
        (2, "again"),
        (4, "back"),
    ]


@pytest.mark.parametrize("listed_keys", [1000, 1], ids=["as a list", "as a range"])
def test_random_upserts_and_deletes_match_reference_dict(
    spark, store, monkeypatch, listed_keys
):
    monkeypatch.setattr("rookmill.sources.store.MAX_FOLDERS", 2)
    monkeypatch.setattr("rookmill.operators.joins.MAX_LISTED_KEYS", listed_keys)
    rng, expected = random.Random(listed_keys), dict.fromkeys(range(-40, 4), "first")
    with store.change() as change:
        change.append("left", small_table(spark, expected.items(), SCHEMA))
    for step in range(8):
        rows = dict.fromkeys(rng.sample(range(6), 3), f"version {step}")
        with store.change() as change:
            if step % 3 == 2:
                change.delete(
                    "left", small_table(spark, rows.items(), SCHEMA).select("key")
                )
                expected = {
                    key: value for key, value in expected.items() if key not in rows
                }
            else:
                change.upsert("left", small_table(spark, rows.items(), SCHEMA), "key")
                expected |= rows
            change.merge_small_folders()
        store.release(keep_versions=1)
        assert store.snapshot().count("left") == len(expected)
    assert collect_sorted_rows(store.read("left")) == sorted(expected.items())
    assert not store.unlisted_folders()


def test_move_preserves_tombstones(spark, store):
    with store.change() as change:
        change.append("left", make_key_value_df(spark, a=1, b=2))
        change.delete(
            "left", make_key_value_df(spark, a=1).select("key"), also=["right"]
        )
        change.append("right", make_key_value_df(spark, new=1))
        change.move("left", "right")
    assert collect_sorted_rows(store.read("right")) == [(1, "new"), (2, "b")]
    assert store.snapshot().dead_share("right") == pytest.approx(1 / 3)
    assert (store.compact_worn(0.5), store.compact_worn(0.3)) == ([], ["right"])
    assert (
        "Join" not in get_physical_plan(store.read("right"))
        and store.read("right").count() == 2
    )


def test_release_deletes_only_expired_folders_from_same_writer(spark, store):
    with store.change() as change:
        previous_run_df = change.append("left", make_key_value_df(spark, a=1))
    writer = Store(spark, store.path, store.schemas)
    version_dfs = []
    for key in range(3):
        with writer.change() as change:
            version_dfs.append(change.replace("left", make_key_value_df(spark, b=key)))
        writer.release(keep_versions=2)
    files_exist = [
        Path(unquote(urlsplit(df.inputFiles()[0]).path)).exists() for df in version_dfs
    ]
    assert files_exist == [False, True, True] and collect_sorted_rows(
        previous_run_df
    ) == [(1, "a")]
    assert len(writer.unlisted_folders()) == 2


def test_compaction_merges_rows_into_one_folder(spark, store):
    with store.change() as change:
        change.append("left", make_key_value_df(spark, a=1))
        change.append_missing("left", make_key_value_df(spark, ignored=1, b=2), ["key"])
    store.compact("left")
    assert len(store.snapshot().tables["left"]) == 1
    assert collect_sorted_rows(store.read("left")) == [(1, "a"), (2, "b")]


def test_small_appends_are_merged_without_rewriting_largest_folder(
    spark, store, monkeypatch
):
    monkeypatch.setattr("rookmill.sources.store.MAX_FOLDERS", 3)
    with store.change() as change:
        change.append(
            "left", small_table(spark, [(-n, "old") for n in range(1, 5000)], SCHEMA)
        )
        (largest_folder,) = change.tables["left"]
        for key in range(5):
            change.append("left", make_key_value_df(spark, new=key))
            change.merge_small_folders()
            assert (
                len(change.tables["left"]) <= 3
                and largest_folder in change.tables["left"]
            )
    assert store.read("left").distinct().count() == store.read("left").count() == 5004


def test_scratch_tables_persist_in_checkpoint_dir_until_discarded(spark, tmp_path):
    make_key_value_df(spark, a=1).write.parquet(str(tmp_path / "kept"))
    external_df = spark.read.parquet(str(tmp_path / "kept"))
    outer_df = scratch.save(external_df, "outer")
    with scratch.discarding():
        inner_file = Path(
            urlsplit(scratch.save(outer_df, "inner").inputFiles()[0]).path
        )
        assert (
            inner_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and inner_file.exists()
        )
        scratch.discard(external_df)
    assert not inner_file.exists()
    assert (
        collect_sorted_rows(outer_df) == collect_sorted_rows(external_df) == [(1, "a")]
    )


def test_isolated_sessions_inherit_checkpoint_dir_without_changing_original_conf(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    parent_session = create_isolated_session(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    )
    child_session = create_isolated_session(
        parent_session, {"spark.sql.shuffle.partitions": "3"}
    )
    assert scratch.new_folder_path(child_session, "rows").startswith(str(tmp_path))
    assert child_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder_path(SimpleNamespace(sparkContext=context, conf={}), "rows")
