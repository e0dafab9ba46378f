"""A directory of Parquet tables with atomic multi-table commits.

Rows are only ever written to new folders. A versioned JSON manifest lists the folders that make up
each table, and a transaction commits by publishing the next manifest. A run that fails before the
commit leaves the previous state intact, and readers never see partial writes. A store supports one
writer at a time.

Deletes are merge-on-read: deleted keys go to a small tombstone table that is anti-joined at read
time. Rows and tombstones are versioned, so a key that is reinserted later becomes visible again.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rookmill.operators.joins import anti_join, filter_by_keys
from rookmill.sources import filesystem
from rookmill.sources.tables import small_table

MAX_FOLDERS = 64
# Compaction is worthwhile once more than this fraction of a table's stored rows is deleted.
MAX_DELETED_FRACTION = 0.2
_MANAGED_FOLDER_PATTERN = r"\w+/rows-[0-9a-f]{32}"


class Store:
    """A transactional store for the tables in ``path``. Missing tables are created empty."""

    def __init__(self, spark: SparkSession, path: str, schemas: Mapping[str, str]):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)
        self.schemas = schemas
        self._last_seen = 0
        self._empty_tables: dict[str, DataFrame] = {}
        # Maps each folder written by this instance to the last version that may reference it.
        self._written: dict[str, int] = {}
        if self.version() == 0:
            self._publish(1, {"tables": {name: [] for name in schemas}, "notes": {}})

    def version(self) -> int:
        """Return the latest manifest version. Versions are contiguous, allowing a binary search."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._manifest_path(version))

        start, step = self._last_seen, 1
        while not is_missing(start + step):
            step *= 4
        latest = start + bisect_left(
            range(start + 1, start + step), True, key=is_missing
        )
        self._last_seen = latest
        return latest

    def empty(self, table: str) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        if table not in self._empty_tables:
            self._empty_tables[table] = small_table(self.spark, [], self.schemas[table])
        return self._empty_tables[table]

    def snapshot(self) -> "Snapshot":
        return Snapshot(self, self._manifest(self.version()))

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table; later commits don't affect the result."""
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction that commits atomically if the block exits without an error."""
        version = self.version()
        base_manifest = self._manifest(version)
        new_manifest = deepcopy(base_manifest)
        yield (txn := Change(self, new_manifest))
        if new_manifest != base_manifest:
            self._written |= dict.fromkeys(
                txn.folders() & self._written.keys(), version + 1
            )
            self._publish(version + 1, new_manifest)

    def compact(self, table: str) -> None:
        """Rewrite a table into a single folder, dropping deleted rows."""
        with self.change() as txn:
            txn.replace(table, txn.read(table))

    def compact_worn(self, threshold: float = MAX_DELETED_FRACTION) -> list[str]:
        """Compact tables whose deleted fraction exceeds ``threshold`` and return their names."""
        snapshot = self.snapshot()
        to_compact = [
            table for table in self.schemas if snapshot.dead_share(table) > threshold
        ]
        for table in to_compact:
            self.compact(table)
        return to_compact

    def release(self, keep_versions: int) -> None:
        """Delete folders written by this instance that no retained version references."""
        latest_version = self.version()
        referenced_folders = self.snapshot().folders()
        for folder, last_used_version in list(self._written.items()):
            if folder in referenced_folders:
                self._written[folder] = latest_version
            elif last_used_version <= latest_version - keep_versions:
                fs, path = filesystem.get_filesystem_and_path(
                    self.spark, f"{self.path}/{folder}"
                )
                fs.delete(path, True)
                del self._written[folder]

    def unlisted_folders(self) -> list[str]:
        """List orphaned folders from older versions and aborted runs. The owner may delete them."""
        fs, root = filesystem.get_filesystem_and_path(self.spark, self.path)
        names = {
            f"{table_dir.getName()}/{status.getPath().getName()}"
            for table_dir in filter(
                fs.exists, (root.suffix(f"/{name}") for name in self.schemas)
            )
            for status in fs.listStatus(table_dir)
        }
        return sorted(
            f"{self.path}/{n}"
            for n in names - self.snapshot().folders()
            if _is_managed_folder(n)
        )

    def _new_folder(self, table: str) -> str:
        folder = f"{table}/rows-{uuid4().hex}"
        self._written[folder] = self._last_seen
        return folder

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010d}.json"

    def _manifest(self, version: int) -> dict:
        manifest = json.loads(
            filesystem.read_text(self.spark, self._manifest_path(version))
        )
        return {"dead": {}, "counts": {}, "row_version": 0} | manifest

    def _publish(self, version: int, manifest: dict) -> None:
        filesystem.publish_text(
            self.spark, self._manifest_path(version), json.dumps(manifest)
        )
        self._last_seen = version


class Snapshot:
    """A point-in-time view of a store's tables and its small JSON metadata, ``notes``."""

    def __init__(self, store: Store, manifest: dict):
        self.store = store
        self.tables: dict[str, list[str]] = manifest["tables"]
        self.notes: dict[str, Any] = manifest["notes"]
        # Tombstone folders by table and key column.
        self._dead: dict[str, dict[str, list[str]]] = manifest["dead"]
        self._counts: dict[str, int | None] = manifest["counts"]
        self._manifest = manifest

    def read(self, table: str) -> DataFrame:
        return self._alive(table, self.tables.get(table, []))

    def count(self, table: str) -> int:
        """Return a table's row count. Counts are tracked on write, so this rarely needs a scan."""
        row_count = self._known_count(table)
        return self.read(table).count() if row_count is None else row_count

    def is_empty(self, table: str) -> bool:
        row_count = self._known_count(table)
        return self.read(table).isEmpty() if row_count is None else row_count == 0

    def was_written(self, table: str) -> bool:
        return bool(self.tables.get(table)) or table in self._counts

    def is_attached(self, table: str) -> bool:
        """Return whether the table includes external data, which no job here has validated."""
        return not all(map(_is_managed_folder, self.tables.get(table, [])))

    def dead_share(self, table: str) -> float:
        """Return the fraction of a table's stored rows that have been deleted."""
        if not self._dead.get(table):
            return 0.0
        return 1 - self.count(table) / max(
            self._scan(table, self.tables[table]).count(), 1
        )

    def folders(self) -> set[str]:
        tombstones = (
            folders for by_key in self._dead.values() for folders in by_key.values()
        )
        return set().union(*self.tables.values(), *tombstones)

    def _known_count(self, table: str) -> int | None:
        return self._counts.get(table) if self.tables.get(table) else 0

    def _alive(self, table: str, folders: list[str]) -> DataFrame:
        if not (folders and self._dead.get(table)):
            return self._scan(table, folders)
        df = self._scan(table, folders, versioned=True)
        for key, tombstone_folders in self._dead[table].items():
            tombstones = self._scan(table, tombstone_folders, versioned=True).select(
                key, "_version"
            )
            is_deleted = F.expr(f"{key} = _key AND coalesce(_version, 0) < _deleted_in")
            df = df.join(
                tombstones.toDF("_key", "_deleted_in"), is_deleted, "left_anti"
            )
        return df.drop("_version")

    def _scan(
        self, table: str, folders: list[str], versioned: bool = False
    ) -> DataFrame:
        if not folders:
            return self.store.empty(table)
        schema = self.store.schemas[table] + (", _version bigint" if versioned else "")
        paths = [
            f"{self.store.path}/{name}" if _is_managed_folder(name) else name
            for name in folders
        ]
        return self.store.spark.read.schema(schema).parquet(*paths)


class Change(Snapshot):
    """An open transaction. Reads see pending writes, and each write returns a scan of its rows."""

    def append(self, table: str, df: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(self.store.schemas[table])
        folders, num_rows = self._write(
            table, df.selectExpr(*schema.names).to(schema), F.count("*")
        )
        self._recount(table, num_rows)
        self.tables.setdefault(table, []).extend(folders)
        return self._scan(table, folders)

    def append_missing(
        self, table: str, df: DataFrame, key_cols: list[str]
    ) -> DataFrame:
        """Append the rows that have no match in the table on ``key_cols``."""
        return self.append(table, anti_join(self.read(table), df, key_cols))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        self.clear(table)
        return self.append(table, df)

    def clear(self, table: str) -> None:
        if self.tables.get(table):
            self.tables[table], self._counts[table] = [], 0
        self._dead.pop(table, None)

    def move(self, source: str, target: str) -> None:
        """Move all rows to a table with the same schema, as a metadata-only operation.

        Tombstones move too, so deletes must always be applied to both tables together.
        """
        if self.tables.get(source):
            self._recount(target, self._known_count(source))
            self.tables[target] = self.tables.get(target, []) + self.tables[source]
            for key, folders in self._dead.get(source, {}).items():
                self._bury(target, key, folders)
            self.clear(source)

    def attach(self, table: str, path: str) -> None:
        """Initialize a table from external Parquet data without copying or modifying it."""
        self.clear(table)
        self.tables[table] = [filesystem.qualify_path(self.store.spark, path)]
        self._counts[table] = None

    def update(
        self, table: str, condition: Column, values: Mapping[str, Column]
    ) -> None:
        """Update the rows matching ``condition``, rewriting only the folders that contain them."""
        if not (folders := self.tables.get(table)):
            return
        files = (
            self._scan(table, folders)
            .filter(condition)
            .select("_metadata.file_path")
            .distinct()
        )
        folder_col = F.regexp_extract(
            "file_path", f"/({_MANAGED_FOLDER_PATTERN})/[^/]+$", 1
        )
        matched = set(files.agg(F.collect_set(folder_col)).first()[0])
        has_external_match = not matched.issubset(folders)
        if to_rewrite := [
            name
            for name in folders
            if (name in matched if _is_managed_folder(name) else has_external_match)
        ]:
            updates = {
                c: F.when(condition, value).otherwise(F.col(c))
                for c, value in values.items()
            }
            self._rewrite(
                table, to_rewrite, self._alive(table, to_rewrite).withColumns(updates)
            )

    def delete(
        self, table: str, keys: DataFrame, also: Sequence[str] = ()
    ) -> DataFrame | None:
        """Delete rows whose key is in the single column of ``keys`` and return the matched keys.

        The matched keys are also tombstoned in the tables listed in ``also``, without reading
        those tables. If no key matches, nothing changes and None is returned.
        """
        if not self.tables.get(table):
            return None
        (key,) = keys.columns
        matched = (
            filter_by_keys(self.read(table), keys)
            .groupBy(key)
            .agg(F.count("*").alias("_rows"))
        )
        folders, num_deleted = self._write(table, matched, F.sum("_rows"), later=True)
        if not folders:
            return None
        self._manifest["row_version"] += 1
        for name in filter(self.tables.get, (table, *also)):
            self._recount(name, -num_deleted if name == table else None)
            self._bury(name, key, folders)
        return self._scan(table, folders).select(key)

    def upsert(self, table: str, df: DataFrame, key: str) -> DataFrame:
        """Insert ``df``, replacing rows with the same ``key``. Evaluates ``df`` more than once."""
        self.delete(table, df.select(key))
        return self.append(table, df)

    def merge_small_folders(self) -> None:
        """Cap folder lists at ``MAX_FOLDERS`` by compacting the smaller half, or all tombstones."""

        def get_size(folder: str) -> int:
            fs, path = filesystem.get_filesystem_and_path(
                self.store.spark, f"{self.store.path}/{folder}"
            )
            return fs.getContentSummary(path).getLength()

        for table, folders in self.tables.items():
            if len(managed := list(filter(_is_managed_folder, folders))) > MAX_FOLDERS:
                smallest = sorted(managed, key=get_size)[
                    : len(managed) - MAX_FOLDERS // 2
                ]
                self._rewrite(table, smallest, self._alive(table, smallest))
            tombstone_folders = self._dead.get(table, {})
            keys_to_compact = [
                key
                for key in tombstone_folders
                if len(tombstone_folders[key]) > MAX_FOLDERS
            ]
            if keys_to_compact and self.dead_share(table) > MAX_DELETED_FRACTION:
                self.replace(table, self.read(table))
                continue
            for key in keys_to_compact:
                tombstones = self._scan(table, tombstone_folders[key], versioned=True)
                latest = tombstones.groupBy(key).agg(
                    F.max("_version").alias("_version")
                )
                tombstone_folders[key], _ = self._write(table, latest, F.count("*"))

    def _write(
        self, table: str, df: DataFrame, metric: Column, later: bool = False
    ) -> tuple[list[str], int]:
        """Write a new folder and return ``([folder], metric value)``, or ``([], 0)`` if empty."""
        if "_version" not in df.columns:
            version = F.lit(self._manifest["row_version"] + later).cast("bigint")
            df = df.withColumn("_version", version)
        folder = self.store._new_folder(table)
        observation = Observation()
        df.observe(observation, metric.alias("total")).write.parquet(
            f"{self.store.path}/{folder}"
        )
        return (
            ([folder], observation.get["total"])
            if observation.get["total"]
            else ([], 0)
        )

    def _rewrite(self, table: str, folders: list[str], df: DataFrame) -> None:
        """Replace the live rows in ``folders`` with ``df``, which must have the same row count."""
        row_count = self._known_count(table)
        self.append(table, df)
        self.tables[table] = [
            name for name in self.tables[table] if name not in folders
        ]
        self._counts[table] = row_count

    def _recount(self, table: str, delta: int | None) -> None:
        row_count = self._known_count(table)
        self._counts[table] = None if None in (row_count, delta) else row_count + delta

    def _bury(self, table: str, key: str, folders: list[str]) -> None:
        tombstone_folders = self._dead.setdefault(table, {})
        tombstone_folders[key] = list(
            dict.fromkeys([*tombstone_folders.get(key, []), *folders])
        )


def _is_managed_folder(folder: str) -> bool:
    return re.fullmatch(_MANAGED_FOLDER_PATTERN, folder) is not None
