"""Find the files and folders that Spark's readers skip, and make those files readable.

Directory trees are listed breadth-first. As in Spark, small levels are listed on the driver and
larger ones in parallel tasks. Only folders and skipped files are returned, never ordinary files.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import count
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import SparkSession

from rookmill.sources import filesystem
from rookmill.sources.tables import small_table

# Spark's listings include Parquet summary files and exclude in-progress copies.
SUMMARY_PREFIXES = ("_metadata", "_common_metadata")
COPYING_SUFFIX = "._COPYING_"


class Entry(NamedTuple):
    """A file or folder, with its path relative to the listing root."""

    path: str
    is_folder: bool


def is_skipped(name: str, is_folder: bool) -> bool:
    """Return whether Spark skips this name. Possible partition names such as ``_day=1`` are read."""
    is_hidden = name.startswith(".") or (name.startswith("_") and "=" not in name)
    if is_folder and name.startswith(SUMMARY_PREFIXES):
        return False
    return is_hidden or name.endswith(COPYING_SUFFIX)


def list_skipped_entries(spark: SparkSession, root: str, suffix: str) -> list[Entry]:
    """Recursively list the folders, and files ending in ``suffix``, that Spark skips by name."""
    candidates = None
    # PyArrow doesn't support every file system and can't use credentials configured only in Hadoop.
    with suppress(OSError, pa.ArrowException):
        candidates = list(_walk(spark, filesystem.arrow_uri(spark, root), suffix))
    if candidates is None:
        candidates = _walk_with_globs(spark, root, suffix)
    return sorted(
        {e for e in candidates if is_skipped(e.path.rpartition("/")[2], e.is_folder)}
    )


def create_viewfs_aliases(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[list[str], dict[str, str]]:
    """Return alias URIs for files, ending in ``0``, ``1`` and so on, and the options to read them.

    The aliases are entries in a Hadoop ViewFs mount table; nothing is copied or renamed.
    """
    mount_table = f"files-{uuid4().hex}"
    aliases = []
    options = {}
    for index, path in enumerate(paths):
        _, hadoop_path = filesystem.get_filesystem_and_path(spark, path)
        options[f"fs.viewfs.mounttable.{mount_table}.link./{index}"] = (
            hadoop_path.toUri().toASCIIString()
        )
        aliases.append(f"viewfs://{mount_table}/{index}")
    return aliases, options


def _walk(spark: SparkSession, root_uri: str, suffix: str) -> Iterator[Entry]:
    def list_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if entries := _list_entries(root_uri, batch["folder"].to_pylist(), suffix):
                yield pa.RecordBatch.from_pylist([entry._asdict() for entry in entries])

    parallel_threshold = int(
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.threshold")
    )
    folders = [""]
    while folders:
        if len(folders) <= parallel_threshold:
            entries = _list_entries(root_uri, folders, suffix)
        else:
            folders_df = small_table(spark, zip(folders), "folder string")
            folders_df = folders_df.repartition(
                min(len(folders), spark.sparkContext.defaultParallelism)
            )
            entries_df = folders_df.mapInArrow(
                list_partition, "path string, is_folder boolean"
            )
            entries = [Entry(*row) for row in entries_df.collect()]
        yield from entries
        folders = [f"{entry.path}/" for entry in entries if entry.is_folder]


def _list_entries(root_uri: str, folders: Sequence[str], suffix: str) -> list[Entry]:
    fs, base_path = FileSystem.from_uri(root_uri)
    return [
        Entry(folder + info.base_name, info.type == FileType.Directory)
        for folder in folders
        for info in fs.get_file_info(FileSelector(f"{base_path}/{folder}".rstrip("/")))
        if info.type == FileType.Directory
        or (info.base_name.endswith(suffix) and is_skipped(info.base_name, False))
    ]


def _walk_with_globs(spark: SparkSession, root: str, suffix: str) -> Iterator[Entry]:
    """Walk the tree with Hadoop globs, which match a whole level in one call."""
    fs, _ = filesystem.get_filesystem_and_path(spark, root)

    def glob_status(pattern: str) -> Sequence:
        return fs.globStatus(
            filesystem.get_filesystem_and_path(
                spark, filesystem.literal(root) + pattern
            )[1]
        )

    for depth in count():
        if not glob_status("/*" * (depth + 1)):
            return
        for status in glob_status("/*" * depth + f"/{{[._]*,*{COPYING_SUFFIX}}}"):
            path = status.getPath().toString().removeprefix(f"{root}/")
            if status.isDirectory() or path.endswith(suffix):
                yield Entry(path, status.isDirectory())
