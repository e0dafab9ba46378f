"""Intermediate tables in the cluster's shared checkpoint folder.

A saved table truncates lineage, survives executor loss, supports column pruning and has a known
size, which lets Spark choose the right join strategy.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rookmill.sources import filesystem

_saved_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_saved_in_block: ContextVar[list[DataFrame]] = ContextVar("saved_in_block")


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(_get_local_temp_folder().name).as_uri()


@cache
def _get_local_temp_folder() -> TemporaryDirectory:
    """Return the fallback checkpoint folder for local sessions, deleted on process exit."""
    return TemporaryDirectory(prefix="rookmill-", ignore_cleanup_errors=True)


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's checkpoint subfolder."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_root(spark)}/rookmill-{app_id}/{label}-{uuid4().hex}"


@contextmanager
def passing_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary folder path and delete it recursively on exit."""
    folder = new_folder_path(spark, label)
    try:
        yield folder
    finally:
        fs, hadoop_path = filesystem.get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def save(frame: DataFrame, label: str, **options: str) -> DataFrame:
    """Materialize ``frame`` as Parquet with the writer ``options`` and return a scan of the rows."""
    spark = frame.sparkSession
    folder = new_folder_path(spark, label)
    frame.write.save(folder, "parquet", **options)
    saved = spark.read.schema(frame.schema).parquet(folder)
    _saved_paths[saved] = folder
    _saved_in_block.get([]).append(saved)
    return saved


def save_with_metrics(
    frame: DataFrame, label: str, *aggregates: str, **options: str
) -> tuple[DataFrame, list]:
    """Like ``save``, but also return the values of SQL aggregates observed during the write."""
    observation = Observation()
    names = [f"metric{index}" for index in range(len(aggregates))]
    metrics = [
        F.expr(aggregate).alias(name) for aggregate, name in zip(aggregates, names)
    ]
    saved = save(frame.observe(observation, *metrics), label, **options)
    values = observation.get
    return saved, [values[name] for name in names]


def is_saved(frame: DataFrame) -> bool:
    """Return whether ``frame`` came from ``save`` and has not been discarded."""
    return frame in _saved_paths


def reopen(frame: DataFrame, spark: SparkSession) -> DataFrame:
    """Read a saved frame's files in another session."""
    return spark.read.schema(frame.schema).parquet(_saved_paths[frame])


def discard(frame: DataFrame) -> None:
    """Delete the files of a frame returned by ``save``. No-op for any other frame."""
    folder = _saved_paths.pop(frame, None)
    if folder:
        fs, hadoop_path = filesystem.get_filesystem_and_path(frame.sparkSession, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def discarding() -> Iterator[None]:
    """Discard all tables saved inside the block on exit. For jobs that persist results elsewhere."""
    saved_frames: list[DataFrame] = []
    token = _saved_in_block.set(saved_frames)
    try:
        yield
    finally:
        _saved_in_block.reset(token)
        for frame in saved_frames:
            discard(frame)


def keep(frame: DataFrame) -> DataFrame:
    """Exclude a saved table from cleanup by the enclosing ``discarding`` block."""
    saved_frames = _saved_in_block.get([])
    saved_frames[:] = [other for other in saved_frames if other is not frame]
    return frame
