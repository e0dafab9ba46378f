"""SparkSession builders and configuration tuned for this project's jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Loops and micro-batches repeat their queries, so reuse generated code and keep logged plans short.
_LOW_OVERHEAD_SETTINGS = {
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

# For iterative jobs that set their partitioning and join strategy explicitly.
STATIC_PLAN_SETTINGS = {
    **_LOW_OVERHEAD_SETTINGS,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Let AQE avoid a sort with a shuffled hash join when every build-side partition fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Index words are ASCII, so the JVM's case mapping gives the same tokens and loads faster.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording a Python call site for every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **_LOW_OVERHEAD_SETTINGS,
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("rookmill").config(
        map={**DEFAULT_SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session that shares the SparkContext but has its own configuration."""
    new_session = spark.newSession()
    conf_diff = dict(
        {**spark.conf.getAll, **overrides}.items() - new_session.conf.getAll.items()
    )
    # Unlike conf.set, the constructor also accepts core settings such as spark.checkpoint.dir.
    return SparkSession(spark.sparkContext, new_session._jsparkSession, conf_diff)


@contextmanager
def compiling_up_to(spark: SparkSession, fields: int) -> Iterator[None]:
    """Temporarily raise the whole-stage codegen field limit (default 100) to at least ``fields``."""
    conf_key = "spark.sql.codegen.maxFields"
    previous_limit = spark.conf.get(conf_key)
    spark.conf.set(conf_key, max(int(previous_limit), fields))
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_limit)
