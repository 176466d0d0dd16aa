"""Spark session configuration tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The landing area has one directory per day; a task for each costs more than the listing.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # A load uses hundreds of generated classes; cache them across batches to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CO_PARTITION_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def joining_in_place(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow shuffle-free joins of inputs co-partitioned on a subset of the join key."""
    previous_value = spark.conf.get(_CO_PARTITION_SETTING)
    spark.conf.set(_CO_PARTITION_SETTING, "false")
    try:
        yield
    finally:
        if previous_value != "false":
            spark.conf.set(_CO_PARTITION_SETTING, previous_value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName("ratemill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
