"""Spark session helpers and settings tuned for these jobs. The jobs also run on any session."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark import RDD
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE picks join strategies from runtime statistics and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The tables compress so well that even a few megabytes are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Iterations and micro-batches repeat the same plans, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under `spark-submit`."""
    builder = SparkSession.builder.appName("quartermill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that fully utilises the cluster."""
    sc = spark.sparkContext
    conf_key = "spark.sql.shuffle.partitions"
    # Spark's default suits a cluster that may scale out, but is too high for local mode.
    if sc.master.startswith("local") and spark.conf.get(conf_key, None) is None:
        return sc.defaultParallelism
    return max(int(spark.conf.get(conf_key)), sc.defaultParallelism)


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a size setting such as `10m` into bytes."""
    conf_value = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", conf_value).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Create a session with the same SparkContext and configuration, overridden by `settings`."""
    # Creating a session rebinds `RDD.toDF` as a side effect, so restore the original binding.
    original_to_df = RDD.toDF
    new_session = spark.newSession()
    RDD.toDF = original_to_df
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # A reused session also lists static configs, which can only be set at startup.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in settings.items():
        new_session.conf.set(key, value)
    return new_session


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
