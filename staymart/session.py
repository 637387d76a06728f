"""Spark session configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Required for correct results.
REQUIRED_SETTINGS = {
    # Derive dates and months from timestamps in UTC.
    "spark.sql.session.timeZone": "UTC",
    # A JSON object with duplicate keys is still well formed.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Write and read variants unshredded so that a value's type does not depend on neighboring rows.
    "spark.sql.variant.writeShredding.enabled": "false",
    "spark.sql.variant.pushVariantIntoScan": "false",
}

# Applied only when not already set on the session.
TUNING_DEFAULTS = {
    # No join hints are used: Spark broadcasts based on measured size, and AQE splits skewed partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM's Unicode case mapping is sufficient. ICU's takes many seconds to load on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Wide JSON projections generate methods too large to JIT-compile and run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

MAX_CONCURRENT_ACTIONS = 8


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and any unset tuning defaults. Table readers call this automatically."""
    unset_defaults = {
        name: value
        for name, value in TUNING_DEFAULTS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in (unset_defaults | REQUIRED_SETTINGS).items():
        spark.conf.set(name, value)
    return spark


def build_session(
    app_name: str = "staymart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. Cluster size and shuffle partitions are left to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        # A job runs a few hundred distinct stages, which exceeds the default codegen cache size.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    return configure(
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def map_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so small jobs use capacity left idle by large ones.

    Waits for all actions to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the given actions with ``map_concurrently`` and return their results in argument order."""
    return list(map_concurrently(spark, lambda action: action(), actions).values())
