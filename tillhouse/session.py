"""SparkSession setup for the CLI, and helpers for running jobs on any session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from datetime import UTC, datetime
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Observation, SparkSession

# These settings tune Spark for this workload and do not affect results.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. SQL settings from `overrides` or the cluster take precedence over the defaults."""
    spark = (
        SparkSession.builder.appName("tillhouse")
        .config(map={**_STARTUP_SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, values: Mapping[str, str]) -> SparkSession:
    """Create a session with the same config plus overrides. Unlike `settings`, this does not affect other threads."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **values,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return a completed job's non-null observed metrics, or an empty dict if Spark optimized away its empty input."""
    has_metrics = observation._jo.getRow().length() > 0
    return (
        {name: value for name, value in observation.get.items() if value is not None}
        if has_metrics
        else {}
    )


def resolve_run_timestamp(now: datetime | None = None) -> datetime:
    """Return the UTC timestamp for a run's rows: `now` if given, else the current time. Naive datetimes are UTC."""
    if now is None:
        return datetime.now(UTC)
    return now.astimezone(UTC) if now.tzinfo else now.replace(tzinfo=UTC)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for every action to finish before returning or raising, so no writes are still in flight after a failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
