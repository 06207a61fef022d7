"""SparkSession helpers for standalone runs. Every job also works with an existing session."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results. Master, memory and partition counts are left to the cluster.
_SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single panel build generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let stages with identical generated code, e.g. for the four climate sources, share a class.
    "spark.sql.codegen.useIdInClassName": "false",
}


def session_builder() -> SparkSession.Builder:
    return SparkSession.builder.appName("hearthcast").config(map=_SPARK_CONFIG)


@contextmanager
def settings_changed(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
