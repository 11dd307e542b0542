"""SparkSession helpers for running jobs. The library itself works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def job_session(name: str, log_level: str = "WARN") -> Iterator[SparkSession]:
    """Yield the active session and leave it running, or create one and stop it on exit.

    Master, memory and the shared folder come from `spark-submit` or the cluster's defaults.
    """
    if active_session := SparkSession.getActiveSession():
        yield active_session
        return
    spark = SparkSession.builder.appName(name).getOrCreate()
    spark.sparkContext.setLogLevel(log_level)
    try:
        yield spark
    finally:
        spark.stop()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
