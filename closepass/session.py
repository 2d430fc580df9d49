"""Spark session helpers. Jobs use the caller's session and leave its configuration unchanged."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "closepass", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session for the CLI. Master, memory and partition settings come from ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # JSON compresses about 30x, so even a file split this small justifies its own task.
        "spark.sql.files.openCostInBytes": "256k",
        # Recording a Python call site for every column expression dominates the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
