"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from closepass.sources import files

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may do without one.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the enclosing :func:`scratch_scope`, or else the process, exits."""
    folder = f"{get_shared_root(spark).rstrip('/')}/closepass-{uuid4().hex}"
    files.make_folder(spark, folder)
    if (created_folders := _scoped_folders.get()) is None:
        files.remove_temp_path(spark, folder, at_exit=True)
    else:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in a long-running stream."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            files.remove_temp_path(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and read them back, so they are computed only once.

    This truncates the lineage and gives downstream steps column pruning and accurate sizes for join planning.
    """
    folder = create_scratch_folder(rows.sparkSession)
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block, e.g. while writing to multiple sinks."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
