"""Access to a data directory's input tables, each stored as a ``NAME.parquet`` file or directory."""

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from closepass.schemas import TABLE_SCHEMAS
from closepass.sources import files


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes when a table file is added or replaced. Call this before reading the table."""
    return hashlib.sha256(
        repr(files.list_entries(spark, table_path(data_dir, name))).encode()
    ).hexdigest()[:24]


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or directory, oldest file first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a direct path to a single file, but accepts a glob pattern matching only that file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    pattern = f"{parent}{separator}{{{name}}}"
    if not files.glob(spark, pattern):
        raise FileNotFoundError(f"There is nothing to stream at {path}")
    return reader.parquet(pattern)


def generate_id(table: DataFrame, column: str) -> Column:
    """Generate unique ids above the current maximum of ``column``. Write the new rows before using them."""
    max_id = table.agg(F.max(column)).first()[0] or 0
    return (monotonically_increasing_id() + max_id + 1).alias(column)


def create_local_dataframe(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a small DataFrame from column values, as a local relation that needs no Python worker."""
    table = pa.table({name: list(values) for name, values in columns.items()})
    return spark.createDataFrame(table).coalesce(1)
