"""Small-file compaction to keep reads fast on tables with continuous appends."""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, url_decode

from closepass.sources import files
from closepass.sources.tables import Table

_REPORT_SCHEMA = (
    "partition string, rows bigint, files_before bigint, files_after bigint"
)


def merge_small_files(
    spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Compact the small files of the Parquet table in ``data_dir`` and report file counts per partition.

    The table may be partitioned by one column, such as the month, and remains readable as plain Parquet. Stop its
    writer first, and do not compact a streaming source directory: the stream would ingest the rewritten files as
    new data. Replaced files are archived in ``_<table>/replaced`` next to the table.
    """
    path = files.qualify_path(spark, str(data_dir))
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no table at {path}")
    partition_column = next(
        (
            name.partition("=")[0]
            for name in files.list_names(spark, path)
            if "=" in name
        ),
        None,
    )
    return compact_files(
        Table(spark, path, partition_by=partition_column).open(), rows_per_file
    )


def compact_files(table: Table, rows_per_file: int) -> DataFrame:
    """Rewrite partitions that have more files than needed, or a file with over twice ``rows_per_file`` rows.

    The partitions are replaced in a single write, so an interrupted run loses no data.
    """
    if rows_per_file < 1:
        raise ValueError(f"A file must hold at least 1 row, got {rows_per_file}")
    partitions = table.partitions() if table.partition_by else [""]
    files_before = {
        name: paths for name in partitions if (paths := table.files([name]))
    }
    row_counts = (
        _row_counts(table, [path for paths in files_before.values() for path in paths])
        if files_before
        else {}
    )
    target_file_counts = {}
    for name, paths in files_before.items():
        total_rows, max_file_rows = row_counts.get(name, (0, 0))
        if (
            len(paths) > math.ceil(total_rows / rows_per_file) > 0
            or max_file_rows > 2 * rows_per_file
        ):
            target_file_counts[name] = math.ceil(total_rows / rows_per_file)
    if target_file_counts:
        dfs = [
            _read_files(table, files_before[name]).repartition(count)
            for name, count in target_file_counts.items()
        ]
        table.write(_union_by_name(dfs), table.files(target_file_counts))
    report = [
        (name, row_counts.get(name, (0,))[0], len(paths), len(table.files([name])))
        for name, paths in files_before.items()
    ]
    return table.spark.createDataFrame(report, _REPORT_SCHEMA)


def _read_files(table: Table, paths: Collection[str]) -> DataFrame:
    """Read files with schema merging, taking the partition value from the directory name without type inference."""
    rows = table.spark.read.option("mergeSchema", True).parquet(
        *(f"{table.path}/{path}" for path in paths)
    )
    partition = _partition_from_path(col("_metadata.file_path"))
    return (
        rows.withColumn(table.partition_by, partition) if table.partition_by else rows
    )


def _partition_from_path(path: Column) -> Column:
    return url_decode(regexp_extract(path, "=([^/]*)/[^/]*$", 1))


def _row_counts(table: Table, paths: list[str]) -> dict[str, tuple[int, int]]:
    """Return the total row count and the maximum rows per file for each partition."""
    file_row_counts = table.read_files(paths).groupBy("_metadata.file_path").count()
    partition = (
        _partition_from_path(col("file_path")) if table.partition_by else lit("")
    )
    return {
        name: counts
        for name, *counts in file_row_counts.groupBy(partition)
        .agg(F.sum("count"), F.max("count"))
        .collect()
    }


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    mid = len(dfs) // 2
    return (
        _union_by_name(dfs[:mid]).unionByName(
            _union_by_name(dfs[mid:]), allowMissingColumns=True
        )
        if mid
        else dfs[0]
    )
