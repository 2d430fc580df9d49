"""Batch and streaming deduplication that avoids shuffling all duplicates of a row to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, assuming rows with equal keys are duplicates. Streaming state stores only the keys."""
    if df.isStreaming:
        # Spark deduplicates before the shuffle only in batch queries. For a stream, first deduplicate per
        # input partition.
        df = (
            df.withColumn("_reader", spark_partition_id())
            .dropDuplicates([*keys, "_reader"])
            .drop("_reader")
        )
    return df.dropDuplicates(list(keys))
