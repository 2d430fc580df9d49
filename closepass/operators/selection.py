"""Select the latest or top N rows of each group. Most of the work happens map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, xxhash64

from closepass.functions.columns import ColumnOrName


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key, with ``aggregates`` appended as columns.

    Every column of ``df`` is shuffled, so select only the required columns first.
    """
    value_cols = [column for column in df.columns if column not in (*keys, *order)]
    # Spark uses sort-based aggregation for structs, and a leading hash lets it compare numbers instead
    # of strings that mostly share a prefix.
    grouped = df.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(
        F.max(struct(*order, *value_cols)).alias("_latest"), *aggregates
    )
    output_cols = [
        column if column in keys else f"_latest.{column}" for column in df.columns
    ]
    return grouped.select(*output_cols, *grouped.columns[len(keys) + 2 :])


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans this as a group limit on both sides of the shuffle, so each map task emits at most ``limit``
    rows per group, for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(col(rank_col) <= limit)
