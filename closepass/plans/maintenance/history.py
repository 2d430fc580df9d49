"""Version history of each approach, with validity intervals (SCD Type 2)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    first,
    lit,
    struct,
    when,
)

from closepass.functions.dates import timestamp_ntz_literal
from closepass.operators.approaches import filter_valid_keys
from closepass.operators.ordered import OrderedGroups
from closepass.schemas import APPROACH_KEY, APPROACH_VALUES, STORED_ORDER
from closepass.sources.dataset import read_table
from closepass.sources.tables import Output


def approach_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each approach, with its validity interval, to the ``history`` table."""
    return Output(spark, output).store(
        "history",
        build_version_history(read_table(spark, data_dir, "stored_approaches")),
    )


def approaches_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Return the version of each approach that was current at ``moment``, with its validity interval."""
    as_of_ts = timestamp_ntz_literal(moment)
    is_superseded = coalesce(col("valid_to") <= as_of_ts, lit(False))
    history = build_version_history(read_table(spark, data_dir, "stored_approaches"))
    return history.where((col("valid_from") <= as_of_ts) & ~is_superseded).drop(
        "copies"
    )


def build_version_history(stored: DataFrame) -> DataFrame:
    """Collapse consecutive duplicates of each approach into one row per version.

    Each version is valid until the next one starts. The current version has a null ``valid_to``.
    """
    rows = filter_valid_keys(stored)
    numbered = OrderedGroups.sampled(rows, APPROACH_KEY, STORED_ORDER).number_runs(
        rows, APPROACH_VALUES
    )
    # The first row of each version is also assigned to the previous version to supply its valid_to.
    version_rows = numbered.withColumn(
        "version",
        expr("explode(if(changed AND run > 1, array(run, run - 1), array(run)))"),
    )
    is_own_version = col("version") == col("run")
    first_row_values = when(is_own_version & col("changed"), struct(*APPROACH_VALUES))
    return (
        version_rows.groupBy(*APPROACH_KEY, "version")
        .agg(
            first(first_row_values, ignorenulls=True).alias("opening"),
            F.min("written_at").alias("valid_from"),
            F.min(when(~is_own_version, col("written_at"))).alias("valid_to"),
            count_if(is_own_version).alias("copies"),
        )
        .selectExpr(
            "date",
            "name",
            "opening.*",
            "int(version) AS version",
            "valid_from",
            "valid_to",
            "copies",
        )
    )
