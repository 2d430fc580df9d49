"""Incremental refresh of the daily summary table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_if, lit

from closepass.functions.dates import timestamp_ntz_literal, month_label
from closepass.operators.approaches import current_approaches, filter_valid_keys
from closepass.schemas import HAZARD_FLAG
from closepass.sources.dataset import read_table
from closepass.sources.scratch import cached
from closepass.sources.tables import Output, Table


def refresh_daily_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date = date(2024, 3, 1),
) -> DataFrame:
    """Refresh the ``daily_summary`` table, recomputing only the days with rows written on or after ``since``.

    If the summary does not exist yet, it is initialized from the rows written before ``since``.
    """
    stored = read_table(spark, data_dir, "stored_approaches")
    is_new = col("written_at") >= timestamp_ntz_literal(since)
    initial_summary = summarize_days(stored.where(~is_new), refreshed=False)
    table = Output(spark, output).table(
        "daily_summary", initial_summary.schema, "month"
    )
    if not table.was_written():
        table.replace(initial_summary)
    refresh_days(table, stored, stored.where(is_new))
    return table.read().drop("month")


def refresh_days(summary: Table, stored: DataFrame, new_rows: DataFrame) -> None:
    """Overwrite the days affected by ``new_rows``. Each is fully recomputed, as a revision can retract a value."""
    # Small enough to broadcast: at most one row per calendar day.
    affected_dates = broadcast(filter_valid_keys(new_rows).select("date").distinct())
    with cached(
        summarize_days(stored.join(affected_dates, "date", "left_semi"), refreshed=True)
    ) as changes:
        summary.merge(
            changes, lambda old, new: old.join(new, "day", "left_anti").unionByName(new)
        )


def summarize_days(stored: DataFrame, refreshed: bool) -> DataFrame:
    return (
        current_approaches(
            stored,
            HAZARD_FLAG,
            "miss_distance",
            "estimated_diameter_max",
            "relative_velocity",
        )
        .groupBy("day")
        .agg(
            count("*").alias("approaches"),
            count_if(HAZARD_FLAG).alias("hazardous"),
            F.min("miss_distance").alias("closest_km"),
            F.max("estimated_diameter_max").alias("largest_km"),
            avg("relative_velocity").alias("mean_velocity"),
        )
        .withColumns({"refreshed": lit(refreshed), "month": month_label("day")})
    )
