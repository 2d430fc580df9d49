"""Daily and weekly reports of close approach activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from closepass.functions.dates import LOOKBACK_DAYS, week_start
from closepass.functions.measures import LUNAR_DISTANCE_KM
from closepass.operators.approaches import current_approaches
from closepass.operators.selection import top_per_group
from closepass.schemas import HAZARD_FLAG, PROFILE_MEASURES
from closepass.sources.dataset import read_table
from closepass.sources.scratch import materialize

# A day is a 'spike' if its count is more than SPIKE_DEVIATIONS standard deviations above the baseline mean,
# and 'silent' if its count is zero while the baseline mean is at least SILENT_BASELINE.
SPIKE_DEVIATIONS = 3
SILENT_BASELINE = 5


def closest_approaches_per_day(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return each day's closest approaches with their object name, size, velocity and miss distance."""
    approaches = current_approaches(
        read_table(spark, data_dir, "stored_approaches"), *PROFILE_MEASURES, HAZARD_FLAG
    )
    with_distance = approaches.dropna(subset="miss_distance")
    return top_per_group(
        with_distance, ["date"], ["miss_distance", "name"], places
    ).select(
        "date",
        "place",
        "name",
        "miss_distance",
        (col("miss_distance") / LUNAR_DISTANCE_KM).alias("lunar_distances"),
        "estimated_diameter_max",
        "relative_velocity",
        HAZARD_FLAG,
    )


def weekly_risk_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each week's approach counts, closest hazardous object and week-over-week change in hazardous count."""
    distance = col("miss_distance")
    hazard = when(
        col(HAZARD_FLAG) & distance.isNotNull(), struct("miss_distance", "name")
    )
    weekly_stats = materialize(
        current_approaches(
            read_table(spark, data_dir, "stored_approaches"),
            "miss_distance",
            HAZARD_FLAG,
        )
        .groupBy(week_start("day").alias("week_start"))
        .agg(
            count("*").alias("approaches"),
            count_distinct("name").alias("objects"),
            count_if(HAZARD_FLAG).alias("hazardous"),
            count_if(distance < LUNAR_DISTANCE_KM).alias("inside_moon"),
            F.min(hazard)["name"].alias("nearest_hazard"),
            F.min(hazard)["miss_distance"].alias("nearest_hazard_km"),
        )
    )
    previous_week = weekly_stats.selectExpr(
        "date_add(week_start, 7) AS week_start", "hazardous AS hazardous_before"
    )
    return (
        weekly_stats.join(previous_week, "week_start", "left")
        .withColumn(
            "hazardous_change", col("hazardous") - zeroifnull("hazardous_before")
        )
        .drop("hazardous_before")
    )


def rolling_activity_spikes(
    spark: SparkSession, data_dir: str, baseline_days: int = 28
) -> DataFrame:
    """Compute rolling approach counts over the feed's lookback window, and flag spikes and unexpectedly empty days."""
    counts = materialize(daily_counts(read_table(spark, data_dir, "stored_approaches")))
    calendar = counts.agg(
        sequence(F.min("day"), F.max("day")).alias("days")
    ).selectExpr("explode(days) AS day")
    # Explode each day's count into every window that includes it, so no single task needs the whole series.
    lagged_counts = (
        calendar.join(counts, "day", "left")
        .withColumn(
            "age", explode(sequence(lit(0), lit(max(baseline_days, LOOKBACK_DAYS))))
        )
        .selectExpr(
            "date_add(day, age) AS day", "age", "zeroifnull(approaches) AS count"
        )
    )

    def count_in_lag_range(min_lag, max_lag):
        return when(col("age").between(min_lag, max_lag), col("count"))

    baseline = count_in_lag_range(1, baseline_days)
    has_baseline = count(baseline) == baseline_days
    is_spike = expr(f"approaches > baseline_mean + {SPIKE_DEVIATIONS} * baseline_sd")
    is_silent = expr(f"approaches = 0 AND baseline_mean >= {SILENT_BASELINE}")
    return (
        lagged_counts.groupBy("day")
        .agg(
            F.max(count_in_lag_range(0, 0)).alias("approaches"),
            F.sum(count_in_lag_range(0, LOOKBACK_DAYS)).alias("window_total"),
            when(has_baseline, avg(baseline)).alias("baseline_mean"),
            when(has_baseline, stddev_samp(baseline)).alias("baseline_sd"),
        )
        .dropna(subset="approaches")
        .withColumn("signal", when(is_spike, "spike").when(is_silent, "silent"))
    )


def daily_counts(stored: DataFrame) -> DataFrame:
    """Count ``approaches`` per ``day``, omitting days with none."""
    return current_approaches(stored).groupBy("day").agg(count("*").alias("approaches"))
