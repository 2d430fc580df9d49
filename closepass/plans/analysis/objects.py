"""Reports on each object's approach history.

Rows are deduplicated first, which leaves at most one row per object and calendar day. So a window
partitioned by name is bounded even for an object that accounts for a third of the stored table.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    lag,
    max_by,
    months_between,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
)

from closepass.operators.approaches import (
    current_approaches,
    filter_valid_keys,
    with_day,
)
from closepass.schemas import APPROACH_KEY, HAZARD_FLAG
from closepass.sources.dataset import read_table
from closepass.sources.tables import Output


def object_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile each object: its approach count, its closest pass, and its latest known size and hazard status.

    Writes the table ``objects``.
    """
    stored_approaches = read_table(spark, data_dir, "stored_approaches")
    closest = F.min(when(isnotnull("miss_distance"), struct("miss_distance", "day")))
    catalog = (
        current_approaches(
            stored_approaches, "miss_distance", "estimated_diameter_max", HAZARD_FLAG
        )
        .groupBy("name")
        .agg(
            count("*").alias("approaches"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            closest["miss_distance"].alias("closest_km"),
            closest["day"].alias("closest_day"),
            _last_non_null("estimated_diameter_max").alias("diameter_km"),
            _last_non_null(HAZARD_FLAG).alias("hazardous_now"),
            (count_if(HAZARD_FLAG) > 0).alias("ever_hazardous"),
        )
    )
    return Output(spark, output).store("objects", catalog)


def _last_non_null(field: str) -> Column:
    return max_by(field, when(isnotnull(field), col("day")))


def hazard_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects whose hazard status was raised or lowered between consecutive approaches."""
    by_day = Window.partitionBy("name").orderBy("day")
    return (
        current_approaches(
            read_table(spark, data_dir, "stored_approaches"), HAZARD_FLAG
        )
        .dropna(subset=HAZARD_FLAG)
        .withColumns(
            {
                "previous_flag": lag(HAZARD_FLAG).over(by_day),
                "previous_date": lag("date").over(by_day),
            }
        )
        .where(col(HAZARD_FLAG) != col("previous_flag"))
        .select(
            *APPROACH_KEY,
            "previous_date",
            datediff("day", "previous_date").alias("days_between"),
            when(col(HAZARD_FLAG), "raised").otherwise("lowered").alias("direction"),
            row_number().over(by_day).alias("change_no"),
        )
    )


def object_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each object's approaches on consecutive days into visits, with durations and return intervals."""
    by_name = Window.partitionBy("name")
    # Gaps and islands: the day minus its row number is constant only within a run of consecutive days.
    visit_id = unix_date("day") - row_number().over(by_name.orderBy("day"))
    previous_end = lag("last_day").over(by_name.orderBy("first_day"))
    return (
        current_approaches(
            read_table(spark, data_dir, "stored_approaches"), "miss_distance"
        )
        .withColumn("visit", visit_id)
        .groupBy("name", "visit")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("visit_days"),
            F.min("miss_distance").alias("closest_km"),
        )
        .withColumn("days_since_previous", datediff("first_day", previous_end))
        .drop("visit")
    )


def discovery_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group objects into cohorts by first-seen month, and count how many return in each later month."""
    return (
        with_day(filter_valid_keys(read_table(spark, data_dir, "stored_approaches")))
        .groupBy("name")
        .agg(collect_set(trunc("day", "month")).alias("months"))
        .withColumn("cohort_month", array_min("months"))
        .select("cohort_month", explode("months").alias("month"))
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_later"),
        )
        .agg(count("*").alias("objects"))
        # Every member appears in the cohort's first month, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size", F.max("objects").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("share", col("objects") / col("cohort_size"))
    )
