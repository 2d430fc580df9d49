"""Record-breaking passes: the time since a hazardous object last came at least as close."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    datediff,
    inline,
    isnull,
    lit,
    struct,
    substring,
    when,
)

from closepass.operators.approaches import current_approaches
from closepass.schemas import APPROACH_KEY, HAZARD_FLAG
from closepass.sources.dataset import read_table
from closepass.sources.scratch import materialize

# Prefix lengths of a yyyy-MM-dd date that identify its day, its month, its year and all time.
_PERIOD_PREFIX_LENGTHS = (10, 7, 4, 0)


def closest_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hazardous approach, find when one last came at least as close, and flag all-time records."""
    approaches = current_approaches(
        read_table(spark, data_dir, "stored_approaches"), "miss_distance", HAZARD_FLAG
    )
    hazardous = materialize(
        approaches.where(HAZARD_FLAG).select(*APPROACH_KEY, "miss_distance").dropna()
    )
    return with_last_as_close(hazardous).withColumns(
        {
            "days_since": datediff("date", "last_as_close"),
            "is_record": isnull("last_as_close"),
        }
    )


def with_last_as_close(approaches: DataFrame) -> DataFrame:
    """Add ``last_as_close``, the latest earlier day on which any of the approaches came at least as close.

    Approaches are never compared pairwise, only with the minimum distance of each day, month and year.
    The search widens from the earlier days of the month to the earlier months of the year to earlier years,
    and then drills down from a matching month or year to the day.
    """
    period_index = broadcast(_min_distances_by_period(approaches))

    def find_latest_period(df: DataFrame, parent: Column, cutoff: Column) -> DataFrame:
        """Set ``found`` to the latest qualifying child period of ``parent`` before ``cutoff``, if there is one."""
        qualifying = F.filter(
            "parts",
            lambda child: (child["period"] < cutoff)
            & (child["least"] <= col("miss_distance")),
        )
        latest_match = coalesce(array_max(qualifying["period"]), "found")
        joined = df.withColumn("parent", parent).join(period_index, "parent", "left")
        return joined.select(*approaches.columns, latest_match.alias("found"))

    result = approaches.withColumn("found", lit(None).cast("string"))
    for child_length, parent_length in pairwise(_PERIOD_PREFIX_LENGTHS):
        result = find_latest_period(
            result, when(isnull("found"), _period(parent_length)), _period(child_length)
        )
    for _ in ("year to month", "month to day"):
        result = find_latest_period(result, col("found"), col("date"))
    return result.select(
        *approaches.columns, col("found").cast("date").alias("last_as_close")
    )


def _min_distances_by_period(approaches: DataFrame) -> DataFrame:
    """Return the child periods (``parts``) of each month, each year and all time, with their minimum distances.

    The result has about one entry per calendar day, regardless of the number of approaches.
    """
    levels = [
        struct(
            _period(parent_length).alias("parent"),
            _period(child_length).alias("period"),
        )
        for child_length, parent_length in pairwise(_PERIOD_PREFIX_LENGTHS)
    ]
    return (
        approaches.select(inline(array(*levels)), "miss_distance")
        .groupBy("parent", "period")
        .agg(F.min("miss_distance").alias("least"))
        .groupBy("parent")
        .agg(collect_list(struct("period", "least")).alias("parts"))
    )


def _period(prefix_length: int) -> Column:
    return substring("date", 1, prefix_length)
