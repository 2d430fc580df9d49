"""Select approaches for data quality review: revised distances, velocity outliers and a stratified sample."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    least,
    lit,
    log10,
    stddev_pop,
    struct,
    trunc,
    when,
    xxhash64,
)

from closepass.functions.measures import is_flagged_hazardous, size_class, valid_measure
from closepass.operators.approaches import current_approaches, filter_valid_keys
from closepass.operators.ordered import OrderedGroups
from closepass.operators.selection import top_per_group
from closepass.schemas import APPROACH_KEY, HAZARD_FLAG, STORED_ORDER
from closepass.sources.dataset import read_table
from closepass.sources.scratch import materialize

# Inclusive (lower, upper) bounds on log velocity, keyed by size class.
Limits = Mapping[str, tuple[float, float]]


def estimate_revisions(
    spark: SparkSession, data_dir: str, min_change: float = 0.001
) -> DataFrame:
    """Find approaches whose first and latest miss distances differ by a fraction of at least ``min_change``.

    ``settled_at`` is when the distance last changed.
    """
    reports = (
        filter_valid_keys(read_table(spark, data_dir, "stored_approaches"))
        .select(
            *APPROACH_KEY, *STORED_ORDER, valid_measure("miss_distance").alias("km")
        )
        .dropna(subset="km")
    )
    changes = OrderedGroups.sampled(reports, APPROACH_KEY, STORED_ORDER).mark_changes(
        reports, ["km"]
    )
    report = struct(*STORED_ORDER, "km")
    first_km = F.min(report)["km"]
    latest_km = F.max(report)["km"]
    return (
        changes.where("changed")
        .groupBy(*APPROACH_KEY)
        .agg(
            first_km.alias("first_km"),
            latest_km.alias("latest_km"),
            (latest_km / first_km - 1).alias("relative_change"),
            count_distinct("km").alias("estimates"),
            F.max("written_at").alias("settled_at"),
        )
        .where(F.abs("relative_change") >= min_change)
    )


def clipped_velocity_outliers(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Find velocity outliers, such as km/h values reported as km/s, by sigma clipping within each size class.

    Outliers inflate the standard deviation and can mask each other, so clipping repeats until no rows are removed.
    """
    stored = read_table(spark, data_dir, "stored_approaches")
    points = materialize(
        current_approaches(stored, "estimated_diameter_max", "relative_velocity")
        .dropna(subset="relative_velocity")
        .select(
            *APPROACH_KEY,
            size_class("estimated_diameter_max").alias("size_class"),
            "relative_velocity"
        )
        .withColumn("x", log10("relative_velocity"))
    )
    round_exprs = [
        when(~_within_limits(limits), step)
        for step, limits in enumerate(_iter_sigma_clip_limits(points, deviations), 1)
    ]
    removal_round = coalesce(*round_exprs, lit(None).cast("int"))
    return (
        points.withColumn("removed_in_round", removal_round)
        .dropna(subset="removed_in_round")
        .drop("x")
    )


def _iter_sigma_clip_limits(points: DataFrame, deviations: float) -> Iterator[Limits]:
    """Yield each iteration's clipping limits for the size classes that still have outliers.

    The remaining points of a class are always defined by an interval, so each iteration needs one aggregation
    and rewrites no rows.
    """
    remaining = points
    while True:
        class_stats = remaining.groupBy("size_class").agg(
            avg("x"), stddev_pop("x"), F.min("x"), F.max("x")
        )
        limits = {}
        for class_name, mean, stddev, min_x, max_x in class_stats.collect():
            # Add a small tolerance so that floating-point rounding cannot clip a point exactly on the limit.
            threshold = deviations * stddev * (1 + 1e-12)
            if min_x < max_x and (min_x < mean - threshold or max_x > mean + threshold):
                limits[class_name] = max(min_x, mean - threshold), min(
                    max_x, mean + threshold
                )
        if not limits:
            return
        yield limits
        remaining = points.where(_within_limits(limits))


def _within_limits(limits: Limits) -> Column:
    """Return whether a point is within the limits of its size class, or null if the class has no limits."""
    return coalesce(
        *(
            when(col("size_class") == name, col("x").between(*bounds))
            for name, bounds in limits.items()
        )
    )


def stratified_review_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of approaches, stratified by month and hazard status, with sampling weights.

    Rows with the smallest seeded hashes are selected, so the sample is independent of row order and partitioning.
    """
    stratum_cols = ["month_start", "hazardous"]
    approaches = current_approaches(
        read_table(spark, data_dir, "stored_approaches"), HAZARD_FLAG
    ).select(
        trunc("day", "month").alias("month_start"),
        is_flagged_hazardous().alias("hazardous"),
        *APPROACH_KEY
    )
    stratum_sizes = approaches.groupBy(*stratum_cols).agg(
        count("*").alias("stratum_size")
    )
    hashed = approaches.withColumn("lot", xxhash64(lit(seed), *APPROACH_KEY))
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return (
        top_per_group(
            hashed, stratum_cols, ["lot", *APPROACH_KEY], per_stratum, "draw_no"
        )
        .join(stratum_sizes, stratum_cols)
        .select(
            *stratum_cols,
            "draw_no",
            *APPROACH_KEY,
            "stratum_size",
            weight.alias("weight")
        )
    )
