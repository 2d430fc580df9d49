"""Exact distributions of the measures. No month or class is ever sorted in a single task."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count_if,
    covar_pop,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    log10,
    max_by,
    regr_intercept,
    regr_slope,
    sequence,
    stddev_pop,
    struct,
    trunc,
    when,
    zeroifnull,
)

from closepass.functions.measures import is_flagged_hazardous
from closepass.operators.approaches import current_approaches
from closepass.operators.ordered import OrderedGroups
from closepass.schemas import HAZARD_FLAG, MEASURES, PROFILE_MEASURES
from closepass.sources.dataset import read_table
from closepass.sources.scratch import materialize

_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

_BINS_PER_DECADE = 10


def monthly_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly percentiles of size, speed and distance, for hazardous and other approaches."""
    keys = ["month_start", "hazardous", "measure"]
    values = _monthly_values(read_table(spark, data_dir, "stored_approaches"))
    counts = values.groupBy(*keys, "value").agg(F.count("*").alias("copies"))

    def value_at(position):
        return F.min(when(col("copies_so_far") > position, col("value")))

    def percentile(quantile):
        position = (col("copies_total") - 1) * quantile
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return (
        _with_cumulative_counts(counts, keys, ["copies"])
        .groupBy(*keys, "copies_total")
        .agg(
            *(
                percentile(quantile).alias(name)
                for name, quantile in _PERCENTILES.items()
            )
        )
        .withColumnRenamed("copies_total", "n")
    )


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in the feed using each measure's exact Kolmogorov-Smirnov distance to the previous month."""
    keys = ["measure", "month_start"]
    # Each value is used in two comparisons: as its own month's sample and as the next month's baseline.
    counts = (
        _monthly_values(read_table(spark, data_dir, "stored_approaches"))
        .withColumn("age", explode(lit([0, 1])))
        .withColumn("month_start", add_months("month_start", "age"))
        .groupBy(*keys, "value")
        .agg(
            count_if(col("age") == 0).alias("own"),
            count_if(col("age") == 1).alias("previous"),
        )
    )
    cdf_difference = expr(
        "abs(own_so_far / own_total - previous_so_far / previous_total)"
    )
    return (
        _with_cumulative_counts(counts, keys, ["own", "previous"])
        .where("own_total > 0 AND previous_total > 0")
        .groupBy(
            *keys,
            col("own_total").alias("n"),
            col("previous_total").alias("n_previous"),
        )
        .agg(F.max(cdf_difference).alias("ks_distance"))
    )


def _monthly_values(stored_approaches: DataFrame) -> DataFrame:
    """Unpivot to one row per valid measure of each approach: month_start, hazardous, measure and value."""
    return (
        current_approaches(stored_approaches, *MEASURES, HAZARD_FLAG)
        .withColumns(
            {"month_start": trunc("day", "month"), "hazardous": is_flagged_hazardous()}
        )
        .unpivot(["month_start", "hazardous"], list(MEASURES), "measure", "value")
        .dropna(subset="value")
    )


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add ``<column>_so_far`` (inclusive running sum) and ``<column>_total`` to counts per distinct ``value``."""
    counts = materialize(counts)
    # Small enough to broadcast: a few rows per calendar month.
    totals = broadcast(
        counts.groupBy(*keys).agg(
            *(F.sum(name).alias(f"{name}_total") for name in count_cols)
        )
    )
    preceding_sums = OrderedGroups.by_measure(keys, "value").before(
        counts, **{f"{name}_so_far": (F.sum, name) for name in count_cols}
    )
    cumulative_cols = {
        f"{name}_so_far": zeroifnull(f"{name}_so_far") + col(name)
        for name in count_cols
    }
    return preceding_sums.withColumns(cumulative_cols).join(totals, list(keys))


def cumulative_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the objects that are at least a given size, in ten logarithmic bins per factor of ten.

    An object's size is its latest known upper diameter estimate.
    """
    sizes = (
        current_approaches(
            read_table(spark, data_dir, "stored_approaches"), "estimated_diameter_max"
        )
        .dropna(subset="estimated_diameter_max")
        .groupBy("name")
        .agg(max_by("estimated_diameter_max", "day").alias("size"))
    )
    bins = sizes.groupBy(
        floor(log10("size") * _BINS_PER_DECADE).cast("int").alias("bin")
    ).count()
    # The full 32-bit float range spans fewer than 900 bins, so the histogram fits in one row.
    histogram = bins.agg(
        collect_list(struct("bin", "count")).alias("filled"),
        sequence(F.min("bin"), F.max("bin")).alias("span"),
    )

    def count_objects(predicate):
        counts = F.filter("filled", lambda entry: predicate(entry["bin"]))["count"]
        return aggregate(
            counts, lit(0).cast("bigint"), lambda total, count: total + count
        )

    size_bin = col("size_bin")
    return histogram.withColumn("size_bin", explode("span")).select(
        size_bin,
        F.pow(10.0, size_bin / _BINS_PER_DECADE).alias("from_km"),
        count_objects(lambda bin_index: bin_index == size_bin).alias("objects"),
        count_objects(lambda bin_index: bin_index >= size_bin).alias("at_least"),
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations and linear fits of log-transformed size, speed and distance.

    Small objects are detected only at close range, and this selection bias correlates size with distance.
    """
    pairs = array(*(_log_pair(x, y) for x, y in combinations(PROFILE_MEASURES, 2)))
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = covar_pop("x", "y") / (stddev_pop("x") * stddev_pop("y"))
    return (
        current_approaches(
            read_table(spark, data_dir, "stored_approaches"),
            *PROFILE_MEASURES,
            HAZARD_FLAG,
        )
        .select(is_flagged_hazardous().alias("hazardous"), inline(pairs))
        .groupBy("hazardous", "x_measure", "y_measure")
        .agg(
            F.count("x").alias("n"),
            when(both_vary, correlation).alias("correlation"),
            when(both_vary, regr_slope("y", "x")).alias("slope"),
            when(both_vary, regr_intercept("y", "x")).alias("intercept"),
        )
    )


def _log_pair(x: str, y: str) -> Column:
    """Return a struct with the names and logarithms of two measures; both logs are null if either measure is."""
    return struct(
        lit(x).alias("x_measure"),
        lit(y).alias("y_measure"),
        when(isnotnull(y), log10(x)).alias("x"),
        when(isnotnull(x), log10(y)).alias("y"),
    )
