"""Approximate queries on the stored table using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
    unix_date,
    xxhash64,
)

from closepass.formats.messages import parse_delivery_records, deduplicate_messages
from closepass.functions.measures import valid_measure
from closepass.operators.approaches import filter_valid_keys, with_day
from closepass.operators.bloom import build_filter, probe_filter
from closepass.operators.ordered import OrderedGroups
from closepass.schemas import APPROACH_KEY, MEASURES
from closepass.sources.dataset import read_table
from closepass.sources.tables import Output

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error is at most 1/2000.
_QUANTILE_ACCURACY = 2000

# A theta sketch retains the 2**14 smallest hashes: at most 128 KiB, with a standard error of 0.8%. Unlike
# HyperLogLog, its estimate depends only on the set of names, not on input order or duplicates.
_SKETCH_BITS = 14


def approx_rolling_distinct_objects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate rolling 30-day and cumulative distinct object counts from one stored sketch per day.

    The ``daily_sketches`` table can also be used to query any other date range.
    """
    approaches = with_day(
        filter_valid_keys(read_table(spark, data_dir, "stored_approaches"))
    )
    # Hash the names first because theta sketches ignore empty strings.
    sketches = approaches.groupBy("day").agg(
        theta_sketch_agg(xxhash64("name"), _SKETCH_BITS).alias("sketch")
    )
    return rolling_estimates(Output(spark, output).store("daily_sketches", sketches))


def rolling_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate objects_30_days and objects_to_date for each ``day`` with a ``sketch``, partitioning by month."""

    def union_sketches(column):
        return theta_union_agg(column, _SKETCH_BITS)

    month = trunc("day", "month")
    with_prior_sketch = OrderedGroups([], ["day"], slice=month).before(
        sketches, earlier=(union_sketches, "sketch")
    )
    cumulative_sketch = coalesce(
        theta_union("earlier", "sketch", _SKETCH_BITS), "sketch"
    )
    # Replicate each day's sketch into the following months whose 30-day windows include that day.
    target_months = sequence(month, date_add("day", 29), expr("INTERVAL 1 MONTH"))
    last_30_days = (
        Window.partitionBy("month").orderBy(unix_date("day")).rangeBetween(-29, 0)
    )
    return (
        with_prior_sketch.withColumn(
            "objects_to_date", theta_sketch_estimate(cumulative_sketch)
        )
        .withColumn("month", explode(target_months))
        .withColumn(
            "objects_30_days",
            theta_sketch_estimate(union_sketches("sketch").over(last_30_days)),
        )
        .where(col("month") == month)
        .select("day", "objects_30_days", "objects_to_date")
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of every measure in one pass over the raw table, for use in setting thresholds."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        read_table(spark, data_dir, "stored_approaches")
        .select(*(valid_measure(measure).alias(measure) for measure in MEASURES))
        .unpivot([], list(MEASURES), "measure", "value")
        .dropna()
        .groupBy("measure")
        .agg(
            count("*").alias("n"),
            percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", explode(map_from_arrays(lit(list(PERCENTILES)), "estimates")))
        .selectExpr("measure", "key AS percentile", "n", "value AS estimate")
    )


def approx_frequent_names(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent names (heavy hitters) in the stored table using bounded memory.

    The first pass uses a fixed number of counters and retains every name above ``min_share`` as a candidate.
    The second pass computes exact counts for those candidates only.
    """
    names = read_table(spark, data_dir, "stored_approaches").select("name").dropna()
    candidates = names.stat.freqItems(["name"], min_share / 2).select(
        explode("name_freqItems").alias("found")
    )
    return (
        names.join(broadcast(candidates), col("name") == col("found"), "left")
        .groupBy("found")
        .count()
        .agg(
            collect_list(struct("found", "count")).alias("counts"),
            F.sum("count").alias("total_rows"),
        )
        .select(inline("counts").alias("name", "estimated_rows"), "total_rows")
        .where(
            col("name").isNotNull()
            & (col("estimated_rows") >= col("total_rows") * min_share)
        )
    )


def approx_already_stored(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check the topic's approaches against a Bloom filter of the stored keys.

    Approaches that are definitely new can skip the table lookup. The filter is saved as the ``stored_keys`` table.
    """
    stored = read_table(spark, data_dir, "stored_approaches").dropna(
        subset=list(APPROACH_KEY)
    )
    bloom = Output(spark, output).store(
        "stored_keys", build_filter(stored, APPROACH_KEY)
    )
    records = parse_delivery_records(
        read_table(spark, data_dir, "topic_messages"), APPROACH_KEY
    )
    incoming = (
        deduplicate_messages(filter_valid_keys(records))
        .groupBy(*APPROACH_KEY)
        .agg(count("*").alias("messages"))
    )
    return probe_filter(incoming, bloom, APPROACH_KEY, "maybe_stored")
