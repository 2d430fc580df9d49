"""Reports on overlapping request windows and feeds: lookback yield and cross-feed conflicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnull,
    least,
    lit,
)

from closepass.formats.feed import parse_valid_documents, extract_listing_records
from closepass.operators.approaches import filter_valid_keys, with_valid_measures
from closepass.operators.selection import latest_per_key
from closepass.plans.ingest.changes import listing_revisions
from closepass.schemas import APPROACH_KEY, HAZARD_FLAG, LISTING_ORDER
from closepass.sources.dataset import read_table


def lookback_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and revised approaches for each day of the request window.

    ``days_back`` is the number of days from a listing's date to the end of its window. If the oldest days return
    only duplicates, the lookback can be shortened.
    """
    return (
        listing_revisions(read_table(spark, data_dir, "feed_responses"))
        .groupBy(datediff("end_date", "date").alias("days_back"))
        .agg(
            count("*").alias("listings"),
            count_if(col("change_type") == "new").alias("new"),
            count_if(col("change_type") == "revised").alias("revised"),
            avg(isnull("change_type").cast("int")).alias("repeat_share"),
        )
    )


def feed_agreement(
    spark: SparkSession, data_dir: str, min_gap: float = 0.001
) -> DataFrame:
    """Compare the latest listings of approaches reported by multiple feeds and flag conflicts.

    The stored table hides these conflicts because it is last-write-wins.
    """
    records = extract_listing_records(
        parse_valid_documents(read_table(spark, data_dir, "feed_responses")), "double"
    )
    listings = filter_valid_keys(records).select(
        "feed_id", *APPROACH_KEY, *LISTING_ORDER, "miss_distance", HAZARD_FLAG
    )
    has_conflict = (col("distance_gap") >= min_gap) | (
        least("say_hazardous", "say_harmless") > 0
    )
    return (
        with_valid_measures(
            latest_per_key(listings, ["feed_id", *APPROACH_KEY], LISTING_ORDER)
        )
        .groupBy(*APPROACH_KEY)
        .agg(
            count("*").alias("feeds"),
            count_if(HAZARD_FLAG).alias("say_hazardous"),
            count_if(~col(HAZARD_FLAG)).alias("say_harmless"),
            F.min("miss_distance").alias("least_km"),
            F.max("miss_distance").alias("greatest_km"),
        )
        .where("feeds > 1")
        .withColumn("distance_gap", 1 - col("least_km") / col("greatest_km"))
        .withColumn("disagree", coalesce(has_conflict, lit(False)))
    )
