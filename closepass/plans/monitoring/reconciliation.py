"""Reconciliation and latency of approaches across the feed, the topic and the stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, when

from closepass.formats.feed import (
    SUMMARY_LISTING_SCHEMA,
    explode_listings,
    parse_valid_documents,
)
from closepass.formats.messages import parse_delivery_records, deduplicate_messages
from closepass.functions.dates import seconds_between
from closepass.operators.approaches import filter_valid_keys, with_day
from closepass.schemas import APPROACH_KEY
from closepass.sources.dataset import read_table

_STAGES = ("listed", "published", "stored")


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each approach at all three stages to find where records were lost or duplicated."""
    status = (
        when(expr("listed = 0 AND published = 0"), "table_only")
        .when(expr("listed = 0"), "not_listed")
        .when(expr("published = 0"), "not_published")
        .when(expr("stored = 0"), "not_stored")
        .otherwise("everywhere")
    )
    return (
        _read_stage_events(spark, data_dir)
        .groupBy(*APPROACH_KEY)
        .agg(*(count_if(col("stage") == stage).alias(stage) for stage in _STAGES))
        .withColumn("status", status)
    )


def stage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, the latency from an approach's first listing to the topic and to the table.

    Latency is negative if the approach arrived by another route before any archived response listed it.
    """
    first_seen = (
        _read_stage_events(spark, data_dir)
        .groupBy(*APPROACH_KEY)
        .agg(
            *(
                F.min(when(col("stage") == stage, col("seen_at"))).alias(stage)
                for stage in _STAGES
            )
        )
    )
    aggregations = [count("*").alias("listed")]
    for stage, destination in {"published": "topic", "stored": "table"}.items():
        latency = seconds_between("listed", stage)
        aggregations += [
            count(stage).alias(stage),
            avg(latency).alias(f"mean_seconds_to_{destination}"),
            F.max(latency).alias(f"most_seconds_to_{destination}"),
        ]
    return (
        with_day(first_seen.dropna(subset="listed")).groupBy("day").agg(*aggregations)
    )


def _read_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name, date, stage and seen_at for every listing, message and stored row with a valid approach key."""

    def to_stage_events(df, stage, timestamp_column):
        return df.select(
            *APPROACH_KEY,
            lit(stage).alias("stage"),
            col(timestamp_column).alias("seen_at"),
        )

    documents = parse_valid_documents(
        read_table(spark, data_dir, "feed_responses"), SUMMARY_LISTING_SCHEMA
    )
    records = parse_delivery_records(
        read_table(spark, data_dir, "topic_messages"), APPROACH_KEY
    )
    return filter_valid_keys(
        to_stage_events(explode_listings(documents), "listed", "fetched_at")
        .union(to_stage_events(deduplicate_messages(records), "published", "sent_at"))
        .union(
            to_stage_events(
                read_table(spark, data_dir, "stored_approaches"), "stored", "written_at"
            )
        )
    )
