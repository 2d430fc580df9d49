"""Streaming deduplication of records and alerts across feed duplicates and broker redeliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from closepass.formats.messages import parse_delivery_records
from closepass.operators.approaches import (
    filter_valid_keys,
    with_day,
    with_valid_measures,
)
from closepass.operators.rules import match_rules
from closepass.schemas import APPROACH_KEY, HAZARD_FLAG, PROFILE_MEASURES, RECORD_FIELDS
from closepass.sources.dataset import read_table
from closepass.streaming.job import DRAIN_ONCE, StreamJob, StreamSettings


def stream_distinct_records(
    spark: SparkSession, data_dir: str, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Append only new or revised records to the ``distinct_records`` table, regardless of message format."""
    job = StreamJob(spark, data_dir, settings, "distinct_records")
    records = filter_valid_keys(parse_delivery_records(job.deliveries())).select(
        *RECORD_FIELDS
    )
    return job.append(deduplicate_stream(records), "distinct_records", mode="update")


def stream_rule_alerts(
    spark: SparkSession, data_dir: str, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Write one alert per rule and approach to the ``alerts`` table as soon as a message matches.

    Later revisions never retract an alert.
    """
    job = StreamJob(spark, data_dir, settings, "alerts")
    records = filter_valid_keys(
        parse_delivery_records(
            job.deliveries(), (*APPROACH_KEY, *PROFILE_MEASURES, HAZARD_FLAG)
        )
    )
    matches = match_rules(
        with_day(with_valid_measures(records)),
        read_table(spark, data_dir, "alert_rules"),
    )
    return job.append(
        deduplicate_stream(matches.select("rule_id", *APPROACH_KEY)),
        "alerts",
        mode="update",
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires the 'update' output mode.

    Unlike ``dropDuplicates``, this uses an aggregation, so duplicates are combined map-side before the
    shuffle and a heavily repeated row does not overload a single task. ``current_timestamp`` returns the
    batch timestamp, which stays the same when a batch is replayed.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )
