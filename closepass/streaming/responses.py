"""Streaming jobs upstream of the topic: ingest feed responses and match them to feed runs."""

import time
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from closepass.formats.feed import (
    parse_valid_documents,
    extract_listing_records,
    request_succeeded,
)
from closepass.functions.dates import seconds_between, week_start
from closepass.operators.approaches import filter_valid_keys
from closepass.operators.joins import salted_join, exclude_known_ids
from closepass.operators.selection import latest_per_key
from closepass.schemas import APPROACH_KEY, LISTING_ORDER, RECORD_FIELDS, RESPONSE_ORDER
from closepass.session import shuffle_partitions
from closepass.sources.dataset import read_table, table_version
from closepass.streaming.job import DRAIN_ONCE, StreamJob, StreamSettings

_BACKLOG_BATCHES = 3


def rolling_daily_ingest(
    spark: SparkSession, data_dir: str, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Incrementally upsert overlapping feed windows into one current row per object and date.

    The ``current_listings`` table keeps the latest listing regardless of arrival order. Responses are tracked
    by ID, so the input may also be an export that is overwritten with a more complete one. New responses are
    queued by window end date, so each batch touches only a few weekly partitions.
    """
    job = StreamJob(spark, data_dir, replace(settings, follow=False), "rolling_ingest")
    backlog = job.backlog("feed_responses")
    files_per_batch = settings.batch_size or shuffle_partitions(spark)
    listings = filter_valid_keys(
        extract_listing_records(parse_valid_documents(backlog.stream(files_per_batch)))
    )
    initial_count = lit(1).cast("bigint").alias("times_listed")
    week = week_start("date").alias("week")
    updates = listings.select(*RECORD_FIELDS, *LISTING_ORDER, initial_count, week)
    table = job.output.table("current_listings", updates.schema, "week")
    while True:
        version = table_version(spark, data_dir, "feed_responses")
        if not backlog.has(version):
            successful_responses = read_table(spark, data_dir, "feed_responses").where(
                request_succeeded()
            )
            new_responses = exclude_known_ids(
                successful_responses, backlog.read(), "response_id"
            )
            num_partitions = _BACKLOG_BATCHES * shuffle_partitions(spark)
            backlog.add(
                new_responses.repartitionByRange(
                    num_partitions, "end_date", "response_id"
                ),
                version,
            )
        job.merge(updates, table, _latest_listings)
        if not settings.follow:
            return table.read().select(
                *RECORD_FIELDS, "response_id", "fetched_at", "times_listed"
            )
        time.sleep(settings.poll_seconds)


def _latest_listings(listings: DataFrame) -> DataFrame:
    latest = latest_per_key(
        listings, APPROACH_KEY, LISTING_ORDER, F.sum("times_listed").alias("total")
    )
    return latest.withColumn("times_listed", col("total")).drop("total")


def stream_run_response_match(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = DRAIN_ONCE,
    timeout_seconds: int = 600,
) -> DataFrame:
    """Join started runs to responses to detect runs with no successful response within the timeout.

    Both streams append to the ``run_events`` table, so either may arrive first. A response is buffered there only
    until it is matched to its run, and the streams themselves are stateless.
    """
    job = StreamJob(spark, data_dir, settings, "run_answers")
    runs = (
        job.stream("feed_runs")
        .selectExpr("run_id", "started_at", "0L AS answers")
        .dropna()
    )
    responses = (
        job.stream("feed_responses")
        .where(request_succeeded())
        .select("run_id", struct(*RESPONSE_ORDER).alias("answer"))
    )
    events = runs.unionByName(responses, allowMissingColumns=True)
    run_events = job.partials(
        "run_events", events.schema, partial(_count_responses, timeout_seconds)
    )
    job.for_each_batch(events, run_events.add)
    return (
        run_events.current()
        .where("started_at IS NOT NULL")
        .select(
            "run_id",
            "answers",
            (col("answers") == 0).alias("timed_out"),
            "answer.response_id",
            seconds_between("started_at", "answer.fetched_at").alias("wait_seconds"),
        )
    )


def _count_responses(timeout_seconds: int, events: DataFrame) -> DataFrame:
    """Return one row per run with its on-time response count and first ``answer``, plus any unmatched responses."""
    runs = events.where("started_at IS NOT NULL")
    responses = events.where("started_at IS NULL")
    joined = salted_join(
        responses.select("run_id", "answer"),
        runs.select("run_id", "started_at"),
        ["run_id"],
        "left",
    )
    on_time = joined.where(
        seconds_between("started_at", "answer.fetched_at").between(0, timeout_seconds)
    )
    return (
        runs.unionByName(on_time.withColumn("answers", lit(1)))
        .groupBy("run_id", "started_at")
        .agg(F.sum("answers").alias("answers"), F.min("answer").alias("answer"))
        .unionByName(joined.where("started_at IS NULL"), allowMissingColumns=True)
    )
