"""End-to-end daily job: find the runs that are due, fetch their feed windows and publish to the topic."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, lit, when, xxhash64

from closepass.formats.feed import RAW_LISTING_SCHEMA, parse_responses
from closepass.functions.dates import LOOKBACK_DAYS
from closepass.operators.selection import latest_per_key
from closepass.plans.ingest.producer import (
    build_outgoing_messages,
    read_published_records,
)
from closepass.sources import files
from closepass.sources.dataset import read_table, create_local_dataframe, table_path
from closepass.sources.feed_client import MISSING_API_KEY_ERROR, Feed, FeedClient
from closepass.sources.outbox import Outbox
from closepass.sources.scratch import materialize
from closepass.sources.tables import Output
from closepass.sources.topics import open_topic

_RUN_KEY = ["feed_id", "run_date"]
_RUN_SCHEMA = "feed_id bigint, run_date date"

_FAILURE_OUTCOMES = ("network_error", "http_error", "unreadable")


def daily_fetch_and_publish(
    spark: SparkSession,
    data_dir: str,
    url: str,
    output: str,
    topic: str | None = None,
    day: date | None = None,
    new_feed: int | None = None,
) -> DataFrame:
    """Process one day for every feed: record the run, fetch its window and publish the listings.

    ``day`` defaults to today in UTC, and missed days are not backfilled. Feeds come from ``feed_runs`` in
    ``data_dir``, previous runs of this job, and ``new_feed``. Executors read the API key from CLOSEPASS_API_KEY.
    """
    day = day or datetime.now(UTC).date()
    known_runs = Output(spark, output).table("daily_runs", _RUN_SCHEMA).read()
    if files.exists(spark, table_path(data_dir, "feed_runs")):
        known_runs = known_runs.union(
            read_table(spark, data_dir, "feed_runs").selectExpr(
                "feed_id", "date(execution_ts)"
            )
        )
    if new_feed is not None:
        known_runs = known_runs.union(
            create_local_dataframe(spark, feed_id=[new_feed], run_date=[day])
        )
    return run_daily_feeds(known_runs, [day], FeedClient(url), output, topic)


def run_daily_feeds(
    known_runs: DataFrame,
    days: Sequence[date],
    feed: Feed,
    output: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Run each feed once per date in ``days``, skipping dates before its earliest ``run_date`` in ``known_runs``.

    A run is recorded in ``daily_runs`` before its request, and in ``daily_outcomes`` together with its messages.
    Later calls resume runs with no outcome and skip the rest. The outcome is 'no_key', 'failed', 'dropped' (a
    listing is malformed), 'empty' or 'published'. Returns the runs for ``days`` joined to their messages on the topic.
    """
    spark = known_runs.sparkSession
    tables = Output(spark, output, topic)
    target_topic = open_topic(
        spark, topic or table_path(tables.folder, "topic_messages")
    )
    runs = tables.table("daily_runs", _RUN_SCHEMA)
    outcomes = tables.table("daily_outcomes", f"{_RUN_SCHEMA}, outcome string")
    messages = tables.table("daily_messages", f"{_RUN_SCHEMA}, id string")

    def record_batch(rows, batch):
        messages.append(rows.select(*_RUN_KEY, "id").dropna(), batch)
        outcomes.append(rows.select(*_RUN_KEY, "outcome").distinct(), batch)

    outbox = Outbox(
        spark, tables.path("_outbox/daily"), target_topic, record_batch
    ).resume()
    due_runs = (
        known_runs.groupBy("feed_id")
        .agg(F.min("run_date").alias("first_day"))
        .withColumn("run_date", explode(lit(sorted(set(days))).cast("array<date>")))
        .where("run_date >= first_day")
    )
    runs.append(due_runs.select(*_RUN_KEY).join(runs.read(), _RUN_KEY, "left_anti"))
    outbox.send(
        _fetch_run_results(
            runs.read().join(outcomes.read(), _RUN_KEY, "left_anti"), feed
        )
    )

    is_requested_day = col("run_date").isin(list(days))
    published = (
        messages.read()
        .where(is_requested_day)
        .join(read_published_records(target_topic), "id")
        .drop("id")
    )
    return outcomes.read().where(is_requested_day).join(published, _RUN_KEY, "left")


def _fetch_run_results(runs: DataFrame, feed: Feed) -> DataFrame:
    """Fetch each run's window, and build its outcome and messages from the latest response."""
    windows = runs.select(
        xxhash64(*_RUN_KEY).alias("run_id"),
        "feed_id",
        date_sub("run_date", LOOKBACK_DAYS).alias("start_date"),
        col("run_date").alias("end_date"),
    )
    attempts = materialize(
        feed.fetch(windows).withColumnRenamed("end_date", "run_date")
    )
    documents = parse_responses(
        latest_per_key(attempts, _RUN_KEY, ["fetched_at"]), RAW_LISTING_SCHEMA
    )
    documents = documents.withColumn(
        "failure",
        when(col("error_text") == MISSING_API_KEY_ERROR, "no_key").otherwise(
            col("failure")
        ),
    )
    return build_outgoing_messages(documents, *_RUN_KEY).replace(
        {"broken_listing": "dropped"} | dict.fromkeys(_FAILURE_OUTCOMES, "failed"),
        subset="outcome",
    )
