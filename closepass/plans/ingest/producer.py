"""Producer that publishes feed responses as one keyless JSON message per object and date."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    expr,
    map_filter,
    posexplode_outer,
    size,
    timestamp_add,
    when,
)

from closepass.formats.feed import (
    RAW_LISTING_SCHEMA,
    extract_listing_values,
    parse_responses,
)
from closepass.formats.messages import (
    to_labelled_message,
    get_labelled_value,
    parse_messages,
)
from closepass.operators.joins import prefilter, salted_join, exclude_known_ids
from closepass.operators.selection import latest_per_key
from closepass.plans.ingest.documents import check_documents
from closepass.plans.ingest.runs import with_request_window
from closepass.schemas import QUOTED_MEASURES, RECORD_FIELDS, RESPONSE_ORDER
from closepass.sources.dataset import read_table, table_path
from closepass.sources.outbox import Outbox
from closepass.sources.scratch import materialize
from closepass.sources.tables import Output, Table
from closepass.sources.topics import Topic, open_topic

logger = logging.getLogger(__name__)

_WINDOW_KEY = ("feed_id", "start_date", "end_date")
_OUTCOME_SCHEMA = "response_id bigint, outcome string, listings bigint"


def daily_feed_to_topic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish listings from the fetched responses, optionally for one ``run_date``, and return the topic's records.

    Publishing is all-or-nothing per response. The ``response_outcomes`` table records each response's outcome
    and prevents reruns from publishing it again.
    """
    tables = Output(spark, output, topic)
    target_topic = open_topic(
        spark, topic or table_path(tables.folder, "topic_messages")
    )
    log = tables.table("response_outcomes", _OUTCOME_SCHEMA)
    outbox = Outbox(
        spark,
        tables.path("_outbox/responses"),
        target_topic,
        partial(_log_outcomes, log),
    ).resume()
    responses = read_table(spark, data_dir, "feed_responses")
    if run_date:
        responses = responses.where(col("end_date") == run_date)
    documents = parse_responses(
        exclude_known_ids(responses, log.read(), "response_id"), RAW_LISTING_SCHEMA
    )
    outbox.send(build_outgoing_messages(documents, "response_id").drop("id"))
    return read_published_records(target_topic)


def runs_to_topic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Publish the response for each scheduled run's window, and return the outcome of every run.

    Each run uses the latest response for its feed and window, regardless of which run fetched it. The outcome,
    stored in ``run_outcomes``, is 'published' or the reason nothing was published. Reruns skip published runs
    and retry failed ones only when they have a new response. After a crash during sending, a Kafka topic
    receives duplicate messages with the same ids; a file-backed topic does not.
    """
    tables = Output(spark, output, topic)
    target_topic = open_topic(
        spark, topic or table_path(tables.folder, "topic_messages")
    )
    log = tables.table("run_outcomes", f"run_id bigint, {_OUTCOME_SCHEMA}")
    outbox = Outbox(
        spark, tables.path("_outbox/runs"), target_topic, partial(_log_outcomes, log)
    ).resume()
    responses = read_table(spark, data_dir, "feed_responses")
    pending = materialize(
        _pending_runs(
            _with_response_id(read_table(spark, data_dir, "feed_runs"), responses),
            log.read(),
        )
    )

    # Response bodies are large, so filter to the matched responses before the join.
    matched_runs = pending.dropna(subset="response_id").drop("failure")
    bodies = prefilter(
        responses.select(*RESPONSE_ORDER, "http_status", "body"),
        matched_runs,
        ["response_id"],
    )
    documents = parse_responses(
        salted_join(matched_runs, bodies, ["response_id"]), RAW_LISTING_SCHEMA
    ).unionByName(pending.where("response_id IS NULL"), allowMissingColumns=True)
    outbox.send(build_outgoing_messages(documents, "run_id", "response_id").drop("id"))
    return log.read()


def build_outgoing_messages(documents: DataFrame, *keys: str) -> DataFrame:
    """Validate documents of raw listings, and build outbox rows with their ``keys``, ``outcome`` and ``listings`` count.

    A 'published' document produces one row per listing, with the ``id``, ``sent_at`` and ``value`` of a labelled
    message. Any other document produces a single row with those columns null. Values are copied without type
    validation. ``sent_at`` is the fetch time plus one microsecond per list position, so the latest listing is also
    the latest message.
    """
    verdict = col("verdict")
    validation_outcome = when(verdict == "publish", "published").when(
        verdict == "drop", "broken_listing"
    )
    record = {"date": col("date"), **extract_listing_values(col("listing"))}
    # Spark serializes a string to JSON many times faster than a variant containing a string.
    record |= {
        field: record[field].cast("string")
        for field in ("name", "close_approach_date", *QUOTED_MEASURES)
    }
    metadata_cols = [*keys, "outcome", "listings"]
    is_message = col("position").isNotNull()
    to_publish = when(
        col("outcome") == "published",
        map_filter("by_date", lambda _, listings: size(listings) > 0),
    )
    return (
        check_documents(documents)
        .withColumn("outcome", coalesce("failure", validation_outcome, verdict))
        .select(
            *metadata_cols,
            "fetched_at",
            explode_outer(to_publish).alias("date", "found"),
        )
        .select(
            *metadata_cols,
            "fetched_at",
            "date",
            posexplode_outer("found").alias("position", "listing"),
        )
        .withColumn("id", when(is_message, expr("uuid()")))
        .select(
            *metadata_cols,
            "id",
            timestamp_add("MICROSECOND", "position", "fetched_at").alias("sent_at"),
            when(is_message, to_labelled_message(record, col("id"))).alias("value"),
        )
    )


def read_published_records(topic: Topic) -> DataFrame:
    """Read the id and record fields of every labelled message on a topic. Quoted measures remain strings."""
    record_cols = [get_labelled_value(field).alias(field) for field in RECORD_FIELDS]
    return parse_messages(topic.read()).select(
        col("message.message_id").alias("id"), *record_cols
    )


def _with_response_id(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each ``run_id`` with either its latest matching ``response_id`` or a ``failure`` reason."""
    latest_responses = latest_per_key(
        responses.select(*_WINDOW_KEY, *RESPONSE_ORDER), _WINDOW_KEY, RESPONSE_ORDER
    )
    return salted_join(
        with_request_window(runs), latest_responses, _WINDOW_KEY, "left"
    ).selectExpr(
        "run_id",
        "if(api_key_set, response_id, NULL) AS response_id",
        "CASE WHEN api_key_set IS NOT TRUE THEN 'no_key' WHEN response_id IS NULL THEN 'no_answer' END AS failure",
    )


def _pending_runs(runs: DataFrame, log: DataFrame) -> DataFrame:
    is_processed = "run.run_id = log.run_id AND (log.outcome = 'published' OR run.response_id <=> log.response_id)"
    return runs.alias("run").join(log.alias("log"), expr(is_processed), "left_anti")


def _log_outcomes(log: Table, rows: DataFrame, batch: str) -> None:
    log.append(rows.drop("sent_at", "value").distinct(), batch)
    if skipped_counts := dict(
        rows.where("outcome != 'published'").groupBy("outcome").count().collect()
    ):
        logger.warning("Not published: %s. See %s", skipped_counts, log.path)
