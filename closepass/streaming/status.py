"""Live status tables: daily counts, per-object status and windowed topic traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, window, zeroifnull

from closepass.formats.messages import (
    parse_delivery_records,
    message_bytes,
    message_text,
    deduplicate_messages,
)
from closepass.functions.dates import week_start
from closepass.functions.json_values import is_json_object
from closepass.operators.approaches import filter_valid_keys, with_valid_measures
from closepass.operators.joins import push_down_filter
from closepass.operators.selection import latest_per_key
from closepass.schemas import APPROACH_KEY, HAZARD_FLAG, MESSAGE_ORDER
from closepass.streaming.job import DRAIN_ONCE, StreamJob, StreamSettings


def stream_daily_hazard_counts(
    spark: SparkSession, data_dir: str, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Maintain daily counts of approaching and hazardous objects, correcting them when a record is revised.

    A revision can clear a hazard flag or increase the minimum distance, which a running aggregate cannot handle.
    Reports are therefore appended to the ``reports`` table, and ``daily_counts`` is recomputed from the latest
    reports for the dates affected by each batch.
    """
    job = StreamJob(spark, data_dir, settings, "daily_counts")
    incoming = _parse_approach_reports(job.deliveries())
    reports = job.partials(
        "reports",
        incoming.schema,
        lambda df: latest_per_key(df, APPROACH_KEY, MESSAGE_ORDER),
        ["date"],
    )
    # One row per calendar day.
    daily_counts = job.output.table("daily_counts", _aggregate_by_day(incoming).schema)

    def update_daily_counts(batch_df, batch_key):
        reports.add(batch_df, batch_key)
        updated = _aggregate_by_day(
            reports.collapse(push_down_filter(reports.table.read(), batch_df, "date"))
        )
        daily_counts.replace(
            daily_counts.read().join(updated, "date", "left_anti").unionByName(updated),
            batch_key,
        )

    job.for_each_batch(incoming, update_daily_counts)
    return daily_counts.read()


def _parse_approach_reports(deliveries: DataFrame) -> DataFrame:
    return with_valid_measures(
        filter_valid_keys(
            parse_delivery_records(
                deliveries, (*APPROACH_KEY, HAZARD_FLAG, "miss_distance")
            )
        )
    )


def _aggregate_by_day(reports: DataFrame) -> DataFrame:
    return reports.groupBy("date").agg(
        count("*").alias("objects"),
        count_if(HAZARD_FLAG).alias("hazardous"),
        F.min("miss_distance").alias("closest_km"),
    )


def stream_object_tracker(
    spark: SparkSession, data_dir: str, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Maintain one status row per object with its latest report and the minimum distance ever reported.

    Each batch appends its changed rows to the ``object_updates`` table. The current status is read from
    ``object_lines``, where superseded rows are removed during compaction.
    """
    job = StreamJob(spark, data_dir, settings, "object_tracker")
    latest_report = F.max(struct("date", *MESSAGE_ORDER, HAZARD_FLAG))
    status = (
        deduplicate_messages(_parse_approach_reports(job.deliveries()))
        .groupBy("name")
        .agg(
            count("*").alias("messages"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            latest_report["date"].alias("latest_date"),
            latest_report[HAZARD_FLAG].alias("latest_hazardous"),
            F.min("miss_distance").alias("closest_km"),
        )
    )
    # An object's message count increases with every update, so it identifies the latest row.
    status_table = job.partials(
        "object_lines",
        status.schema,
        lambda df: latest_per_key(df, ["name"], ["messages"]),
    )
    updates_table = job.output.table("object_updates", status.schema)

    def write_updates(batch_df, batch_key):
        updates_table.append(batch_df, batch_key)
        status_table.add(batch_df, batch_key)

    job.for_each_batch(status, write_updates, "update")
    return status_table.current()


def stream_traffic_windows(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = DRAIN_ONCE,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> DataFrame:
    """Track topic throughput and the number of unparseable messages in sliding windows over ``sent_at``.

    A late delivery updates its windows in the ``traffic`` table, however old they are.
    """
    job = StreamJob(spark, data_dir, settings, "traffic")
    windows = (
        job.deliveries()
        .select(
            "sent_at",
            message_bytes().alias("bytes"),
            is_json_object(message_text()).alias("readable"),
        )
        .groupBy(window("sent_at", length, slide)["start"].alias("window_start"))
        .agg(
            count("*").alias("deliveries"),
            F.sum(zeroifnull("bytes")).alias("value_bytes"),
            count_if(~col("readable")).alias("unreadable"),
        )
        .withColumn("week", week_start("window_start"))
    )
    traffic = job.output.table("traffic", windows.schema, "week")
    job.merge(
        windows,
        traffic,
        lambda df: latest_per_key(df, ["window_start"], ["deliveries"]),
        "update",
    )
    return traffic.read().drop("week")
