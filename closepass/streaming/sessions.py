"""Sessionize topic messages by object."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from closepass.formats.messages import parse_delivery_records
from closepass.functions.dates import seconds_between, time_bucket
from closepass.functions.measures import is_flagged_hazardous
from closepass.schemas import HAZARD_FLAG, POSITION_KEY
from closepass.streaming.job import DRAIN_ONCE, StreamJob, StreamSettings


def stream_listing_sessions(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = DRAIN_ONCE,
    gap_hours: int = 36,
) -> DataFrame:
    """Group each object's messages into sessions that end after more than ``gap_hours`` of inactivity.

    Spark's session windows either drop late messages or emit all sessions with every batch. Here a late
    message can merge two existing sessions: each batch appends only its own spans to the ``session_spans`` table,
    and spans are merged on read and during compaction.
    """
    gap_seconds = gap_hours * 3600
    job = StreamJob(spark, data_dir, settings, "sessions")
    messages = parse_delivery_records(job.deliveries(), ["name", HAZARD_FLAG]).dropna(
        subset="name"
    )
    spans = messages.select(
        *POSITION_KEY,
        "name",
        col("sent_at").alias("session_start"),
        col("sent_at").alias("session_end"),
        lit(1).cast("bigint").alias("messages"),
        is_flagged_hazardous().cast("bigint").alias("hazardous_messages"),
    )

    def merge_sessions(df):
        # Spans that start in the same gap-sized time bucket always belong to one session. Merging them map-side
        # reduces even a hot key to one row per bucket.
        return sessionize_spans(
            _merge_spans(df, time_bucket("session_start", gap_seconds)), gap_seconds
        )

    sessions = job.partials(
        "session_spans", spans.drop(*POSITION_KEY).schema, merge_sessions
    )
    job.for_each_message_batch(
        spans,
        lambda batch_df, batch_key: sessions.add(
            batch_df.drop(*POSITION_KEY), batch_key
        ),
    )
    return sessions.current()


def sessionize_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """For each name, merge spans that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy("name").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = spans.withColumn(
        "opens", seconds_between(max_previous_end, "session_start") > gap_seconds
    )
    with_session_ids = with_start_flags.withColumn(
        "session", count_if("opens").over(window)
    )
    return _merge_spans(with_session_ids, col("session"))


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    merged = spans.groupBy("name", group_key.alias("group")).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages"),
        F.sum("hazardous_messages").alias("hazardous_messages"),
    )
    return merged.drop("group")
