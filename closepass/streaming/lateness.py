"""Detect late-arriving messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from closepass.formats.messages import deduplicate_messages
from closepass.functions.dates import seconds_between
from closepass.operators.joins import broadcast_if_small, prefilter
from closepass.operators.ordered import OrderedGroups
from closepass.schemas import POSITION_KEY, TABLE_SCHEMAS
from closepass.sources.scratch import materialize
from closepass.streaming.job import DRAIN_ONCE, StreamJob, StreamSettings

_LATE_SCHEMA = (
    f"{TABLE_SCHEMAS['topic_messages']}, high_water timestamp_ntz, late_seconds double"
)
_WATERMARK_SCHEMA = (
    "partition_id bigint, last_offset bigint, latest_sent_at timestamp_ntz"
)


def stream_late_messages(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = DRAIN_ONCE,
    tolerance_seconds: int = 3600,
) -> DataFrame:
    """Collect messages sent long before others at lower offsets, to tune the allowed lateness of windowed jobs.

    They are written to the ``late_messages`` table with their raw value. When batches arrive in offset order, as
    they do from a broker, only one row of state per partition is needed. If a file source delivers a new message
    below the highest processed offset, its partition is reprocessed from the topic.
    """
    job = StreamJob(spark, data_dir, settings, "lateness")
    late_table = job.output.table("late_messages", _LATE_SCHEMA)
    watermark_table = job.output.table("high_water_marks", _WATERMARK_SCHEMA)

    def write_late_messages(batch_df, batch_key):
        watermarks = watermark_table.read()
        batch_offsets = batch_df.selectExpr(
            "partition_id", "msg_offset AS last_offset", "sent_at AS latest_sent_at"
        )
        max_exprs = (
            F.max(column).alias(column) for column in ("last_offset", "latest_sent_at")
        )
        new_watermarks = (
            watermarks.unionByName(batch_offsets)
            .groupBy("partition_id")
            .agg(*max_exprs)
        )
        out_of_order = batch_df.join(
            broadcast_if_small(watermarks), "partition_id"
        ).where("msg_offset < last_offset")
        if out_of_order.isEmpty():
            late_table.append(
                late_messages(batch_df, watermarks, tolerance_seconds), batch_key
            )
        else:
            replay_partitions = broadcast_if_small(
                materialize(
                    new_watermarks.join(
                        out_of_order.select("partition_id").distinct(), "partition_id"
                    )
                )
            )

            def exclude_replayed(df):
                return df.join(replay_partitions, "partition_id", "left_anti")

            replayed = (
                job.topic()
                .read()
                .join(replay_partitions, "partition_id")
                .where("msg_offset <= last_offset")
            )
            late_df = late_messages(
                exclude_replayed(batch_df).union(replayed.select(*batch_df.columns)),
                exclude_replayed(watermarks),
                tolerance_seconds,
            )
            late_table.replace(
                exclude_replayed(late_table.read()).unionByName(late_df), batch_key
            )
        watermark_table.replace(new_watermarks, batch_key)

    job.for_each_message_batch(job.deliveries(), write_late_messages)
    return late_table.read().drop("value")


def late_messages(
    deliveries: DataFrame, watermarks: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Return the late messages in ``deliveries``, whose offsets must all be past earlier batches' ``watermarks``.

    The running maximum is computed over offset ranges, so a hot partition is spread across many tasks.
    """
    messages = deduplicate_messages(deliveries.select(*POSITION_KEY, "sent_at"))
    late_df = materialize(
        OrderedGroups.by_offset(["partition_id"], ["msg_offset"])
        .before(
            messages.join(broadcast_if_small(watermarks), "partition_id", "left"),
            high_water=(F.max, "sent_at"),
        )
        .withColumn("high_water", greatest("high_water", "latest_sent_at"))
        .select(
            *POSITION_KEY,
            "high_water",
            seconds_between("sent_at", "high_water").alias("late_seconds"),
        )
        .where(col("late_seconds") > tolerance_seconds)
    )
    # Join the raw values back in last, since they are only needed for late messages.
    return deduplicate_messages(prefilter(deliveries, late_df, POSITION_KEY)).join(
        late_df, list(POSITION_KEY)
    )
