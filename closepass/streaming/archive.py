"""Archive raw topic messages beyond the broker's retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from closepass.formats.messages import message_bytes, message_text, deduplicate_messages
from closepass.schemas import POSITION_KEY
from closepass.streaming.job import DRAIN_ONCE, StreamJob, StreamSettings


def replay_safe_raw_archive(
    spark: SparkSession, data_dir: str, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Write each message's raw bytes exactly once to the ``archive`` table, partitioned by day.

    Redeliveries and batches replayed after a crash do not create duplicates. The stream is stateless: each batch
    is anti-joined on topic partition and offset against the archived rows for the same days and offset range.
    """
    job = StreamJob(spark, data_dir, settings, "archive")
    deliveries = job.deliveries().withColumn("sent_day", col("sent_at").cast("date"))
    archive = job.output.table("archive", deliveries.schema, "sent_day")

    def write_batch(df, batch):
        days, min_offset, max_offset = df.agg(
            collect_set("sent_day"), F.min("msg_offset"), F.max("msg_offset")
        ).first()
        archived_df = archive.read(set(map(str, days))).where(
            col("msg_offset").between(min_offset, max_offset)
        )
        archive.append(
            deduplicate_messages(df).join(archived_df, list(POSITION_KEY), "left_anti"),
            batch,
        )

    job.for_each_uncached_batch(deliveries, write_batch)
    return archive.read().select(
        *POSITION_KEY,
        "sent_day",
        message_bytes().alias("value_bytes"),
        message_text().alias("value_text")
    )
