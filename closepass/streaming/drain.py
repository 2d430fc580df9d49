"""Drain a topic backlog with rate limiting to avoid overloading the store."""

import math
import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from closepass.formats.messages import message_bytes
from closepass.schemas import POSITION_KEY, TABLE_SCHEMAS
from closepass.sources.topics import KafkaTopic
from closepass.streaming.job import DRAIN_ONCE, StreamJob, StreamSettings

_DEFAULT_BATCHES = 4
_MAX_ROWS_PER_FILE = 1_000_000


def rate_limited_drain(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = DRAIN_ONCE,
    limit: int | None = None,
    pause_seconds: float = 0.0,
) -> DataFrame:
    """Drain the topic into the ``drained`` table in batches of at most ``limit`` rows, pausing between batches.

    The limit defaults to a quarter of the backlog and is applied at the source, so no micro-batch exceeds it. Each
    partition is written in offset order, and the job stops once the backlog is consumed.
    """
    if limit is not None and limit < 1:
        raise ValueError(f"The limit must be at least 1, got {limit}")
    job = StreamJob(spark, data_dir, replace(settings, follow=False), "drain")
    limit = limit or max(1, math.ceil(job.topic().read().count() / _DEFAULT_BATCHES))
    table = job.output.table(
        "drained", f"{TABLE_SCHEMAS['topic_messages']}, batch_no bigint"
    )

    def write_batch(df, batch):
        if batch_index := int(batch.rpartition("-")[2]):
            time.sleep(pause_seconds)
        table.append(
            df.withColumn("batch_no", lit(batch_index + 1).cast("bigint")), batch
        )

    job.for_each_uncached_batch(rate_limited_deliveries(job, limit), write_batch)
    return table.read().select(
        *POSITION_KEY, message_bytes().alias("value_bytes"), "batch_no"
    )


def rate_limited_deliveries(job: StreamJob, limit: int) -> DataFrame:
    """Stream the job's topic in offset ranges totalling at most ``limit`` rows per micro-batch.

    Kafka supports this natively. A folder topic's files have arbitrary sizes and ordering, so new files are
    first sorted and rewritten, sized so that a whole number of files fits within the limit.
    """
    topic = job.topic()
    if isinstance(topic, KafkaTopic):
        return topic.stream(limit)
    backlog = job.backlog("topic_messages")
    files_per_batch = math.ceil(limit / _MAX_ROWS_PER_FILE)

    def enqueue_batch(df, batch):
        # Salt the sort key with the input partition id to avoid skew from heavily redelivered messages.
        sorted_df = (
            df.withColumn("reader", spark_partition_id())
            .orderBy(*POSITION_KEY, "reader")
            .drop("reader")
        )
        if not df.isEmpty():
            backlog.add(sorted_df, batch, limit // files_per_batch)

    job.helper("sorting").for_each_uncached_batch(topic.stream(), enqueue_batch)
    return backlog.stream(files_per_batch)
