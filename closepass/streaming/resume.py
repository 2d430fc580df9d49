"""Resume a stopped consumer from its committed offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.formats.messages import parse_delivery_records
from closepass.operators.joins import broadcast_if_small
from closepass.operators.selection import latest_per_key
from closepass.schemas import COMMIT_ORDER
from closepass.sources.dataset import read_table
from closepass.streaming.job import DRAIN_ONCE, StreamJob, StreamSettings


def resume_from_commits(
    spark: SparkSession, data_dir: str, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Resume the consumer from its committed offsets and return the rows written by this run.

    Unconsumed messages are appended to the ``resumed`` table before the new offsets are committed to
    ``positions``, so a failure between the two writes loses no data.
    """
    job = StreamJob(spark, data_dir, settings, "resume")
    offsets_table = job.output.table(
        "positions", "partition_id bigint, next_offset bigint"
    )
    start_offsets = job.pinned(
        "start",
        get_resume_offsets(
            read_table(spark, data_dir, "offset_commits"), offsets_table.read()
        ),
    )
    unconsumed = (
        job.deliveries()
        .join(broadcast_if_small(start_offsets.read()), "partition_id", "left")
        .where("next_offset IS NULL OR msg_offset >= next_offset")
    )
    records = parse_delivery_records(unconsumed).drop("sent_at")
    table = job.output.table("resumed", records.schema)
    existing_files = set(table.files())

    def write_and_commit(batch_df, batch_key):
        table.append(batch_df, batch_key)
        next_offsets = batch_df.selectExpr(
            "partition_id", "msg_offset + 1 AS next_offset"
        )
        offsets_table.replace(
            _max_offsets(offsets_table.read().unionByName(next_offsets)), batch_key
        )

    job.for_each_message_batch(records, write_and_commit)
    return table.read_files(set(table.files()) - existing_files)


def get_resume_offsets(commits: DataFrame, job_offsets: DataFrame) -> DataFrame:
    """Return the greater of each partition's latest committed offset (even a rewind) and this job's own offset."""
    latest_commits = latest_per_key(commits, ["partition_id"], COMMIT_ORDER).select(
        "partition_id", "next_offset"
    )
    return _max_offsets(latest_commits.unionByName(job_offsets))


def _max_offsets(offsets: DataFrame) -> DataFrame:
    return offsets.groupBy("partition_id").agg(
        F.max("next_offset").alias("next_offset")
    )
