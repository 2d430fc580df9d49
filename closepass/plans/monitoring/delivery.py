"""Topic delivery audits and consumer lag metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_json,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from closepass.formats.messages import message_text, deduplicate_messages
from closepass.functions.columns import evaluate_once
from closepass.functions.dates import seconds_between
from closepass.functions.json_values import (
    CORRUPT_RECORD_COLUMN,
    STRICT_JSON_OPTIONS,
    json_text,
)
from closepass.operators.joins import broadcast_if_small, salted_join
from closepass.operators.ordered import OrderedGroups, nearest
from closepass.schemas import COMMIT_ORDER, MESSAGE_ORDER, POSITION_KEY
from closepass.sources.dataset import read_table
from closepass.sources.scratch import materialize


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each topic partition for redeliveries, offset gaps and duplicate sends.

    A message counts as ``resent`` if an earlier message in any partition has the same id.
    """
    parsed = from_json(
        message_text(),
        f"id variant, {CORRUPT_RECORD_COLUMN} string",
        STRICT_JSON_OPTIONS,
    )
    message_id = when(
        col("parsed")[CORRUPT_RECORD_COLUMN].isNull(), json_text(col("parsed.id"))
    )
    messages = materialize(
        read_table(spark, data_dir, "topic_messages")
        .withColumn("parsed", evaluate_once(parsed))
        .groupBy(*MESSAGE_ORDER, message_id.alias("message_id"))
        .agg(count("*").alias("deliveries"))
    )
    with_previous_offset = OrderedGroups.by_offset(
        ["partition_id"], ["msg_offset"]
    ).before(
        messages.withColumn("has_id", isnotnull("message_id")),
        previous_offset=(F.max, "msg_offset"),
    )
    offset_gap = col("msg_offset") - col("previous_offset") - 1
    partition_stats = with_previous_offset.groupBy("partition_id").agg(
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count_if(offset_gap > 0).alias("holes"),
        zeroifnull(F.sum(offset_gap)).alias("missing_offsets"),
        count_if("has_id").alias("with_id"),
    )
    # The first message with each id is the original; the rest count as resent.
    original_counts = (
        messages.where("message_id IS NOT NULL")
        .groupBy("message_id")
        .agg(F.min(struct(*MESSAGE_ORDER))["partition_id"].alias("partition_id"))
        .groupBy("partition_id")
        .agg(count("*").alias("originals"))
    )
    return (
        partition_stats.join(original_counts, "partition_id", "left")
        .withColumn("resent", col("with_id") - zeroifnull("originals"))
        .drop("with_id", "originals")
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the consumer lag at each commit and the number of messages replayed after each restart."""
    commits = read_table(spark, data_dir, "offset_commits")
    messages = deduplicate_messages(
        read_table(spark, data_dir, "topic_messages").select(*POSITION_KEY, "sent_at")
    )
    progress = _consumer_progress(
        commits.select("partition_id", "next_offset").distinct(), messages
    )
    commit_progress = salted_join(commits, progress, ["partition_id", "next_offset"])
    commit_groups = OrderedGroups.sampled(commits, ["partition_id"], COMMIT_ORDER)
    return commit_groups.before(
        commit_progress, remaining_before=(nearest, "remaining")
    ).select(
        "commit_id",
        "partition_id",
        col("last_read.msg_offset").alias("last_read_offset"),
        seconds_between("last_read.sent_at", "committed_at").alias("lag_seconds"),
        "remaining",
        greatest(col("remaining") - col("remaining_before"), lit(0)).alias("rewound"),
    )


def _consumer_progress(committed_offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the ``last_read`` message and ``remaining`` message count for each (partition_id, next_offset).

    Committed offsets are unioned with the messages, and each sorts just before the message at the same offset.
    """
    timeline = materialize(
        messages.selectExpr(
            *POSITION_KEY, "1L AS messages", "struct(msg_offset, sent_at) AS message"
        ).unionByName(
            committed_offsets.selectExpr(
                "partition_id", "next_offset AS msg_offset", "0L AS messages"
            ),
            allowMissingColumns=True,
        )
    )
    totals = timeline.groupBy("partition_id").agg(F.sum("messages").alias("total"))
    return (
        OrderedGroups.by_offset(["partition_id"], ["msg_offset", "messages"])
        .before(timeline, read=(F.sum, "messages"), last_read=(F.max, "message"))
        .where("messages = 0")
        .join(broadcast_if_small(totals), "partition_id")
        .selectExpr(
            "partition_id",
            "msg_offset AS next_offset",
            "last_read",
            "total - zeroifnull(read) AS remaining",
        )
    )
