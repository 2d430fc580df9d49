"""Upsert topic records into a table with one row per approach."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from closepass.formats.messages import parse_delivery_records
from closepass.operators.approaches import filter_valid_keys, with_month
from closepass.operators.selection import latest_per_key
from closepass.schemas import (
    APPROACH_KEY,
    APPROACH_VALUES,
    MESSAGE_ORDER,
    RECORD_SCHEMA,
    RECORD_FIELDS,
    STORED_ORDER,
)
from closepass.sources.dataset import read_table
from closepass.sources.scratch import cached
from closepass.sources.tables import Output

_SCHEMA = f"{RECORD_SCHEMA}, as_of timestamp_ntz, action string, month string"


def merge_topic_into_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest topic record for each approach, ignoring stale or unchanged records.

    The ``merged`` table is initialized from the current stored approaches. All affected month partitions
    are replaced in a single write, so a failed merge leaves the table unchanged.
    """
    table = Output(spark, output).table("merged", _SCHEMA, "month")
    if not table.was_written():
        current = latest_per_key(
            filter_valid_keys(read_table(spark, data_dir, "stored_approaches")),
            APPROACH_KEY,
            STORED_ORDER,
        )
        table.replace(
            with_month(
                current.selectExpr(
                    *RECORD_FIELDS, "written_at AS as_of", "'kept' AS action"
                )
            )
        )

    records = filter_valid_keys(
        parse_delivery_records(read_table(spark, data_dir, "topic_messages"))
    )
    latest_records = latest_per_key(records, APPROACH_KEY, MESSAGE_ORDER).selectExpr(
        *RECORD_FIELDS, "sent_at AS as_of"
    )
    with cached(with_month(latest_records)) as source:
        table.merge(source, merge_records)
    return table.read().drop("month")


def merge_records(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into ``target``, updating a record only if the source is newer and its values differ.

    Both inputs must have one record per approach, with an ``as_of`` timestamp.
    """

    def pack_version(rows, alias):
        version = struct(struct(*APPROACH_VALUES).alias("values"), "as_of")
        return rows.select(*APPROACH_KEY, version.alias(alias))

    action = (
        when(col("old").isNull(), "inserted")
        .when(
            expr("new.as_of > old.as_of AND NOT new.values <=> old.values"), "updated"
        )
        .otherwise("kept")
    )
    merged = (
        pack_version(target, "old")
        .join(pack_version(source, "new"), list(APPROACH_KEY), "full")
        .withColumn("action", action)
        .withColumn("winner", expr("if(action = 'kept', old, new)"))
    )
    return with_month(
        merged.select(*APPROACH_KEY, "winner.values.*", "winner.as_of", "action")
    )
