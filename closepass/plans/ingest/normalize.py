"""Normalize all message formats on the topic to a single record schema."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from closepass.formats.messages import (
    coalesce_record_fields,
    flat_field,
    labelled_field,
    deduplicate_messages,
    parse_messages,
)
from closepass.functions.columns import any_not_null
from closepass.schemas import POSITION_KEY, RECORD_FIELDS
from closepass.sources.dataset import read_table


def normalize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each message to one full-precision record, with its format (``shape``) and identifiers.

    ``message_id`` is the random id assigned by the producer. ``source_id`` is the feed's object id, which is
    present only in older messages.
    """
    message_format = (
        when(col("message").isNull(), "unreadable")
        .when(_has_any_field(flat_field), "flat")
        .when(_has_any_field(labelled_field), "labelled")
        .otherwise("unknown")
    )
    records = parse_messages(read_table(spark, data_dir, "topic_messages")).select(
        *POSITION_KEY,
        message_format.alias("shape"),
        "message.message_id",
        "message.source_id",
        *coalesce_record_fields(measure_type="double"),
    )
    return deduplicate_messages(records)


def _has_any_field(read_field: Callable[[str], Column]) -> Column:
    return any_not_null(map(read_field, RECORD_FIELDS))
