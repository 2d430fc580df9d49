"""Message payload reports: schema drift and precision loss under the consumer's schema."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    inline,
    json_object_keys,
    lit,
    struct,
    when,
)

from closepass.formats.messages import (
    parse_delivery_records,
    message_text,
    deduplicate_messages,
)
from closepass.functions.json_values import is_json_object
from closepass.schemas import MEASURES, POSITION_KEY, RECORD_FIELDS
from closepass.sources.dataset import read_table
from closepass.sources.scratch import materialize


def message_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: which JSON keys appear on the topic each day, and whether the consumer reads them."""
    messages = deduplicate_messages(
        read_table(spark, data_dir, "topic_messages")
        .where(is_json_object(message_text()))
        .select(
            *POSITION_KEY,
            col("sent_at").cast("date").alias("sent_day"),
            array_distinct(json_object_keys(message_text())).alias("keys"),
        )
    )
    # There are only a few distinct key sets, so pre-aggregate before exploding the keys.
    key_set_counts = materialize(messages.groupBy("sent_day", "keys").count())
    daily_totals = key_set_counts.groupBy("sent_day").agg(
        F.sum("count").alias("all_messages")
    )
    return (
        key_set_counts.select("sent_day", explode("keys").alias("json_key"), "count")
        .groupBy("sent_day", "json_key")
        .agg(F.sum("count").alias("messages"))
        .join(broadcast(daily_totals), "sent_day")
        .withColumns(
            {
                "share": col("messages") / col("all_messages"),
                "read_by_consumer": col("json_key").isin(*RECORD_FIELDS),
                "is_new": col("sent_day")
                == F.min("sent_day").over(Window.partitionBy("json_key")),
            }
        )
        .drop("all_messages")
    )


def float_precision_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify the precision lost by storing the topic's measures as 32-bit floats."""
    deliveries = read_table(spark, data_dir, "topic_messages")
    messages = deduplicate_messages(
        parse_delivery_records(deliveries, MEASURES, measure_type="double")
    )
    losses = messages.agg(array(*map(_precision_loss, MEASURES)).alias("losses"))
    return losses.select(inline("losses"))


def _precision_loss(measure: str) -> Column:
    downcast = col(measure).cast("float").cast("double")
    is_overflow = F.abs(downcast) == math.inf
    error = when(~is_overflow, F.abs(col(measure) - downcast))
    return struct(
        lit(measure).alias("measure"),
        count(error).alias("compared"),
        count_if(is_overflow).alias("overflowed"),
        count_if(error > 0).alias("changed"),
        F.max(error).alias("max_error"),
        avg(error).alias("mean_error"),
    )
