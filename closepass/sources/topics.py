"""Topics of unkeyed messages, backed by either Kafka or a folder of Parquet files.

Both backends expose the ``topic_messages`` schema, so jobs can use them interchangeably. ``sent_at`` is the
producer's timestamp when one is provided, which preserves the order of revisions across partitions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from closepass.functions.dates import to_utc_ntz
from closepass.schemas import TABLE_SCHEMAS
from closepass.sources import files
from closepass.sources.dataset import stream_parquet
from closepass.sources.tables import Table

_KAFKA_SCHEME = "kafka://"
_TIME_HEADER = "sent_at"

# monotonically_increasing_id() stores the row number within each partition in its lower 33 bits.
_OFFSET_STRIDE = 2**33


@dataclass(frozen=True)
class FolderTopic:
    spark: SparkSession
    path: str

    def publish(self, messages: DataFrame, batch: str = "") -> None:
        """Append ``value`` once per ``batch``. Each task is a topic partition; new offsets exceed all existing ones."""
        table = Table(self.spark, files.qualify_path(self.spark, self.path)).open()
        base_offset = len(files.list_names(self.spark, self.path)) * _OFFSET_STRIDE
        deliveries = messages.select(
            spark_partition_id().cast("bigint").alias("partition_id"),
            (monotonically_increasing_id() % _OFFSET_STRIDE + base_offset).alias(
                "msg_offset"
            ),
            _sent_at(messages).alias("sent_at"),
            "value",
        )
        table.append(deliveries, batch)

    def read(self) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS["topic_messages"]).parquet(
            self.path
        )

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream from the beginning, reading at most ``batch_size`` files per micro-batch."""
        return stream_parquet(
            self.spark, self.path, TABLE_SCHEMAS["topic_messages"], batch_size
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession
    brokers: str
    name: str

    def publish(self, messages: DataFrame, batch: str = "") -> None:
        """Publish ``value``, even if ``batch`` was already sent. All in-sync replicas must acknowledge the write."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.acks": "all",
            "topic": self.name,
        }
        to_kafka_rows(messages).write.format("kafka").options(**options).save()

    def read(self) -> DataFrame:
        return from_kafka_rows(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream from the earliest retained offset, reading at most ``batch_size`` messages per micro-batch."""
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(batch_size)
        )
        return from_kafka_rows(reader.load())

    def read_options(self, batch_size: int | None = None) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **({"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {}),
        }


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port]/name``, or a folder topic for any other address."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, address)
    brokers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not brokers or not name:
        raise ValueError(f"Expected kafka://host:port/topic, got {address!r}")
    return KafkaTopic(spark, brokers, name)


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert messages to Spark's Kafka sink schema, with the timestamp in a header."""
    timestamp = _sent_at(messages).cast("string").cast("binary")
    return messages.select(
        "value",
        array(struct(lit(_TIME_HEADER).alias("key"), timestamp.alias("value"))).alias(
            "headers"
        ),
    )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the ``topic_messages`` schema."""
    header_value = get(
        F.filter("headers", lambda header: header["key"] == _TIME_HEADER), 0
    )["value"]
    return kafka_df.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        coalesce(
            header_value.cast("string").try_cast("timestamp_ntz"),
            to_utc_ntz("timestamp"),
        ).alias("sent_at"),
        "value",
    )


def _sent_at(messages: DataFrame) -> Column:
    return (
        col("sent_at")
        if "sent_at" in messages.columns
        else to_utc_ntz(current_timestamp())
    )
