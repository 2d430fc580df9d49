from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from closepass.schemas import TABLE_SCHEMAS
from closepass.sources.topics import from_kafka_rows, to_kafka_rows, open_topic


def test_file_backed_topic_assigns_increasing_offsets(spark, output):
    topic = open_topic(spark, output)
    for start in (0, 100):
        topic.publish(
            spark.range(start, start + 100, numPartitions=3).selectExpr(
                "binary(string(id)) AS value"
            )
        )

    messages = topic.read().orderBy("msg_offset").collect()
    assert len({(row.partition_id, row.msg_offset) for row in messages}) == 200
    for partition in range(3):
        values = [int(row.value) for row in messages if row.partition_id == partition]
        assert values == sorted(values)


def test_kafka_topic_subscribes_from_earliest_offset(spark):
    assert open_topic(spark, "kafka://one:9092,two:9092/approaches").read_options(
        500
    ) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "approaches",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "500",
    }


def test_kafka_address_requires_topic(spark):
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic(spark, "kafka://one:9092")


def test_kafka_rows_map_to_topic_schema_with_utc_timestamps(spark):
    kafka_df = spark.sql(
        "SELECT 3 AS partition, 5000000000 AS offset, TIMESTAMP '2024-03-10 02:30:00Z' AS timestamp, X'7B7D' AS value"
    ).selectExpr(
        "*", "CAST(NULL AS array<struct<key: string, value: binary>>) AS headers"
    )
    deliveries_df = from_kafka_rows(kafka_df)
    assert (
        deliveries_df.schema.simpleString()
        == StructType.fromDDL(TABLE_SCHEMAS["topic_messages"]).simpleString()
    )
    assert deliveries_df.collect() == [
        (3, 5_000_000_000, datetime(2024, 3, 10, 2, 30), b"{}")
    ]


def test_sent_at_round_trips_through_kafka_header(spark):
    messages_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00.000007' AS sent_at, X'7B7D' AS value"
    )
    received_df = to_kafka_rows(messages_df).selectExpr(
        "*", "0 AS partition", "0L AS offset", "now() AS timestamp"
    )
    assert from_kafka_rows(received_df).first().sent_at == datetime(
        2024, 3, 10, 2, 30, 0, 7
    )
