"""Export the stored table to CSV files or publish it to a topic."""

import math
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, json_object_keys, size, when

from closepass.formats.messages import (
    extract_flat_record,
    to_json_message,
    message_text,
    parse_messages,
)
from closepass.operators.approaches import filter_valid_keys, with_month
from closepass.operators.selection import latest_per_key
from closepass.schemas import (
    APPROACH_KEY,
    MEASURES,
    RECORD_SCHEMA,
    RECORD_FIELDS,
    STORED_ORDER,
)
from closepass.sources import files
from closepass.sources.dataset import read_table
from closepass.sources.tables import Output
from closepass.sources.topics import open_topic

# RFC 4180 quoting with whitespace preserved. Null is written as an empty field and an empty string as "".
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_monthly_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored table as CSV partitioned by month, and read it back losslessly.

    Rows without a valid date go to the 'unknown' partition. The ``export`` directory always holds the latest export.
    """
    path = Output(spark, output).path("export")
    write_export(read_table(spark, data_dir, "stored_approaches"), path)
    return read_export(spark, path)


def write_export(stored: DataFrame, path: str) -> None:
    """Stage a full export and move it to ``path``, archiving the previous one under ``<path>_replaced``."""
    spark = stored.sparkSession
    timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    staging_path = f"{path}_unfinished_{timestamp}"
    (
        with_month(stored.select("id", *RECORD_FIELDS))
        .withColumnRenamed("month", "export_month")
        .hint("rebalance", "export_month")
        .write.partitionBy("export_month")
        .csv(staging_path, **_CSV_OPTIONS)
    )
    if files.glob(spark, path):
        files.make_folder(spark, f"{path}_replaced")
        files.rename(spark, path, f"{path}_replaced/{timestamp}")
    files.rename(spark, staging_path, path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export, returning the rows exactly as they were stored."""
    reader = spark.read.schema(f"id string, {RECORD_SCHEMA}, export_month string")
    # Spark reads an empty field as nullValue and then converts every value equal to nullValue to null.
    # By default that includes "", so use a random sentinel that will not collide with the data.
    return reader.csv(
        path, multiLine=True, mode="FAILFAST", nullValue=uuid4().hex, **_CSV_OPTIONS
    )


def republish_table_to_topic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Replay the current approaches to a topic in the flat message format, to seed a new consumer or store.

    JSON does not support NaN or infinity, so they are sent as null. Returns the messages read back from the topic.
    """
    current = latest_per_key(
        filter_valid_keys(read_table(spark, data_dir, "stored_approaches")),
        APPROACH_KEY,
        STORED_ORDER,
    )
    # Cast to double first, so consumers get the same value whether they parse it as a 32-bit or 64-bit float.
    finite_measures = {
        name: when(F.abs(name) < math.inf, col(name).cast("double"))
        for name in MEASURES
    }
    target_topic = open_topic(
        spark, topic or Output(spark, output).path("replay_topic")
    )
    target_topic.publish(
        current.withColumns(finite_measures).select(to_json_message(*RECORD_FIELDS))
    )
    key_count = size(json_object_keys(message_text())).alias("key_count")
    return parse_messages(target_topic.read()).select(*extract_flat_record(), key_count)
