"""Ingest feed documents that upstream systems write to a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from closepass.formats.feed import (
    flatten_listings,
    count_hazardous,
    extract_listing_records,
    parse_documents,
)
from closepass.schemas import RECORD_SCHEMA, RECORD_FIELDS
from closepass.streaming.job import DRAIN_ONCE, StreamJob, StreamSettings

_TOTAL_COLUMNS = ("documents", "corrupt", "listings", "hazardous")


def load_landing_folder(
    spark: SparkSession, data_dir: str, settings: StreamSettings = DRAIN_ONCE
) -> DataFrame:
    """Ingest each file in a landing directory once and return cumulative load totals per end_date.

    The directory contains ``end_date=yyyy-MM-dd`` partitions of text files with one feed document per line. Records
    are written to the ``landed_listings`` table; lines that are not JSON objects go to ``corrupt_documents``.
    """
    job = StreamJob(spark, data_dir, settings, "landing")
    reader = spark.readStream.schema("value string, end_date date")
    if settings.batch_size:
        reader = reader.option("maxFilesPerTrigger", settings.batch_size)
    # Read lines as text and parse them with the feed schema, because the JSON source would treat a
    # top-level array as multiple documents.
    documents = parse_documents(
        reader.text(str(data_dir)).withColumnRenamed("value", "body")
    ).selectExpr("end_date", "by_date", "if(readable, NULL, body) AS raw_text")
    # Compute per-document counts while parsing so that only one write has to scan the cached listings.
    documents = documents.withColumns(
        {
            "listed": size(flatten_listings()),
            "flagged": count_hazardous(flatten_listings()),
        }
    )
    listings = job.output.table(
        "landed_listings", f"end_date date, source_id string, {RECORD_SCHEMA}"
    )
    quarantine = job.output.table("corrupt_documents", "end_date date, raw_text string")
    load_log = job.output.table("load_log", _batch_totals(documents).schema)

    def load_batch(batch_df, batch_key):
        listings.append(
            extract_listing_records(batch_df).select(
                "end_date", "source_id", *RECORD_FIELDS
            ),
            batch_key,
        )
        quarantine.append(
            batch_df.select("end_date", "raw_text").dropna(subset="raw_text"), batch_key
        )
        load_log.append(_batch_totals(batch_df), batch_key)

    job.for_each_batch(documents, load_batch, count_first=False)
    return (
        load_log.read()
        .groupBy("end_date")
        .agg(*(F.sum(column).alias(column) for column in _TOTAL_COLUMNS))
    )


def _batch_totals(documents: DataFrame) -> DataFrame:
    return documents.groupBy("end_date").agg(
        count("*").alias("documents"),
        count("raw_text").alias("corrupt"),
        F.sum("listed").alias("listings"),
        F.sum("flagged").alias("hazardous"),
    )
