"""Profile feed responses and validate them for publishing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    is_variant_null,
    isnull,
    lit,
    size,
    transform,
    when,
)

from closepass.formats.feed import (
    SUMMARY_LISTING_SCHEMA,
    RAW_LISTING_SCHEMA,
    flatten_listings,
    count_hazardous,
    explode_dates,
    parse_valid_documents,
    extract_listing_values,
)
from closepass.functions.dates import real_day
from closepass.sources.dataset import read_table


def feed_date_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects per date in each valid response, and flag whether the date is in the requested window."""
    documents = parse_valid_documents(
        read_table(spark, data_dir, "feed_responses"), SUMMARY_LISTING_SCHEMA
    )
    listings = coalesce("listings", array())
    in_window = real_day("date").between(col("start_date"), col("end_date"))
    return explode_dates(documents).select(
        "response_id",
        col("date").alias("feed_date"),
        size(listings).cast("bigint").alias("objects"),
        count_hazardous(listings).alias("hazardous"),
        coalesce(in_window, lit(False)).alias("in_window"),
    )


def validate_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the producer's all-or-nothing validation, reporting how many listings a malformed one causes it to drop."""
    validated = check_documents(
        parse_valid_documents(
            read_table(spark, data_dir, "feed_responses"), RAW_LISTING_SCHEMA
        )
    )
    return validated.select(
        "response_id", "listings", "broken", "with_nulls", "verdict"
    )


def check_documents(documents: DataFrame) -> DataFrame:
    """Validate documents of raw listings, adding ``listings``, ``broken`` and ``with_nulls`` counts and a ``verdict``.

    A listing is broken if the JSON path to any record field is missing; an explicit null leaf value is
    allowed. The verdict is 'drop' if any listing is broken, and otherwise 'publish' or 'empty'.
    """

    def count_listings(state):
        return size(
            F.filter("states", lambda listing_state: listing_state == state)
        ).cast("bigint")

    verdict = (
        when(col("listings") == 0, "empty")
        .when(col("broken") > 0, "drop")
        .otherwise("publish")
    )
    return (
        documents.withColumn("states", transform(flatten_listings(), _listing_state))
        .withColumn("listings", size("states").cast("bigint"))
        .withColumns(
            {"broken": count_listings("broken"), "with_nulls": count_listings("nulls")}
        )
        .withColumn("verdict", verdict)
        .drop("states")
    )


def _listing_state(listing: Column) -> Column:
    values = array(*extract_listing_values(listing).values())
    return when(exists(values, isnull), "broken").when(
        exists(values, is_variant_null), "nulls"
    )
