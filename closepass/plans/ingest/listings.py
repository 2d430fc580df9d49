"""Extract full-precision records directly from raw responses, without dropping any listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    array_position,
    posexplode,
    struct,
    transform,
)

from closepass.formats.feed import (
    as_record_field,
    extract_approach_values,
    explode_listings,
    parse_valid_documents,
    extract_listing_records,
)
from closepass.functions.columns import all_not_null
from closepass.functions.measures import valid_measure
from closepass.operators.selection import latest_per_key
from closepass.schemas import APPROACH_KEY, LISTING_ORDER, RECORD_FIELDS
from closepass.sources.dataset import read_table
from closepass.sources.scratch import cached
from closepass.sources.tables import Output


def flatten_feed_objects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten responses to one record per listing, rejecting individual records rather than whole responses.

    Complete records are written to the ``listings`` table and the rest to ``incomplete_listings``. Each row
    includes its source response id and list position.
    """
    documents = parse_valid_documents(read_table(spark, data_dir, "feed_responses"))
    records = (
        extract_listing_records(documents, measure_type="double")
        .select("response_id", "list_position", "source_id", *RECORD_FIELDS)
        .withColumn("complete", all_not_null(RECORD_FIELDS))
    )
    tables = Output(spark, output)
    with cached(records):
        complete = tables.store("listings", records.where("complete"))
        incomplete = tables.store("incomplete_listings", records.where("NOT complete"))
    return complete.unionByName(incomplete)


def all_approach_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all approach entries of the latest listing per object and date, and flag the closest.

    A flattened record keeps only the first entry, which is not necessarily the closest.
    """
    listings = explode_listings(
        parse_valid_documents(read_table(spark, data_dir, "feed_responses"))
    ).select(*APPROACH_KEY, *LISTING_ORDER, "listing.close_approach_data")
    distances = transform("entries.miss_distance", valid_measure)
    return (
        latest_per_key(listings.where("name IS NOT NULL"), APPROACH_KEY, LISTING_ORDER)
        .withColumn("entries", transform("close_approach_data", _typed_entry))
        .withColumn(
            "closest_position", array_position(distances, array_min(distances)) - 1
        )
        .select(
            *APPROACH_KEY,
            "closest_position",
            posexplode("entries").alias("entry_position", "entry")
        )
        .selectExpr(
            *APPROACH_KEY,
            "entry_position",
            "entry.*",
            "entry_position <=> closest_position AS is_closest"
        )
    )


def _typed_entry(entry: Column) -> Column:
    values = extract_approach_values(entry).items()
    return struct(
        *(
            as_record_field(field, value, "double").alias(field)
            for field, value in values
        )
    )
