"""Parsing of feed documents: ``{"near_earth_objects": {date: [listing, ...]}}``.

A *listing* is one object under one date key. Its ``close_approach_data`` is an array of *entries*, and
the record uses the first one. All transformations here run in the scan stage, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    from_json,
    get,
    isnull,
    map_values,
    posexplode,
    size,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from closepass.functions.columns import evaluate_once
from closepass.functions.json_values import (
    CORRUPT_RECORD_COLUMN,
    STRICT_JSON_OPTIONS,
    parse_double_strict,
)
from closepass.schemas import MEASURES, QUOTED_MEASURES

_SUMMARY_FIELDS = "id: {text}, name: {text}, is_potentially_hazardous_asteroid: {flag}"
_DETAIL_FIELDS = """
    estimated_diameter: struct<
        kilometers: struct<estimated_diameter_min: {number}, estimated_diameter_max: {number}>>,
    close_approach_data: array<struct<
        close_approach_date: {text},
        relative_velocity: struct<kilometers_per_second: {text}>,
        miss_distance: struct<kilometers: {text}>>>"""

# Three listing schemas: typed, with all fields; summary, without the measures, which dominate parsing cost; and
# raw, with variant leaf fields, which preserve JSON types and distinguish an explicit null from a missing key.
TYPED_LISTING_SCHEMA = f"{_SUMMARY_FIELDS}, {_DETAIL_FIELDS}".format(
    text="string", number="double", flag="boolean"
)
SUMMARY_LISTING_SCHEMA = _SUMMARY_FIELDS.format(text="string", flag="boolean")
RAW_LISTING_SCHEMA = f"{_SUMMARY_FIELDS}, {_DETAIL_FIELDS}".format(
    text="variant", number="variant", flag="variant"
)


def request_succeeded() -> Column:
    """Check whether a request received a non-error HTTP status. Never null."""
    return expr("http_status IS NOT NULL AND http_status < 400")


def parse_documents(
    df: DataFrame, listing_schema: str = TYPED_LISTING_SCHEMA
) -> DataFrame:
    """Parse ``body``, adding ``readable`` (it is one complete JSON object) and ``by_date`` (its date map, if any).

    Values with the wrong JSON type become null; the rest of the document is preserved.
    """

    def parse(json_col):
        return from_json(
            json_col,
            f"struct<{_date_map_schema(listing_schema)}, {CORRUPT_RECORD_COLUMN}: string>",
            STRICT_JSON_OPTIONS,
        )

    # from_json is fast but drops the whole map if one array does not match the schema. The few documents it marks
    # as corrupt go through a variant, whose cast nulls only the mismatched part, and are then parsed again.
    sanitized = try_variant_get(
        try_parse_json("body"), "$", f"struct<{_date_map_schema(RAW_LISTING_SCHEMA)}>"
    )
    first_try = col("first_try")
    document = when(first_try[CORRUPT_RECORD_COLUMN].isNull(), first_try).otherwise(
        parse(to_json(sanitized))
    )
    return (
        df.withColumn("first_try", evaluate_once(parse("body")))
        .select(*df.columns, evaluate_once(document).alias("document"))
        .selectExpr(
            *df.columns,
            "document IS NOT NULL AS readable",
            "document.near_earth_objects AS by_date",
        )
    )


def parse_responses(
    responses_df: DataFrame, listing_schema: str = TYPED_LISTING_SCHEMA
) -> DataFrame:
    """Add ``by_date`` and ``failure``: 'network_error', 'http_error', 'unreadable', or null on success."""
    parsed_df = parse_documents(
        responses_df.withColumn("body", when(request_succeeded(), col("body"))),
        listing_schema,
    )
    failure = (
        when(isnull("http_status"), "network_error")
        .when(~request_succeeded(), "http_error")
        .when(~col("readable"), "unreadable")
    )
    return parsed_df.withColumn("failure", failure).drop("readable", "body")


def parse_valid_documents(
    responses_df: DataFrame, listing_schema: str = TYPED_LISTING_SCHEMA
) -> DataFrame:
    """Parse responses, keeping only successful, well-formed ones. An error response can contain a stale feed."""
    return (
        parse_documents(responses_df.where(request_succeeded()), listing_schema)
        .where("readable")
        .drop("readable", "body")
    )


def flatten_listings() -> Column:
    """Flatten a parsed document's listings across all date keys into one non-null array."""
    return coalesce(flatten(array_compact(map_values("by_date"))), array())


def count_hazardous(listings: Column) -> Column:
    """Count the listings in an array that are flagged as potentially hazardous."""
    return size(
        F.filter(listings["is_potentially_hazardous_asteroid"], lambda flag: flag)
    ).cast("bigint")


def explode_dates(documents_df: DataFrame) -> DataFrame:
    """Return one row per date key, with the key as ``date`` and its array as ``listings``."""
    return documents_df.select("*", explode("by_date").alias("date", "listings")).drop(
        "by_date"
    )


def explode_listings(documents_df: DataFrame) -> DataFrame:
    """Return one row per ``listing``, with its date key, list_position, source_id and name. Duplicates are kept."""
    return (
        explode_dates(documents_df)
        .select("*", posexplode("listings").alias("list_position", "listing"))
        .selectExpr(
            "* EXCEPT (listings)", "listing.id AS source_id", "listing.name AS name"
        )
    )


def extract_listing_records(
    documents_df: DataFrame, measure_type: str = "float"
) -> DataFrame:
    """Return one row per listing, with the document's columns, list_position, source_id and the record fields."""
    values = extract_listing_values(col("listing"))
    record = {
        field: as_record_field(field, value, measure_type)
        for field, value in values.items()
    }
    return explode_listings(documents_df).withColumns(record).drop("listing")


def extract_listing_values(listing: Column) -> dict[str, Column]:
    """Extract a listing's values, keyed by record field. A missing nested field yields SQL null."""
    diameter = listing["estimated_diameter"]["kilometers"]
    return {
        "name": listing["name"],
        "estimated_diameter_min": diameter["estimated_diameter_min"],
        "estimated_diameter_max": diameter["estimated_diameter_max"],
        "is_potentially_hazardous": listing["is_potentially_hazardous_asteroid"],
        **extract_approach_values(get(listing["close_approach_data"], 0)),
    }


def extract_approach_values(entry: Column) -> dict[str, Column]:
    """Extract an approach entry's values, keyed by record field."""
    return {
        "close_approach_date": entry["close_approach_date"],
        "relative_velocity": entry["relative_velocity"]["kilometers_per_second"],
        "miss_distance": entry["miss_distance"]["kilometers"],
    }


def as_record_field(field: str, value: Column, measure_type: str) -> Column:
    """Convert a value from a typed listing to the data type of the given record field."""
    if field in QUOTED_MEASURES:
        value = parse_double_strict(value)
    return value.cast(measure_type) if field in MEASURES else value


def _date_map_schema(listing_schema: str) -> str:
    return f"near_earth_objects: map<string, array<struct<{listing_schema}>>>"
