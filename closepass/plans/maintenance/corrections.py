"""Correct the stored table, using the raw feed responses as the source of truth."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col

from closepass.formats.feed import parse_valid_documents, extract_listing_records
from closepass.functions.columns import all_not_null
from closepass.functions.dates import real_day
from closepass.functions.text import stable_id
from closepass.operators.approaches import with_month
from closepass.operators.joins import prefilter
from closepass.operators.ordered import OrderedGroups, nearest
from closepass.operators.selection import latest_per_key
from closepass.plans.maintenance.working_copy import sync_working_copy
from closepass.schemas import (
    APPROACH_KEY,
    LISTING_ORDER,
    QUOTED_MEASURES,
    RECORD_FIELDS,
)
from closepass.sources.dataset import read_table
from closepass.sources.scratch import cached, materialize


def reload_date_range(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date = date(2024, 2, 1),
    last_day: date = date(2024, 2, 29),
) -> DataFrame:
    """Rebuild a date range from the raw responses, leaving all other dates unchanged.

    Each reloaded date gets the latest listing per object. Dates that appear in no valid response keep their
    existing rows. Only month partitions in the range are rewritten. ``kept_id`` is null for reloaded rows.
    """
    if first_day > last_day:
        raise ValueError(f"The range from {first_day} to {last_day} is reversed")
    listings = (
        extract_listing_records(
            parse_valid_documents(read_table(spark, data_dir, "feed_responses"))
        )
        .where(col("name").isNotNull() & real_day("date").between(first_day, last_day))
        .select(*RECORD_FIELDS, *LISTING_ORDER)
    )
    reloaded = latest_per_key(listings, APPROACH_KEY, LISTING_ORDER).select(
        stable_id("date", "name").alias("id"),
        *RECORD_FIELDS,
        col("fetched_at").alias("written_at"),
        col("response_id").alias("reloaded_from"),
    )

    def replace_dates(rows, new_rows):
        reloaded_dates = broadcast(new_rows.select("date").distinct())
        return rows.join(reloaded_dates, "date", "left_anti").unionByName(
            new_rows, allowMissingColumns=True
        )

    table = sync_working_copy(spark, data_dir, output)
    with cached(with_month(reloaded)) as changes:
        table.merge(changes, replace_dates)
    return table.read().selectExpr(
        "if(reloaded_from IS NULL, id, NULL) AS kept_id", *RECORD_FIELDS
    )


def repair_missing_measures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill null velocities and distances from the latest feed listing as of each row's write time.

    Non-null values are never overwritten. Returns the current state of the rows that had missing measures.
    """
    needs_repair = all_not_null(APPROACH_KEY) & ~all_not_null(QUOTED_MEASURES)
    is_affected = needs_repair | col("repaired_from").isNotNull()

    def apply_repairs(rows, changes):
        return rows.where(~needs_repair).unionByName(changes)

    table = sync_working_copy(spark, data_dir, output)
    listings = extract_listing_records(
        parse_valid_documents(read_table(spark, data_dir, "feed_responses"))
    )
    # Finding these rows requires a full table scan, so materialize them once for the lookup and the report.
    affected = materialize(table.read().where(is_affected))
    with cached(fill_from_listings(affected.where(needs_repair), listings)) as repaired:
        table.merge(repaired, apply_repairs)
        report = apply_repairs(affected, repaired).where(is_affected)
        return materialize(
            report.selectExpr(
                "id", *QUOTED_MEASURES, "repaired_from AS donor_response_id"
            )
        )


def fill_from_listings(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Fill missing measures with an as-of join to the latest listing at or before each row's write time.

    Rows and listings are unioned into one timeline per approach and scanned once. This avoids a
    many-to-many join, which would be expensive for skewed keys.
    """
    order_columns = ["at", "is_row", "response_id", "list_position", "id"]
    listing_events = prefilter(
        listings.dropna(subset=list(APPROACH_KEY)), rows, APPROACH_KEY
    ).selectExpr(
        *APPROACH_KEY,
        "fetched_at AS at",
        "false AS is_row",
        "response_id",
        "list_position",
        f"struct(response_id, {', '.join(QUOTED_MEASURES)}) AS offer",
    )
    row_events = rows.selectExpr(
        *APPROACH_KEY, "written_at AS at", "true AS is_row", "id", "struct(*) AS stored"
    )
    timeline = materialize(
        listing_events.unionByName(row_events, allowMissingColumns=True).fillna(
            {"response_id": 0, "list_position": 0, "id": ""}
        )
    )
    matched = OrderedGroups.sampled(timeline, APPROACH_KEY, order_columns).before(
        timeline, donor=(nearest, "offer")
    )
    filled_measures = {
        measure: coalesce(measure, f"donor.{measure}") for measure in QUOTED_MEASURES
    }
    return (
        matched.where("is_row")
        .select("stored.*", "donor")
        .withColumns({**filled_measures, "repaired_from": col("donor.response_id")})
        .drop("donor")
    )
