"""Change data capture across a feed's overlapping windows: new, revised and withdrawn approaches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    inline,
    lit,
    size,
    struct,
    timestamp_add,
    try_element_at,
    when,
)

from closepass.formats.feed import (
    SUMMARY_LISTING_SCHEMA,
    parse_valid_documents,
    extract_listing_records,
    request_succeeded,
)
from closepass.formats.messages import to_json_message, message_text
from closepass.functions.dates import date_range
from closepass.operators.approaches import filter_valid_keys, with_month
from closepass.operators.joins import salted_join, exclude_known_ids
from closepass.operators.ordered import OrderedGroups, nearest
from closepass.operators.selection import latest_per_key
from closepass.schemas import (
    APPROACH_KEY,
    APPROACH_VALUES,
    LISTING_ORDER,
    RECORD_FIELDS,
    RESPONSE_ORDER,
)
from closepass.sources.dataset import read_table
from closepass.sources.outbox import Outbox
from closepass.sources.scratch import materialize
from closepass.sources.tables import Output
from closepass.sources.topics import open_topic

_FEED_APPROACH_KEY = ("feed_id", *APPROACH_KEY)


def publish_changes_only(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Publish only listings that are new to their feed or have changed, and return the topic's records.

    Overlapping windows list an approach about eight times, nearly always unchanged. The ``last_listings`` table
    stores each approach's latest listing and revision, and later runs compare only newer listings against it.
    Late-arriving listings older than the stored one are stale and are not published.
    """
    tables = Output(spark, output, topic)
    target_topic = open_topic(spark, topic or tables.path("changes_topic"))
    processed_ids = tables.table("compared_responses", "response_id bigint")
    responses = exclude_known_ids(
        read_table(spark, data_dir, "feed_responses"),
        processed_ids.read(),
        "response_id",
    )
    listings = with_month(_keyed_listings(responses).drop("end_date"))
    state_schema = listings.selectExpr(
        "* EXCEPT (month)", "1 AS revision", "month"
    ).schema
    state_table = tables.table("last_listings", state_schema, "month")

    def merge_latest(existing, updates):
        return latest_per_key(
            existing.unionByName(updates), _FEED_APPROACH_KEY, LISTING_ORDER
        )

    def upsert_state(rows, batch):
        state_table.merge(rows.select(*state_schema.names), merge_latest, batch)

    outbox = Outbox(
        spark, tables.path("_outbox/changes"), target_topic, upsert_state
    ).resume()
    revisions = _incremental_revisions(
        listings, state_table.read(state_table.partitions_of(listings))
    )
    message_schema = revisions.select(
        "feed_id", *RECORD_FIELDS, "revision", "change_type", "response_id"
    ).schema
    value = when(col("change_type").isNotNull(), to_json_message(*message_schema.names))
    sent_at = timestamp_add("MICROSECOND", "list_position", "fetched_at")
    outbox.send(
        revisions.select(
            *state_schema.names, sent_at.alias("sent_at"), value.alias("value")
        )
    )
    processed_ids.append(responses.select("response_id"))
    return target_topic.read().select(
        inline(array(from_json(message_text(), message_schema)))
    )


def listing_revisions(responses: DataFrame) -> DataFrame:
    """Return every listing with a valid key, along with its approach's ``revision`` number within the feed.

    ``change_type`` is 'new' for the first listing, 'revised' if it differs from the previous one, and otherwise null.
    """
    return _with_revision_numbers(_keyed_listings(responses))


def _keyed_listings(responses: DataFrame) -> DataFrame:
    records = filter_valid_keys(
        extract_listing_records(parse_valid_documents(responses), measure_type="double")
    )
    return materialize(
        records.select("feed_id", "end_date", *RECORD_FIELDS, *LISTING_ORDER)
    )


def _with_revision_numbers(listings: DataFrame) -> DataFrame:
    groups = OrderedGroups.sampled(listings, _FEED_APPROACH_KEY, LISTING_ORDER)
    change_type = when(
        col("changed"), when(col("run") == 1, "new").otherwise("revised")
    )
    return groups.number_runs(listings, APPROACH_VALUES).select(
        *listings.columns,
        col("run").cast("int").alias("revision"),
        change_type.alias("change_type")
    )


def _incremental_revisions(listings: DataFrame, last_listings: DataFrame) -> DataFrame:
    """Return listings newer than their approach's row in ``last_listings``, continuing its revision numbering."""
    sort_key = struct(*LISTING_ORDER)
    state_cols = {"last_order": sort_key, "last_revision": col("revision")}
    is_newer = coalesce(sort_key > col("last_order"), lit(True))
    state = last_listings.withColumns(state_cols).drop("revision")
    newer = salted_join(
        listings,
        state.select(*_FEED_APPROACH_KEY, *state_cols),
        _FEED_APPROACH_KEY,
        "left",
    ).where(is_newer)
    numbered = _with_revision_numbers(newer.unionByName(state)).where(is_newer)
    return numbered.withColumn(
        "revision", expr("revision + coalesce(last_revision - 1, 0)")
    )


def sync_feed_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Treat each response as a snapshot of its window, and soft-delete the approaches that a feed has withdrawn.

    An approach is withdrawn by the first snapshot covering its date after the last snapshot that listed it.
    Failed requests and responses with no dates are ignored, as they do not show that an approach was removed.
    """
    responses = read_table(spark, data_dir, "feed_responses").where(request_succeeded())
    snapshots = parse_valid_documents(responses, SUMMARY_LISTING_SCHEMA).where(
        size("by_date") > 0
    )
    snapshot_days = _covered_days(snapshots).select(
        "feed_id",
        "date",
        *RESPONSE_ORDER,
        try_element_at("by_date", "date")["name"].alias("names")
    )
    groups = OrderedGroups.sampled(
        _covered_days(responses), ["feed_id", "date"], RESPONSE_ORDER
    )
    listings = groups.after(
        snapshot_days, withdrawn_in=(nearest, "response_id")
    ).select(
        "feed_id",
        explode(array_compact("names")).alias("name"),
        "date",
        *RESPONSE_ORDER,
        "withdrawn_in"
    )
    status = latest_per_key(listings, _FEED_APPROACH_KEY, RESPONSE_ORDER).selectExpr(
        *_FEED_APPROACH_KEY,
        "response_id AS last_listed_in",
        "withdrawn_in",
        "withdrawn_in IS NULL AS active"
    )
    return Output(spark, output).store("feed_approaches", status)


def _covered_days(responses: DataFrame) -> DataFrame:
    dates = date_range("start_date", "end_date").cast("array<string>")
    return responses.withColumn("date", explode(dates))
