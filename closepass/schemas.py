"""The record schema shared by all pipeline stages, and the input table schemas."""

RECORD_TYPES = {
    "date": "string",
    "name": "string",
    "estimated_diameter_min": "float",
    "estimated_diameter_max": "float",
    "is_potentially_hazardous": "boolean",
    "close_approach_date": "string",
    "relative_velocity": "float",
    "miss_distance": "float",
}
RECORD_FIELDS = tuple(RECORD_TYPES)
RECORD_SCHEMA = ", ".join(
    f"{field} {data_type}" for field, data_type in RECORD_TYPES.items()
)

MEASURES = tuple(
    field for field, data_type in RECORD_TYPES.items() if data_type == "float"
)
HAZARD_FLAG = "is_potentially_hazardous"

# Measures that the feed and the labelled messages encode as decimal strings.
QUOTED_MEASURES = ("relative_velocity", "miss_distance")

# Size, velocity and distance: the measures used to compare approaches.
PROFILE_MEASURES = ("estimated_diameter_max", "relative_velocity", "miss_distance")

# An approach is keyed by object name and date; the other six fields are its attributes.
APPROACH_KEY = ("name", "date")
APPROACH_VALUES = tuple(field for field in RECORD_FIELDS if field not in APPROACH_KEY)

# Partition and offset uniquely identify a message, even across redeliveries.
POSITION_KEY = ("partition_id", "msg_offset")
POSITION_SCHEMA = "partition_id bigint, msg_offset bigint"

# Sort keys that define recency at each stage. Each is a total order, so results never depend on row order.
RESPONSE_ORDER = ("fetched_at", "response_id")
LISTING_ORDER = (*RESPONSE_ORDER, "list_position")
MESSAGE_ORDER = ("sent_at", *POSITION_KEY)
COMMIT_ORDER = ("committed_at", "commit_id")
STORED_ORDER = ("written_at", "id")

TABLE_SCHEMAS = {
    "feed_runs": (
        "run_id bigint, feed_id bigint, execution_ts timestamp_ntz, run_type string, "
        "started_at timestamp_ntz, api_key_set boolean"
    ),
    "feed_responses": (
        "response_id bigint, run_id bigint, feed_id bigint, start_date date, end_date date, "
        "fetched_at timestamp_ntz, http_status int, error_text string, body string"
    ),
    "topic_messages": f"{POSITION_SCHEMA}, sent_at timestamp_ntz, value binary",
    "offset_commits": "commit_id bigint, partition_id bigint, next_offset bigint, committed_at timestamp_ntz",
    "stored_approaches": f"id string, {RECORD_SCHEMA}, written_at timestamp_ntz",
    "alert_rules": (
        "rule_id bigint, rule_name string, object_name string, hazardous_only boolean, "
        "min_diameter_km double, max_miss_km double, min_velocity_kms double, valid_from date, valid_to date"
    ),
}
