"""Parsing and serialization of topic messages: UTF-8 JSON objects in one of two formats.

The *flat* format uses record field names as keys and JSON numbers for measures. The *labelled* format
uses display labels, nests the two diameters, and encodes velocity and distance as decimal strings.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    octet_length,
    struct,
    to_json,
    when,
)

from closepass.functions.columns import ColumnOrName, evaluate_once
from closepass.functions.json_values import (
    CORRUPT_RECORD_COLUMN,
    STRICT_JSON_OPTIONS,
    parse_double_strict,
    is_json_object,
    decode_utf8,
)
from closepass.operators.copies import deduplicate_by_key
from closepass.schemas import (
    MEASURES,
    POSITION_KEY,
    QUOTED_MEASURES,
    RECORD_FIELDS,
    RECORD_TYPES,
)

# JSON keys of the labelled format. The diameter is a nested object whose keys are given by DIAMETER_BOUNDS.
LABELS = {
    "date": "Date",
    "name": "Name",
    "diameter": "Estimated Diameter (km)",
    "is_potentially_hazardous": "Is Potentially Hazardous",
    "close_approach_date": "Close Approach Date",
    "relative_velocity": "Relative Velocity (km/s)",
    "miss_distance": "Miss Distance (km)",
}
DIAMETER_BOUNDS = {"estimated_diameter_min": "min", "estimated_diameter_max": "max"}

_FLAT_TYPES = {**RECORD_TYPES, **dict.fromkeys(MEASURES, "double")}
_LABELLED_TYPES = {
    **RECORD_TYPES,
    **dict.fromkeys(QUOTED_MEASURES, "string"),
    "diameter": "struct<min: double, max: double>",
}


def message_text() -> Column:
    return decode_utf8(col("value"))


def message_bytes() -> Column:
    return octet_length("value").cast("bigint")


def parse_messages(
    deliveries_df: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Add a ``message`` struct with the ids and ``fields`` of both formats, or null if the value is malformed."""
    labelled_fields = [
        "diameter" if field in DIAMETER_BOUNDS else field for field in fields
    ]
    field_specs = {
        "message_id": ("id", "string"),
        "source_id": ("ID", "string"),
        **{f"flat_{field}": (field, _FLAT_TYPES[field]) for field in fields},
        **{
            f"labelled_{field}": (LABELS[field], _LABELLED_TYPES[field])
            for field in labelled_fields
        },
        CORRUPT_RECORD_COLUMN: (CORRUPT_RECORD_COLUMN, "string"),
    }
    json_schema = ", ".join(
        f"`{key}` {data_type}" for key, data_type in field_specs.values()
    )
    renamed_schema = ", ".join(
        f"{name}: {data_type}" for name, (_, data_type) in field_specs.items()
    )
    # Keys such as id and ID would collide as case-insensitive column names; the cast renames them by position.
    parsed = from_json(message_text(), json_schema, STRICT_JSON_OPTIONS).cast(
        f"struct<{renamed_schema}>"
    )
    # A corrupt record means either a field type mismatch or malformed JSON. Only those few values are reparsed.
    is_parseable = col("message")[CORRUPT_RECORD_COLUMN].isNull() | is_json_object(
        message_text()
    )
    return deliveries_df.withColumn("message", evaluate_once(parsed)).withColumn(
        "message", when(is_parseable, col("message"))
    )


def flat_field(field: str) -> Column:
    """Return a record field from a parsed message in the flat format."""
    return col(f"message.flat_{field}")


def get_labelled_value(field: str) -> Column:
    """Return the raw value under a field's label in a parsed message. Quoted measures remain strings."""
    if field in DIAMETER_BOUNDS:
        return col(f"message.labelled_diameter.{DIAMETER_BOUNDS[field]}")
    return col(f"message.labelled_{field}")


def labelled_field(field: str) -> Column:
    """Return a record field from a parsed message in the labelled format, with quoted measures as doubles."""
    return (
        parse_double_strict(get_labelled_value(field))
        if field in QUOTED_MEASURES
        else get_labelled_value(field)
    )


def extract_flat_record() -> list[Column]:
    """Extract the record columns from a parsed message using only its flat keys."""
    return [
        flat_field(field).cast(data_type).alias(field)
        for field, data_type in RECORD_TYPES.items()
    ]


def coalesce_record_fields(
    fields: Sequence[str] = RECORD_FIELDS, measure_type: str = "float"
) -> list[Column]:
    """Extract the record columns from a parsed message, preferring flat keys and falling back to labels."""
    values = {
        field: coalesce(flat_field(field), labelled_field(field)) for field in fields
    }
    return [
        (value.cast(measure_type) if field in MEASURES else value).alias(field)
        for field, value in values.items()
    ]


def parse_delivery_records(
    deliveries_df: DataFrame,
    fields: Sequence[str] = RECORD_FIELDS,
    measure_type: str = "float",
) -> DataFrame:
    """Return each delivery's position, sent_at and ``fields`` from either format. Malformed values yield nulls."""
    parsed_df = parse_messages(deliveries_df, fields)
    return parsed_df.select(
        *POSITION_KEY, "sent_at", *coalesce_record_fields(fields, measure_type)
    )


def deduplicate_messages(deliveries_df: DataFrame) -> DataFrame:
    """Drop redelivered messages, no matter how late they arrive.

    Apply this after parsing, so that parsed fields are shuffled instead of raw payloads. In streaming, the state
    holds only the partition and offset of each message.
    """
    return deduplicate_by_key(deliveries_df, POSITION_KEY)


def to_json_message(*columns: ColumnOrName) -> Column:
    """Serialize the columns as a JSON message value, keyed by column name. Null fields are included."""
    return (
        to_json(struct(*columns), {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("value")
    )


def to_labelled_message(record: Mapping[str, Column], message_id: Column) -> Column:
    """Serialize a record as a message value in the labelled format."""
    diameter = struct(
        *(record[field].alias(bound) for field, bound in DIAMETER_BOUNDS.items())
    )
    values = {**record, "diameter": diameter}
    labelled_columns = [values[field].alias(label) for field, label in LABELS.items()]
    return to_json_message(message_id.alias("id"), *labelled_columns)
