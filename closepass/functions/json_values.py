"""Strict JSON parsing: values of the wrong JSON type become null and are never coerced."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    lit,
    schema_of_variant,
    struct,
    try_validate_utf8,
    when,
)

from closepass.functions.columns import ColumnOrName

CORRUPT_RECORD_COLUMN = "_fault"

# Accept standard JSON only. A schema's CORRUPT_RECORD_COLUMN is populated on malformed JSON or a type mismatch.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes to a string, returning null if they are not valid UTF-8."""
    return try_validate_utf8(raw_bytes.cast("string"))


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is one complete JSON object, without decoding its values. Never null."""
    parsed = from_json(text, f"{CORRUPT_RECORD_COLUMN} string", STRICT_JSON_OPTIONS)
    return parsed.eqNullSafe(
        struct(lit(None).cast("string").alias(CORRUPT_RECORD_COLUMN))
    )


def json_text(variant: Column) -> Column:
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def json_number(variant: Column) -> Column:
    return when(
        ~schema_of_variant(variant).isin("STRING", "BOOLEAN"),
        variant.try_cast("double"),
    )


def parse_double_strict(text: Column) -> Column:
    """Parse a string such as ``-8.5e3`` as a double. A plain cast would also accept padding, 'NaN' and '8d'."""
    return when(text.rlike(r"^-?\d+(\.\d+)?([eE][-+]?\d+)?\z"), text.try_cast("double"))
