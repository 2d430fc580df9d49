"""Lenient fallback parsing for messages that strict parsing leaves incomplete."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    map_filter,
    map_values,
    posexplode,
    struct,
    transform,
    translate,
    try_parse_json,
    when,
)

from closepass.formats.messages import (
    DIAMETER_BOUNDS,
    LABELS,
    coalesce_record_fields,
    message_text,
    deduplicate_messages,
    parse_messages,
)
from closepass.functions.columns import all_not_null
from closepass.functions.json_values import parse_double_strict, json_number, json_text
from closepass.schemas import POSITION_KEY, RECORD_FIELDS, RECORD_TYPES
from closepass.sources.dataset import read_table
from closepass.sources.scratch import materialize
from closepass.sources.tables import Output

_JSON_OBJECT_TYPE = "map<string, variant>"


def salvage_rejected_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover records from messages with quoted values, decimal commas, miscased keys or array batches.

    Complete records are appended idempotently to the ``salvaged`` table. Messages that yield no complete
    record are quarantined unmodified in ``unsalvageable``.
    """
    deliveries = read_table(spark, data_dir, "topic_messages")
    rejected = deduplicate_messages(
        parse_messages(deliveries)
        .where(~all_not_null(coalesce_record_fields()))
        .drop("message")
    )
    reparsed = materialize(
        rejected.withColumn("candidates", _parse_records_lenient(message_text()))
    )

    def is_complete(record):
        return all_not_null(record[field] for field in RECORD_FIELDS)

    recovered = (
        reparsed.select(
            *POSITION_KEY, posexplode("candidates").alias("element", "record")
        )
        .where(is_complete(col("record")))
        .select(*POSITION_KEY, "element", "record.*")
    )
    tables = Output(spark, output)
    salvaged_table = tables.table("salvaged", recovered.schema)
    salvaged_table.append(
        recovered.join(salvaged_table.read(), [*POSITION_KEY, "element"], "left_anti")
    )
    unrecoverable = reparsed.where(~exists("candidates", is_complete)).select(
        *deliveries.columns
    )
    tables.table("unsalvageable", deliveries.schema).replace(unrecoverable)
    return salvaged_table.read()


def _parse_records_lenient(text: Column) -> Column:
    """Parse a JSON object, or each element of a JSON array, into an array of possibly incomplete records."""
    value = try_parse_json(text)
    objects = coalesce(
        value.try_cast(f"array<{_JSON_OBJECT_TYPE}>"),
        array(value.try_cast(_JSON_OBJECT_TYPE)),
    )
    return transform(
        objects,
        lambda json_map: struct(
            *(_parse_field_lenient(json_map, field) for field in RECORD_FIELDS)
        ),
    )


def _parse_field_lenient(json_map: Column, field: str) -> Column:
    """Return the first parseable value of ``field``, matching keys from either message format case-insensitively."""
    values = _values_for_keys(json_map, field, LABELS.get(field, field))
    if field in DIAMETER_BOUNDS:
        ranges = _values_for_keys(json_map, LABELS["diameter"])
        bounds = transform(
            ranges,
            lambda x: _values_for_keys(
                x.try_cast(_JSON_OBJECT_TYPE), DIAMETER_BOUNDS[field]
            ),
        )
        values = concat(values, flatten(array_compact(bounds)))
    parser = {
        "string": json_text,
        "float": _parse_number_lenient,
        "boolean": _parse_flag_lenient,
    }[RECORD_TYPES[field]]
    return get(array_compact(transform(values, parser)), 0).alias(field)


def _values_for_keys(json_map: Column, *keys: str) -> Column:
    def matches_key(key, _):
        # Unlike lower(), this leaves non-ASCII letters such as the Kelvin sign unchanged.
        return translate(key, string.ascii_uppercase, string.ascii_lowercase).isin(
            *map(str.lower, keys)
        )

    return map_values(map_filter(json_map, matches_key))


def _parse_number_lenient(value: Column) -> Column:
    return coalesce(
        json_number(value), parse_double_strict(translate(json_text(value), ",", "."))
    ).cast("float")


def _parse_flag_lenient(value: Column) -> Column:
    text = value.cast("string")
    return when(text.isin("true", "false"), text == "true")
