"""Tests for JSON parsing and serialization. The malformed payloads are synthetic."""

import json
import math

import pytest
from pyspark.sql.functions import col, isnotnull

from closepass.formats.feed import (
    SUMMARY_LISTING_SCHEMA,
    RAW_LISTING_SCHEMA,
    TYPED_LISTING_SCHEMA,
    extract_listing_records,
    parse_documents,
    parse_responses,
)
from closepass.formats.messages import (
    coalesce_record_fields,
    extract_flat_record,
    parse_messages,
)
from closepass.functions.json_values import is_json_object
from closepass.plans.ingest.producer import build_outgoing_messages
from closepass.schemas import RECORD_FIELDS, TABLE_SCHEMAS
from tests.awkward import NON_OBJECT_PAYLOADS
from tests.builders import (
    feed_document,
    approach_entry,
    feed_from_records,
    labelled_record,
    listing,
    record,
    response,
)

SAMPLE_RECORD = record()


def create_bodies_df(spark, *bodies):
    return spark.createDataFrame([(body,) for body in bodies], "body string")


def read_messages(spark, columns, *values):
    raw_rows = [
        (
            (
                value
                if value is None or isinstance(value, bytes)
                else json.dumps(value).encode()
            ),
        )
        for value in values
    ]
    parsed_df = parse_messages(spark.createDataFrame(raw_rows, "value binary"))
    return [row.asDict() for row in parsed_df.select(*columns).collect()]


def read_listings(spark, body):
    records_df = extract_listing_records(parse_documents(create_bodies_df(spark, body)))
    return [row.asDict() for row in records_df.select(*RECORD_FIELDS).collect()]


def test_listing_round_trips_through_labelled_message_with_float32_precision(spark):
    source_record = record(
        'Øst "1"\n',
        low=0.0173362426,
        speed="8.7240830597",
        distance="7580603.623832072",
        flag=None,
    )
    responses_df = spark.createDataFrame(
        [response(1, feed_from_records(source_record))], TABLE_SCHEMAS["feed_responses"]
    )
    value = (
        build_outgoing_messages(parse_responses(responses_df, RAW_LISTING_SCHEMA))
        .first()
        .value
    )

    published = json.loads(value)
    assert published == labelled_record(source_record, id=published["id"])
    float32_values = {
        "low": 0.017336241900920868,
        "speed": 8.724082946777344,
        "distance": 7580603.5,
    }
    assert read_messages(spark, coalesce_record_fields(), bytes(value)) == [
        record('Øst "1"\n', flag=None, **float32_values)
    ]


def test_record_uses_first_approach_even_if_another_is_closer(spark):
    entries = [
        approach_entry(SAMPLE_RECORD),
        approach_entry(record(day="2024-02-09", distance=1.0)),
    ]
    assert read_listings(
        spark,
        feed_document(
            {
                SAMPLE_RECORD["date"]: [
                    listing(SAMPLE_RECORD, close_approach_data=entries)
                ]
            }
        ),
    ) == [SAMPLE_RECORD]


def test_malformed_element_does_not_affect_rest_of_document(spark):
    body = feed_document(
        {
            "2024-02-09": "oops",
            SAMPLE_RECORD["date"]: [
                5,
                listing(record(size="0.25")),
                listing(SAMPLE_RECORD),
            ],
        }
    )
    assert read_listings(spark, body) == [
        {**dict.fromkeys(SAMPLE_RECORD), "date": SAMPLE_RECORD["date"]},
        record(size=None),
        SAMPLE_RECORD,
    ]


@pytest.mark.parametrize(
    "layout",
    [TYPED_LISTING_SCHEMA, SUMMARY_LISTING_SCHEMA, RAW_LISTING_SCHEMA],
    ids=["typed", "outline", "raw"],
)
def test_truncated_document_is_unreadable(spark, layout):
    full_body = feed_from_records(SAMPLE_RECORD, record(size="n/a"))
    bodies = [
        None,
        *NON_OBJECT_PAYLOADS,
        *(full_body[:length] for length in range(len(full_body) + 1)),
    ]
    parsed_df = parse_documents(create_bodies_df(spark, *bodies), layout)
    accepted_df = parsed_df.where(
        col("readable") | is_json_object("body") | isnotnull("by_date")
    )
    assert accepted_df.select("body", "readable", is_json_object("body")).collect() == [
        (full_body, True, True)
    ]


def test_truncated_message_is_unreadable(spark):
    payload = json.dumps(
        labelled_record(record("Ø", flag="yes"), **SAMPLE_RECORD), ensure_ascii=False
    ).encode()
    values = [
        None,
        b"\x80\xc0",
        *map(str.encode, NON_OBJECT_PAYLOADS),
        *(payload[:length] for length in range(len(payload))),
    ]
    assert read_messages(spark, ["message"], *values) == [{"message": None}] * len(
        values
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    values = [
        record(speed="8.5"),
        record(flag="true"),
        record(distance="NaN"),
        record(size=1e39),
        record(low=1),
    ]
    assert read_messages(spark, extract_flat_record(), *values) == [
        record(speed=None),
        record(flag=None),
        record(distance=None),
        record(size=math.inf),
        record(low=1.0),
    ]


def test_keys_are_case_sensitive(spark):
    uppercase_record = {key.upper(): value for key, value in SAMPLE_RECORD.items()}
    assert (
        read_messages(
            spark,
            extract_flat_record(),
            uppercase_record,
            labelled_record(SAMPLE_RECORD),
        )
        == [dict.fromkeys(SAMPLE_RECORD)] * 2
    )


def test_falls_back_to_labelled_field_only_when_flat_field_is_null(spark):
    mixed_record = labelled_record(
        record("labelled", speed=1.0, distance=2.0),
        **record("flat", speed="fast", distance=4.0)
    )
    assert read_messages(spark, coalesce_record_fields(), mixed_record) == [
        record("flat", speed=1.0, distance=4.0)
    ]


def test_only_strict_decimal_strings_parse_as_numbers(spark):
    texts = [
        "-1.5e2",
        "7",
        "n/a",
        "8,5",
        " 8",
        "8\n",
        "+8",
        ".5",
        "8.",
        "8d",
        "NaN",
        "Infinity",
        "٨",
    ]
    parsed_rows = read_messages(
        spark,
        coalesce_record_fields(),
        *(labelled_record(record(speed=text)) for text in texts)
    )
    assert [row["relative_velocity"] for row in parsed_rows] == [
        -150.0,
        7.0,
        *[None] * 11,
    ]
