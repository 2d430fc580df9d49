"""The malformed messages in these tests are synthetic."""

from closepass.plans.ingest.salvage import salvage_rejected_messages
from closepass.schemas import HAZARD_FLAG, MEASURES, RECORD_FIELDS
from closepass.sources.tables import Table
from tests import by_hand
from tests.builders import labelled_record, message, record
from tests.compare import assert_same_rows

COMPLETE_RECORD = tuple(record().values())


def transform_keys(value, key_func):
    if not isinstance(value, dict):
        return value
    return {
        key_func(key): transform_keys(child, key_func) for key, child in value.items()
    }


def reference_lenient_field(candidate, field):
    for paths in (by_hand.FLAT_PATHS, by_hand.LABELLED_PATHS):
        value = by_hand.follow(
            transform_keys(candidate, str.lower), map(str.lower, paths[field])
        )
        if isinstance(value, str) and field in MEASURES:
            value = by_hand.parse_decimal(value.replace(",", "."))
        if isinstance(value, str) and field == HAZARD_FLAG:
            value = {"true": True, "false": False}.get(value)
        if (value := by_hand.coerce_field(field, value)) is not None:
            return value
    return None


def test_recovered_records_match_lenient_reference_parser(spark, sample_dir):
    expected = []
    for position, payload in by_hand.messages(sample_dir).items():
        if None in by_hand.either_record(payload):
            value = by_hand.parse_json(payload)
            for element_index, candidate in enumerate(
                value if isinstance(value, list) else [value]
            ):
                fields = by_hand.round_to_float32(
                    reference_lenient_field(candidate, field) for field in RECORD_FIELDS
                )
                expected += (
                    [] if None in fields else [(*position, element_index, *fields)]
                )
    assert_same_rows(salvage_rejected_messages(spark, sample_dir), expected)


def test_salvage_is_idempotent_and_quarantines_unrecoverable_messages(
    spark, data, output
):
    recoverable = [
        record(speed="8,5", flag="false", low="1.25e-1"),
        transform_keys(labelled_record(record()), str.upper),
        [5, labelled_record(record(size="0.25")), record(name=None), record()],
    ]
    unrecoverable = [
        record(speed="8,5,0"),
        record(flag="False"),
        record(flag=0),
        record(size=True),
        [],
        None,
        b'{"a',
    ]
    deliveries = [
        message(offset, value)
        for offset, value in enumerate([*recoverable, *unrecoverable, record()])
    ]
    input_dir = data(topic_messages=deliveries * 2)

    salvage_rejected_messages(spark, input_dir, output)
    recovered_df = salvage_rejected_messages(spark, input_dir, output)
    assert_same_rows(
        recovered_df,
        [
            (0, *position, *COMPLETE_RECORD)
            for position in [(0, 0), (1, 0), (2, 1), (2, 3)]
        ],
    )
    quarantine_df = Table(spark, f"{output}/unsalvageable").read()
    assert_same_rows(
        quarantine_df, [tuple(delivery.values()) for delivery in deliveries[3:-1]]
    )
