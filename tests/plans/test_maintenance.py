import csv
import re
import unicodedata
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, raise_error

from closepass.plans.maintenance import corrections, merge
from closepass.plans.maintenance.cleaning import clean_records, clean_typed_table
from closepass.plans.maintenance.compaction import (
    compact_with_stable_ids,
    expire_superseded_rows,
)
from closepass.plans.maintenance.corrections import (
    reload_date_range,
    repair_missing_measures,
)
from closepass.plans.maintenance.export import (
    export_monthly_files,
    republish_table_to_topic,
)
from closepass.plans.maintenance.merge import merge_topic_into_table
from closepass.plans.maintenance.summary import refresh_daily_summary
from closepass.schemas import HAZARD_FLAG, MEASURES, RECORD_FIELDS
from closepass.sources.dataset import read_table
from closepass.sources.tables import Table
from tests import by_hand
from tests.builders import (
    time_at,
    feed_from_records,
    message,
    read_rows,
    record,
    response,
    stored_row,
    write_tables,
)
from tests.compare import assert_same_rows, to_tuples, list_files_by_write


def rewritten_months(output, table):
    """Return the month partitions overwritten after the table's initial write."""
    rewritten_files = [
        file for files in list_files_by_write(f"{output}/{table}")[1:] for file in files
    ]
    return sorted(
        {Path(file).parent.name.removeprefix("month=") for file in rewritten_files}
    )


def test_compaction_keeps_latest_version_and_quarantines_unkeyed_rows(
    spark, any_dir, output
):
    version_groups = by_hand.copies_by_approach(any_dir).values()
    compacted = to_tuples(compact_with_stable_ids(spark, any_dir, output))

    expected = [
        (
            *(rows[-1][field] for field in RECORD_FIELDS),
            rows[-1]["written_at"],
            len(rows),
        )
        for rows in version_groups
    ]
    assert_same_rows([row[1:] for row in compacted], expected)
    uuid_pattern = re.compile("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")
    assert len({row[0] for row in compacted if uuid_pattern.fullmatch(row[0])}) == len(
        version_groups
    )
    unkeyed_count = Table(spark, f"{output}/unkeyed_rows").read().count()
    assert unkeyed_count + sum(map(len, version_groups)) == len(
        read_rows(any_dir, "stored_approaches")
    )


def test_stable_id_is_unaffected_by_revisions_and_other_rows(spark, data):
    before = compact_with_stable_ids(
        spark, data(stored_approaches=[stored_row("a")])
    ).first()
    data_dir = data(
        stored_approaches=[
            stored_row("a", speed=9.0, written_at=time_at(days=1)),
            stored_row("b"),
        ]
    )
    after = compact_with_stable_ids(spark, data_dir).where("name = 'a'").first()
    assert (after.stable_id, after.relative_velocity) == (before.stable_id, 9.0)


def reference_parse_day(text):
    text = (text or "").strip(" ")
    if re.fullmatch(r"\d{4}/\d\d/\d\d", text):
        return by_hand.parse_iso_date(text.replace("/", "-"))
    if re.fullmatch(r"\d\d\.\d\d\.\d{4}", text):
        return by_hand.parse_iso_date("-".join(reversed(text.split("."))))
    return by_hand.parse_iso_date(text.partition("T")[0])


def cleaned_by_hand(row):
    name = (
        re.sub(r"(?a)\s+", " ", unicodedata.normalize("NFKC", row["name"] or "")).strip(
            " "
        )
        or None
    )
    day = reference_parse_day(row["date"])
    approach_day = reference_parse_day(row["close_approach_date"])
    min_diameter, max_diameter, speed, distance = (
        by_hand.valid(row[measure]) for measure in MEASURES
    )
    if min_diameter and max_diameter:
        min_diameter, max_diameter = sorted([min_diameter, max_diameter])
    return (
        row["id"],
        day,
        name,
        min_diameter,
        max_diameter,
        row[HAZARD_FLAG],
        approach_day,
        speed,
        distance,
        bool(day and name),
    )


def test_cleaning_matches_reference_and_quarantines_raw_invalid_rows(
    spark, any_dir, output
):
    rows = read_rows(any_dir, "stored_approaches")
    assert_same_rows(
        clean_typed_table(spark, any_dir, output), map(cleaned_by_hand, rows)
    )
    quarantined_df = (
        Table(spark, f"{output}/unusable_rows").read().select("id", "original.*")
    )
    assert_same_rows(
        quarantined_df,
        [tuple(row.values())[:-1] for row in rows if not cleaned_by_hand(row)[-1]],
    )
    assert "2024-02" in Table(spark, f"{output}/clean").partitions()


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = clean_records(
        read_table(spark, awkward_dir, "stored_approaches")
    ).drop("original")
    string_date_cols = {
        field: col(field).cast("string") for field in ("date", "close_approach_date")
    }
    assert_same_rows(
        clean_records(cleaned_df.withColumns(string_date_cols)).drop("original"),
        to_tuples(cleaned_df),
    )


def test_merge_is_idempotent(spark, awkward_dir, output):
    first_run_rows = to_tuples(
        merge_topic_into_table(spark, awkward_dir, output).drop("action")
    )
    rerun_df = merge_topic_into_table(spark, awkward_dir, output)
    assert_same_rows(rerun_df, [(*row, "kept") for row in first_run_rows])


def test_failed_merge_leaves_previous_table_readable(spark, data, output, monkeypatch):
    data_dir = data(
        stored_approaches=[stored_row("old")],
        topic_messages=[message(0, record("new"))],
    )
    failing_col = raise_error(lit("executor lost")).cast("string")
    monkeypatch.setattr(
        merge,
        "merge_records",
        lambda target_df, _: target_df.withColumn("action", failing_col),
    )
    with pytest.raises(Exception, match="executor lost"):
        merge_topic_into_table(spark, data_dir, output)
    assert [row.name for row in Table(spark, f"{output}/merged").read().collect()] == [
        "old"
    ]


@pytest.mark.parametrize(
    "job", [reload_date_range, repair_missing_measures, refresh_daily_summary]
)
def test_correction_jobs_are_idempotent(spark, awkward_dir, output, job):
    first_run_rows = to_tuples(job(spark, awkward_dir, output))
    assert_same_rows(job(spark, awkward_dir, output), first_run_rows)


def test_reload_rewrites_only_partitions_in_date_range(spark, awkward_dir, output):
    reloaded_df = reload_date_range(
        spark, awkward_dir, output, date(2024, 2, 29), date(2024, 3, 1)
    )
    assert {row.date for row in reloaded_df.where("kept_id IS NULL").collect()} == {
        "2024-02-29",
        "2024-03-01",
    }
    assert rewritten_months(output, "stored_approaches") == ["2024-02", "2024-03"]


def test_reload_rejects_reversed_date_range(spark, empty_dir):
    with pytest.raises(ValueError, match="reversed"):
        reload_date_range(spark, empty_dir, first_day=date(2024, 3, 1))


def test_repair_fills_nulls_from_listing_as_of_write_time_and_keeps_all_rows(
    spark, data, output
):
    rows = [
        stored_row(speed=None, distance=5.0, written_at=time_at(minutes=2)),
        stored_row(),
        stored_row(day="2024-01-05"),
    ]
    responses = [
        response(minute, feed_from_records(record(speed=float(minute))))
        for minute in (1, 2, 3)
    ]
    repair_missing_measures(
        spark, data(stored_approaches=rows, feed_responses=responses), output
    )

    rows[0]["relative_velocity"] = 2.0
    stored_df = Table(spark, f"{output}/stored_approaches").read().select(*rows[0])
    assert_same_rows(stored_df, [tuple(row.values()) for row in rows])
    assert rewritten_months(output, "stored_approaches") == ["2024-02"]


def test_repair_lookup_and_report_do_not_rescan_table(spark, data, output, monkeypatch):
    data_dir = data(
        stored_approaches=[stored_row(speed=None), stored_row()],
        feed_responses=[response(0, feed_from_records(record()))],
    )
    monkeypatch.setattr(
        corrections,
        "fill_from_listings",
        fill_spy := Mock(wraps=corrections.fill_from_listings),
    )
    report_df = repair_missing_measures(spark, data_dir, output)
    for df in (fill_spy.call_args.args[0], report_df):
        assert not [path for path in df.inputFiles() if "/stored_approaches" in path]
        assert df.count() == 1


def test_repair_report_matches_table_for_edge_cases_and_earlier_repairs(
    spark, data, output
):
    duplicate = stored_row(speed=None)
    unmatched = stored_row("unlisted", speed=None)
    null_distance = stored_row("half", distance=None)
    unkeyed_rows = [stored_row(None, speed=None), stored_row(day=None, speed=None)]
    rows = [
        duplicate,
        duplicate,
        unmatched,
        null_distance,
        stored_row("no donor id", speed=None),
        stored_row(speed=float("nan")),
        *unkeyed_rows,
    ]
    responses = [
        response(0, feed_from_records(record(), record("half", distance=None))),
        response(-1, None),
        response(-2, feed_from_records(record("no donor id"))) | {"response_id": None},
    ]
    data_dir = data(stored_approaches=rows, feed_responses=responses)
    expected = [(duplicate["id"], 8.5, 7e6, 0)] * 2 + [
        (unmatched["id"], None, 7e6, None),
        (null_distance["id"], 8.5, None, 0),
    ]
    assert_same_rows(repair_missing_measures(spark, data_dir, output), expected)

    data(stored_approaches=[appended := stored_row(speed=1.0, distance=None)])
    expected.append((appended["id"], 1.0, 7e6, 0))
    assert_same_rows(repair_missing_measures(spark, data_dir, output), expected)
    stored_df = Table(spark, f"{output}/stored_approaches").read()
    reported_df = stored_df.where(col("id").isin([row[0] for row in expected]))
    assert_same_rows(
        reported_df.select("id", "relative_velocity", "miss_distance", "repaired_from"),
        expected,
    )
    assert stored_df.count() == len(rows) + 1


def test_expiry_rewrites_only_partitions_with_expired_rows(spark, data, output):
    rows = [
        stored_row(day="2023-11-01", written_at=time_at(days=-90)),
        stored_row(day="2023-12-01", written_at=time_at(days=-30, microseconds=-1)),
        stored_row(day="2023-12-01", written_at=time_at(days=-30)),
        stored_row(day="2023-12-01"),
    ]
    retained_df = expire_superseded_rows(spark, data(stored_approaches=rows), output)
    assert sorted(row.id for row in retained_df.collect()) == [
        rows[0]["id"],
        rows[2]["id"],
        rows[3]["id"],
    ]
    assert rewritten_months(output, "stored_approaches") == ["2023-12"]


def test_expiry_reclaims_storage_and_output_is_readable_as_plain_parquet(
    spark, sample_dir, output, tmp_path
):
    def get_parquet_size(directory):
        return sum(path.stat().st_size for path in Path(directory).rglob("*.parquet"))

    baseline_dir = str(tmp_path / "everything")
    expire_superseded_rows(spark, sample_dir, baseline_dir, keep_days=10_000)
    retained_df = expire_superseded_rows(spark, sample_dir, output)
    assert_same_rows(
        spark.read.parquet(f"{output}/stored_approaches").select(*retained_df.columns),
        to_tuples(retained_df),
    )
    assert get_parquet_size(output) < 0.9 * get_parquet_size(baseline_dir)


def test_subsequent_corrections_include_new_rows_and_exclude_deleted_rows(
    spark, data, output
):
    expired = stored_row(written_at=time_at(days=-99))
    current = stored_row()
    appended = stored_row("later", "2024-03-05")
    data_dir = data(
        stored_approaches=[expired, current],
        feed_responses=[response(1, feed_from_records(record("gap", "2024-03-06")))],
    )
    expire_superseded_rows(spark, data_dir, output)

    data(stored_approaches=[appended])
    retained_df = expire_superseded_rows(spark, data_dir, output, keep_days=1000)
    assert {row.id for row in retained_df.collect()} == {current["id"], appended["id"]}
    data(
        stored_approaches=[
            null_speed := stored_row(
                "gap", "2024-03-06", speed=None, written_at=time_at(days=1)
            )
        ]
    )
    assert_same_rows(
        repair_missing_measures(spark, data_dir, output),
        [(null_speed["id"], 8.5, 7e6, 1)],
    )
    data(stored_approaches=[stored_row("last", "2024-03-07")])
    assert reload_date_range(spark, data_dir, output).count() == 4


def test_summary_refresh_replaces_superseded_values_and_skips_unchanged_days(
    spark, data, output
):
    data_dir = data(
        stored_approaches=[
            stored_row(distance=1.0, flag=True),
            stored_row(day="2024-01-05"),
        ]
    )
    refresh_daily_summary(spark, data_dir, output)
    data(stored_approaches=[stored_row(distance=9.0, written_at=datetime(2024, 3, 5))])
    summary_df = refresh_daily_summary(spark, data_dir, output).select(
        "day", "hazardous", "closest_km", "refreshed"
    )
    assert_same_rows(
        summary_df,
        [(date(2024, 1, 5), 0, 7e6, False), (date(2024, 2, 10), 0, 9.0, True)],
    )
    assert rewritten_months(output, "daily_summary") == ["2024-02"]


def test_export_writes_standard_csv_and_replaces_previous_export(
    spark, awkward_dir, data, output
):
    export_monthly_files(spark, awkward_dir, output)
    row = stored_row(' a "b",\r\n\\c ', "1999-01-02", low=None)
    assert (
        export_monthly_files(spark, data(stored_approaches=[row]), output).count() == 1
    )

    (path,) = Path(output).glob("export/*/*.csv")
    assert path.parent.name == "export_month=1999-01" and any(
        Path(output).glob("export_replaced/*/*/*.csv")
    )
    with path.open(encoding="utf-8", newline="") as file:
        (csv_row,) = csv.DictReader(file)
    assert (
        csv_row["name"],
        csv_row["estimated_diameter_min"],
        csv_row[HAZARD_FLAG],
    ) == (row["name"], "", "false")


_EDGE_CASE_TEXT = st.text(
    st.sampled_from('",\\\r\n\t #\x00﻿') | st.characters(codec="utf-8"), max_size=6
)
_FINITE_FLOATS = st.floats(width=32, allow_nan=False, allow_infinity=False)


@pytest.mark.parametrize("job", [export_monthly_files, republish_table_to_topic])
@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(distances=st.dictionaries(_EDGE_CASE_TEXT, _FINITE_FLOATS, min_size=60))
def test_round_trip_preserves_arbitrary_text_and_finite_measures(
    spark, tmp_path_factory, job, distances
):
    rows = [stored_row(name, distance=distance) for name, distance in distances.items()]
    data_dir = write_tables(tmp_path_factory.mktemp("data"), stored_approaches=rows)
    assert (
        dict(job(spark, data_dir).select("name", "miss_distance").collect())
        == distances
    )
