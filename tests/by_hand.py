"""Row-by-row Python reference implementations for jobs whose expected results cannot be expressed in SQL."""

import json
import math
import re
from collections.abc import Hashable, Iterable, Iterator
from datetime import date

import numpy as np

from closepass.schemas import HAZARD_FLAG, MEASURES, PROFILE_MEASURES, RECORD_FIELDS
from tests.builders import read_rows

MISSING = object()

FLAT_PATHS = {field: (field,) for field in RECORD_FIELDS}
LABELLED_PATHS = {
    "date": ("Date",),
    "name": ("Name",),
    "estimated_diameter_min": ("Estimated Diameter (km)", "min"),
    "estimated_diameter_max": ("Estimated Diameter (km)", "max"),
    "is_potentially_hazardous": ("Is Potentially Hazardous",),
    "close_approach_date": ("Close Approach Date",),
    "relative_velocity": ("Relative Velocity (km/s)",),
    "miss_distance": ("Miss Distance (km)",),
}
FEED_PATHS = {
    "name": ("name",),
    "estimated_diameter_min": (
        "estimated_diameter",
        "kilometers",
        "estimated_diameter_min",
    ),
    "estimated_diameter_max": (
        "estimated_diameter",
        "kilometers",
        "estimated_diameter_max",
    ),
    "is_potentially_hazardous": ("is_potentially_hazardous_asteroid",),
    "close_approach_date": ("close_approach_data", 0, "close_approach_date"),
    "relative_velocity": (
        "close_approach_data",
        0,
        "relative_velocity",
        "kilometers_per_second",
    ),
    "miss_distance": ("close_approach_data", 0, "miss_distance", "kilometers"),
}


def parse_json(raw: bytes | str | None):
    try:
        return json.loads(raw.decode() if isinstance(raw, bytes) else raw)
    except (TypeError, ValueError):
        return None


def follow(value, path: Iterable):
    for key in path:
        try:
            value = value[key]
        except (LookupError, TypeError):
            return MISSING
    return value


def parse_decimal(value) -> float | None:
    return (
        float(value)
        if isinstance(value, str)
        and re.fullmatch(r"-?\d+(\.\d+)?([eE][-+]?\d+)?", value)
        else None
    )


def coerce_field(field: str, value):
    """Coerce a JSON value from a flat message to the record field's type."""
    if field in MEASURES:
        return float(value) if type(value) in (int, float) else None
    return value if isinstance(value, bool if field == HAZARD_FLAG else str) else None


def coerce_quoted_field(field: str, value):
    """Coerce a JSON value from a labelled message or the feed to the record field's type."""
    return (
        parse_decimal(value)
        if field in ("relative_velocity", "miss_distance")
        else coerce_field(field, value)
    )


def round_to_float32(values: Iterable) -> tuple:
    with np.errstate(over="ignore"):
        return tuple(
            float(np.float32(value)) if isinstance(value, float) else value
            for value in values
        )


def flat_record(raw: bytes | None) -> tuple:
    value = parse_json(raw)
    return round_to_float32(
        coerce_field(field, follow(value, path)) for field, path in FLAT_PATHS.items()
    )


def either_record(raw: bytes | None) -> tuple:
    value = parse_json(raw)
    labelled = round_to_float32(
        coerce_quoted_field(field, follow(value, path))
        for field, path in LABELLED_PATHS.items()
    )
    return tuple(
        fallback if flat is None else flat
        for flat, fallback in zip(flat_record(raw), labelled)
    )


def published_values(response: dict) -> list[dict]:
    """Return the JSON values, keyed by record field, of each message a response produces (all or nothing)."""
    listings_by_date = follow(parse_json(response["body"]), ["near_earth_objects"])
    if (response["http_status"] or 999) >= 400 or not isinstance(
        listings_by_date, dict
    ):
        return []
    records = [
        {
            "date": day,
            **{field: follow(listing, path) for field, path in FEED_PATHS.items()},
        }
        for day, listings in listings_by_date.items()
        if isinstance(listings, list)
        for listing in listings
    ]
    return [] if any(MISSING in record.values() for record in records) else records


def messages(data_dir: str) -> dict[tuple[int, int], bytes | None]:
    return {
        (row["partition_id"], row["msg_offset"]): row["value"]
        for row in read_rows(data_dir, "topic_messages")
    }


def parse_iso_date(text: str | None) -> date | None:
    try:
        parsed = date.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return parsed if parsed.isoformat() == text else None


def valid(measure: float | None) -> float | None:
    return measure if measure is not None and 0 < measure < math.inf else None


def copies_by_approach(data_dir: str) -> dict[tuple[str, str], list[dict]]:
    """Group the stored rows by (name, date), oldest first."""
    versions = {}
    for row in sorted(
        read_rows(data_dir, "stored_approaches"),
        key=lambda row: (row["written_at"], row["id"]),
    ):
        if row["name"] is not None and parse_iso_date(row["date"]):
            versions.setdefault((row["name"], row["date"]), []).append(row)
    return versions


def read_current_approaches(data_dir: str) -> Iterator[dict]:
    for *_, latest in copies_by_approach(data_dir).values():
        yield {**latest, **{measure: valid(latest[measure]) for measure in MEASURES}}


def points(data_dir: str) -> tuple[list[dict], np.ndarray]:
    """Return the approaches with a valid size, speed and distance, and the log10 of those measures."""
    complete = [
        row
        for row in read_current_approaches(data_dir)
        if all(row[measure] for measure in PROFILE_MEASURES)
    ]
    return complete, np.log10(
        [[row[measure] for measure in PROFILE_MEASURES] for row in complete]
    )


def connected_sets(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    components = {}
    for src, dst in edges:
        if src != dst and dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def group_by_label(pairs: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Group (member, label) pairs into sets of members that share a label."""
    groups = {}
    for member, label in pairs:
        groups.setdefault(label, set()).add(member)
    return set(map(frozenset, groups.values()))
