"""Builders for small test input rows. All objects, IDs and keys are synthetic."""

import json
import os
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from closepass.schemas import TABLE_SCHEMAS

START = datetime(2024, 2, 10)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_serial_numbers = count(1)


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to each given table, and create any other missing tables as empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            schema = pa.schema(
                (field, _ARROW_TYPES[dtype])
                for field, dtype in map(str.split, ddl.split(","))
            )
            file_index = len(list(table_dir.iterdir()))
            temp_path = table_dir / "_unfinished"
            pq.write_table(
                pa.Table.from_pylist(list(tables.get(name, ())), schema), temp_path
            )
            # Streams read files in mtime order. Set it explicitly, as the clock may be too coarse to avoid ties.
            os.utime(temp_path, (START.timestamp() + file_index,) * 2)
            temp_path.rename(table_dir / f"part-{file_index}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def time_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from START."""
    return START + timedelta(**offset)


def record(
    name="(2020 AB1)",
    day="2024-02-10",
    low=0.125,
    size=0.25,
    flag=False,
    speed=8.5,
    distance=7e6,
):
    return {
        "date": day,
        "name": name,
        "estimated_diameter_min": low,
        "estimated_diameter_max": size,
        "is_potentially_hazardous": flag,
        "close_approach_date": day,
        "relative_velocity": speed,
        "miss_distance": distance,
    }


def stored_row(*key, written_at: datetime = START, **values) -> dict:
    return {
        "id": f"row-{next(_serial_numbers):07d}",
        **record(*key, **values),
        "written_at": written_at,
    }


def labelled_record(values: dict, **extra) -> dict:
    """Convert a record to the labelled message format."""
    return {
        "Date": values["date"],
        "Name": values["name"],
        "Estimated Diameter (km)": {
            "min": values["estimated_diameter_min"],
            "max": values["estimated_diameter_max"],
        },
        "Is Potentially Hazardous": values["is_potentially_hazardous"],
        "Close Approach Date": values["close_approach_date"],
        "Relative Velocity (km/s)": _quoted(values["relative_velocity"]),
        "Miss Distance (km)": _quoted(values["miss_distance"]),
        **extra,
    }


def approach_entry(values: dict) -> dict:
    return {
        "close_approach_date": values["close_approach_date"],
        "relative_velocity": {
            "kilometers_per_second": _quoted(values["relative_velocity"])
        },
        "miss_distance": {"kilometers": _quoted(values["miss_distance"])},
    }


def listing(values: dict, **changes) -> dict:
    """Convert a record to a feed listing."""
    diameters = {
        key: values[key] for key in ("estimated_diameter_min", "estimated_diameter_max")
    }
    return {
        "id": "7001",
        "name": values["name"],
        "estimated_diameter": {"kilometers": diameters},
        "is_potentially_hazardous_asteroid": values["is_potentially_hazardous"],
        "close_approach_data": [approach_entry(values)],
        **changes,
    }


def feed_document(listings_by_date: dict) -> str:
    return json.dumps({"near_earth_objects": listings_by_date})


def feed_from_records(*records: dict) -> str:
    """Build a feed document with the records grouped by date."""
    listings_by_date = {}
    for values in records:
        listings_by_date.setdefault(values["date"], []).append(listing(values))
    return feed_document(listings_by_date)


def response(
    response_id: int, body: str | None, end: date = START.date(), **changes
) -> dict:
    return {
        "response_id": response_id,
        "run_id": response_id,
        "feed_id": 1,
        "start_date": end - timedelta(7),
        "end_date": end,
        "fetched_at": time_at(minutes=response_id),
        "http_status": 200,
        "body": body,
        **changes,
    }


def run(run_id: int, execution_ts: datetime = START, **changes) -> dict:
    return {
        "run_id": run_id,
        "feed_id": 1,
        "execution_ts": execution_ts,
        "run_type": "scheduled",
        "started_at": execution_ts,
        "api_key_set": True,
        **changes,
    }


def message(
    offset: int, value, partition: int = 0, sent_at: datetime | None = None
) -> dict:
    """Build a topic message row. Values other than bytes or None are serialized as JSON."""
    payload = (
        value
        if value is None or isinstance(value, bytes)
        else json.dumps(value).encode()
    )
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "sent_at": sent_at or START,
        "value": payload,
    }


def _quoted(value) -> str | None:
    return None if value is None else str(value)
