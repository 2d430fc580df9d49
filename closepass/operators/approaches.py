"""Deduplicate stored records into the current state of each approach.

Overlapping windows and consumer restarts leave many records per approach in the table, sometimes with revised
values. The current state of an approach is its latest record; older records are never used as a fallback.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log10

from closepass.functions.dates import month_label, real_day
from closepass.functions.measures import valid_measure
from closepass.operators.selection import latest_per_key
from closepass.schemas import APPROACH_KEY, MEASURES, PROFILE_MEASURES, STORED_ORDER

LOG_FEATURES = ("log_size", "log_speed", "log_distance")


def has_approach_key() -> Column:
    """Return whether a record has a name and a valid yyyy-MM-dd date. The result is never null."""
    return col("name").isNotNull() & real_day("date").isNotNull()


def filter_valid_keys(records: DataFrame) -> DataFrame:
    """Keep the records that have a valid approach key (name and date)."""
    return records.where(has_approach_key())


def with_day(records: DataFrame) -> DataFrame:
    """Add ``day``, the ``date`` column cast to a date. Expects records with valid keys."""
    return records.withColumn("day", col("date").try_cast("date"))


def with_month(records: DataFrame) -> DataFrame:
    """Add ``month``, the partition column for output tables."""
    return records.withColumn("month", month_label(real_day("date")))


def with_valid_measures(records: DataFrame) -> DataFrame:
    """Cast the measures to double, replacing non-finite and non-positive values with null."""
    return records.withColumns(
        {name: valid_measure(name) for name in MEASURES if name in records.columns}
    )


def current_approaches(records: DataFrame, *fields: str) -> DataFrame:
    """Return name, date, day and the latest ``fields`` of each approach. Measures are doubles, or null if invalid."""
    if not fields:
        return with_day(filter_valid_keys(records).select(*APPROACH_KEY).distinct())
    latest = latest_per_key(
        filter_valid_keys(records).select(*APPROACH_KEY, *STORED_ORDER, *fields),
        APPROACH_KEY,
        STORED_ORDER,
    )
    return with_day(with_valid_measures(latest.select(*APPROACH_KEY, *fields)))


def with_log_features(records: DataFrame) -> DataFrame:
    """Add the base-10 logarithms of size, speed and distance, which each span orders of magnitude."""
    return records.withColumns(
        {
            feature: log10(measure)
            for feature, measure in zip(LOG_FEATURES, PROFILE_MEASURES)
        }
    )


def approach_points(records: DataFrame, *fields: str) -> DataFrame:
    """Return the approaches that have a valid size, speed and distance, with log features added."""
    return with_log_features(
        current_approaches(records, *PROFILE_MEASURES, *fields).dropna(
            subset=list(PROFILE_MEASURES)
        )
    )
