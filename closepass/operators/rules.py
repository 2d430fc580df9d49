"""Match records against the analysts' alert rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    log2,
    month,
    months_between,
    pmod,
    sequence,
    trunc,
)

from closepass.functions.columns import clamp
from closepass.operators.joins import broadcast_if_small

# A null in a rule means "no condition"; a null in a record fails the condition that tests it.
_CONDITIONS = (
    "object_name IS NULL OR name = object_name",
    "hazardous_only IS NOT TRUE OR is_potentially_hazardous",
    "min_diameter_km IS NULL OR estimated_diameter_max >= min_diameter_km",
    "max_miss_km IS NULL OR miss_distance <= max_miss_km",
    "min_velocity_kms IS NULL OR relative_velocity >= min_velocity_kms",
    "valid_from IS NULL OR day >= valid_from",
    "valid_to IS NULL OR day <= valid_to",
)

# Distance bands double from 2**16 km to 2**27 km. Out-of-range distances are clamped to the outer bands.
_NEAREST_BAND, _FARTHEST_BAND = 16, 27


def match_rules(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each record once per matching rule, with the ``rule_id``. ``records`` may be a stream.

    Range predicates alone would force a nested loop join of every rule with every record. So each rule is
    indexed by the months of the year and the distance bands in which it can fire, and month and band are
    used as equi-join keys.
    """
    months_valid = months_between(
        trunc("valid_to", "month"), trunc("valid_from", "month")
    )
    rule_index = (
        rules.drop("rule_name")
        .withColumn("_month", explode(sequence(lit(1), lit(12))))
        .where(
            months_valid.isNull()
            | (pmod(col("_month") - month("valid_from"), 12) <= months_valid)
        )
        .withColumn(
            "_band",
            explode(sequence(lit(_NEAREST_BAND), _distance_band("max_miss_km"))),
        )
    )
    return (
        records.withColumns(
            {"_month": month("day"), "_band": _distance_band("miss_distance")}
        )
        .join(broadcast_if_small(rule_index), ["_month", "_band"])
        .where(" AND ".join(f"({condition})" for condition in _CONDITIONS))
        .select("rule_id", *records.columns)
    )


def _distance_band(distance_col: str) -> Column:
    """Return the band for a distance in kilometres. Null maps to the farthest band."""
    return F.round(
        log2(clamp(distance_col, 2.0**_NEAREST_BAND, 2.0**_FARTHEST_BAND))
    ).cast("int")
