"""Validation, classification and derived metrics for diameters, velocities and distances."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, when

from closepass.functions.columns import ColumnOrName, as_column
from closepass.schemas import HAZARD_FLAG

LUNAR_DISTANCE_KM = 384_400
ROCK_DENSITY_KG_M3 = 2600
JOULES_PER_MEGATON = 4.184e15

# Exclusive upper bound of each class, in kilometres.
_SIZE_CLASSES = {"small": 0.05, "medium": 0.14, "large": 1.0, "giant": math.inf}
_DISTANCE_CLASSES = {"lunar": LUNAR_DISTANCE_KM, "near": 7_500_000, "far": math.inf}


def valid_measure(value: ColumnOrName) -> Column:
    """Return the value as a double if it is finite and positive, else null. Spark orders NaN above infinity."""
    value = as_column(value)
    return when((value > 0) & (value < math.inf), value.cast("double"))


def is_flagged_hazardous() -> Column:
    """Return the hazard flag, treating null as not hazardous."""
    return coalesce(HAZARD_FLAG, lit(False))


def size_class(diameter_km: ColumnOrName) -> Column:
    return _classify(as_column(diameter_km), _SIZE_CLASSES)


def distance_class(distance_km: ColumnOrName) -> Column:
    return _classify(as_column(distance_km), _DISTANCE_CLASSES)


def relative_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the absolute difference between two positive values, divided by the larger one."""
    return F.abs(as_column(left) - as_column(right)) / greatest(left, right)


def impact_megatons(diameter_km: Column, velocity_kms: Column) -> Column:
    """Compute the kinetic energy of a rocky sphere, in megatons of TNT."""
    mass_kg = F.pow(diameter_km * 1000, 3) * (ROCK_DENSITY_KG_M3 * math.pi / 6)
    return mass_kg * F.pow(velocity_kms * 1000, 2) / (2 * JOULES_PER_MEGATON)


def _classify(value: Column, upper_bounds: Mapping[str, float]) -> Column:
    return coalesce(
        *(when(value < bound, label) for label, bound in upper_bounds.items()),
        lit("unknown"),
    )
