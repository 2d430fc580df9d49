"""Regression imputation of missing object diameters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from closepass.functions.columns import clamp
from closepass.functions.measures import is_flagged_hazardous
from closepass.operators.approaches import (
    LOG_FEATURES,
    current_approaches,
    with_log_features,
)
from closepass.plans.models.linear import LinearModel
from closepass.schemas import APPROACH_KEY, HAZARD_FLAG, PROFILE_MEASURES
from closepass.sources.dataset import read_table
from closepass.sources.scratch import materialize

# Distant objects are detected only if they are large, while hazardous objects are large at any distance.
_TERMS = [
    "log_speed",
    "log_distance - 7",
    "greatest(log_distance - 6.5, 0)",
    "flagged",
    "flagged * (log_distance - 7)",
]

# Log10 bounds that clamp predictions to the range of a 32-bit float.
_LOG_SIZE_RANGE = (-38.0, 38.0)


def diameter_imputation(
    spark: SparkSession, data_dir: str, split_day: date = date(2024, 1, 1)
) -> DataFrame:
    """Impute missing diameters from speed, distance and hazard status.

    The model is trained on approaches before ``split_day``. The remaining approaches with a known size are
    scored as a holdout set, with the role 'test', to estimate the accuracy of the 'imputed' values.
    """
    approaches = current_approaches(
        read_table(spark, data_dir, "stored_approaches"), *PROFILE_MEASURES, HAZARD_FLAG
    )
    role = (
        when(isnull("log_size"), "imputed")
        .when(col("day") < split_day, "train")
        .otherwise("test")
    )
    points = materialize(
        with_log_features(
            approaches.dropna(subset=["relative_velocity", "miss_distance"])
        ).select(
            *APPROACH_KEY,
            *LOG_FEATURES,
            role.alias("role"),
            col("estimated_diameter_max").alias("actual_km"),
            is_flagged_hazardous().cast("int").alias("flagged"),
        )
    )
    model = LinearModel.fit(
        points.where("role = 'train'"), "log_size", _TERMS, "gaussian"
    )
    predicted_km = F.pow(10.0, clamp(model.predictor(), *_LOG_SIZE_RANGE)).alias(
        "predicted_km"
    )
    return points.where("role != 'train'").select(
        *APPROACH_KEY, "role", "actual_km", predicted_km
    )
