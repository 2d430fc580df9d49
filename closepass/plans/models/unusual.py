"""Outlier scoring of approaches by size, velocity and miss distance."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_samp, lit

from closepass.functions.columns import all_of
from closepass.operators.approaches import LOG_FEATURES, approach_points
from closepass.schemas import APPROACH_KEY
from closepass.sources.dataset import read_table

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
OUTLIER_THRESHOLD = 16.27

# A correlation matrix with an eigenvalue below this is treated as numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def unusual_approach_scores(
    spark: SparkSession, data_dir: str, split_day: date = date(2024, 1, 1)
) -> DataFrame:
    """Score approaches on or after ``split_day`` by their squared Mahalanobis distance from earlier ones.

    Scores are null if the earlier approaches do not span all three feature dimensions.
    """
    stored = read_table(spark, data_dir, "stored_approaches")
    # Valid ISO dates sort lexicographically, so both filters compare strings and are pushed down to the scan.
    is_training = col("date") < split_day.isoformat()
    score = squared_mahalanobis(approach_points(stored.where(is_training)))
    scored = approach_points(stored.where(~is_training)).select(
        *APPROACH_KEY, score.alias("score")
    )
    return scored.withColumn("unusual", col("score") > OUTLIER_THRESHOLD)


def squared_mahalanobis(training: DataFrame) -> Column:
    """Return the log features' squared Mahalanobis distance, using the mean and sample covariance of ``training``."""
    data_check = (count("*") > len(LOG_FEATURES)) & all_of(
        F.min(name) < F.max(name) for name in LOG_FEATURES
    )
    has_sufficient_data, mean, covariance = training.agg(
        data_check,
        array(*map(avg, LOG_FEATURES)),
        array(
            *(
                array(*(covar_samp(row, column) for column in LOG_FEATURES))
                for row in LOG_FEATURES
            )
        ),
    ).first()
    if not has_sufficient_data or _is_singular(np.array(covariance)):
        return lit(None).cast("double")
    centered = [
        col(name) - feature_mean for name, feature_mean in zip(LOG_FEATURES, mean)
    ]
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    return sum(
        sum(feature * weight for feature, weight in zip(centered, row)) ** 2
        for row in whitening
    )


def _is_singular(covariance: np.ndarray) -> bool:
    std_devs = np.sqrt(np.diag(covariance))
    return (
        np.linalg.eigvalsh(covariance / np.outer(std_devs, std_devs)).min()
        < _SINGULARITY_TOLERANCE
    )
