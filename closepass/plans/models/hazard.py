"""Predict the hazard flag from size, speed and distance."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    lit,
    log,
    when,
)

from closepass.functions.columns import all_not_null, clamp
from closepass.operators.approaches import LOG_FEATURES, approach_points
from closepass.operators.ordered import OrderedGroups
from closepass.plans.models.linear import MODEL_SCHEMA, LinearModel
from closepass.schemas import APPROACH_KEY, HAZARD_FLAG
from closepass.sources.dataset import read_table
from closepass.sources.scratch import materialize
from closepass.sources.tables import Output

logger = logging.getLogger(__name__)

# The hazard size threshold is roughly 100 to 300 metres, so piecewise-linear size terms approximate a step there.
_SIZE_RAMPS = [
    f"least(greatest((log_size + {start}) / 0.125, 0), 1)"
    for start in (1.0, 0.875, 0.75, 0.625)
]
_TERMS = [
    *LOG_FEATURES,
    *_SIZE_RAMPS,
    f"{_SIZE_RAMPS[2]} * (log_distance - 7)",
    f"{_SIZE_RAMPS[2]} * greatest(log_distance - 7.25, 0)",
]

_CELLS_PER_DECADE = 20

# Cap the log-odds to avoid overconfident predictions for inputs far outside the training data.
_MAX_LOG_ODDS = 12.0


def hazard_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split_day: date = date(2024, 1, 1),
) -> DataFrame:
    """Train a hazard classifier on the approaches before ``split_day`` and score the rest.

    Saves the model to the ``hazard_model`` table and its holdout metrics to ``hazard_model_quality``.
    """
    points = approach_points(
        read_table(spark, data_dir, "stored_approaches"), HAZARD_FLAG
    )
    points = materialize(
        points.select(*APPROACH_KEY, "day", *LOG_FEATURES, HAZARD_FLAG)
    )
    is_train = col("day") < split_day
    model = fit_hazard_model(points.where(is_train))
    scored = points.where(~is_train).select(
        *APPROACH_KEY, HAZARD_FLAG, hazard_probability(model)
    )

    tables = Output(spark, output)
    model.save(tables.table("hazard_model", MODEL_SCHEMA))
    metrics = tables.store("hazard_model_quality", classification_quality(scored))
    logger.info(
        "Hazard model on the approaches from %s on: %s",
        split_day,
        metrics.first().asDict(),
    )
    return scored


def fit_hazard_model(points: DataFrame) -> LinearModel:
    """Fit a logistic regression on the points whose hazard flag and log features are all non-null.

    Points are aggregated into log-scale bins 12% wide, so the data is scanned once and the solver iterates
    on a summary whose size depends on the range of the measures, not on the number of rows.
    """
    bins = (
        points.dropna(subset=[HAZARD_FLAG, *LOG_FEATURES])
        .groupBy(*(floor(col(feature) * _CELLS_PER_DECADE) for feature in LOG_FEATURES))
        .agg(
            *(avg(feature).alias(feature) for feature in LOG_FEATURES),
            avg(col(HAZARD_FLAG).cast("double")).alias("flagged_share"),
            count("*").alias("points"),
        )
    )
    return LinearModel.fit(bins, "flagged_share", _TERMS, "binomial", weight="points")


def hazard_probability(model: LinearModel) -> Column:
    """Return the predicted probability that the hazard flag is true, or null if any log feature is null."""
    log_odds = clamp(model.predictor(), -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
    return when(all_not_null(LOG_FEATURES), 1 / (1 + exp(-log_odds))).alias(
        "probability"
    )


def classification_quality(scored: DataFrame) -> DataFrame:
    """Return one row of metrics: the ``flagged`` and ``unflagged`` counts, ``roc_auc`` and ``log_loss``.

    For the AUC, probabilities that match to five decimal places are treated as ties.
    """
    label = col(HAZARD_FLAG)
    probability = col("probability")
    log_loss = -log(
        greatest(when(label, probability).otherwise(1 - probability), lit(1e-15))
    )
    score_bins = (
        scored.dropna(subset=[HAZARD_FLAG, "probability"])
        .groupBy(floor(probability * 100_000).alias("level"))
        .agg(
            count_if(label).alias("hits"),
            count_if(~label).alias("misses"),
            F.sum(log_loss).alias("loss"),
        )
    )
    ranked = OrderedGroups.by_offset([], ["level"], width=1000).before(
        score_bins, lower=(F.sum, "misses")
    )
    return ranked.selectExpr(
        "zeroifnull(sum(hits)) AS flagged",
        "zeroifnull(sum(misses)) AS unflagged",
        "try_divide(sum(hits * (zeroifnull(lower) + misses / 2)), double(sum(hits)) * sum(misses)) AS roc_auc",
        "sum(loss) / sum(hits + misses) AS log_loss",
    )
