"""Daily approach volume forecasting."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, exp, lit, zeroifnull

from closepass.functions.dates import week_start
from closepass.plans.analysis.traffic import daily_counts
from closepass.plans.models.linear import LinearModel
from closepass.sources.dataset import read_table, create_local_dataframe
from closepass.sources.scratch import materialize

# Observing conditions have annual and lunar seasonality. Periods are in days and include the second harmonics.
_YEAR, _LUNAR_MONTH = 365.2425, 29.530588
_PERIODS = (_YEAR, _YEAR / 2, _LUNAR_MONTH, _LUNAR_MONTH / 2)

_FOURIER_TERMS = [
    f"{func}(t * {2 * math.pi / period}D)"
    for period in _PERIODS
    for func in ("sin", "cos")
]

# A whole week without rows is a missed load. The outage indicator keeps those days from biasing the other terms.
_TERMS = [f"t / {_YEAR}D", *_FOURIER_TERMS, "outage"]

# Ridge prior strength, in days of average volume. Shrinks seasonal terms that are collinear over a short history.
_PRIOR_DAYS = 7


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 1),
    days: int = 28,
) -> DataFrame:
    """Forecast daily approach counts from the trend and seasonality before ``first_day``, alongside the actuals.

    A count far below its forecast suggests incomplete ingestion. The model is a single regularized Poisson
    regression fitted on the full history, regardless of its length.
    """
    counts = materialize(daily_counts(read_table(spark, data_dir, "stored_approaches")))
    history = counts.where(col("day") < first_day)
    start, total = history.agg(F.min("day"), F.sum("approaches")).first()
    horizon = create_local_dataframe(
        spark, day=[first_day + timedelta(offset) for offset in range(days)]
    )

    def with_counts(calendar):
        return calendar.join(counts, "day", "left").select(
            "day",
            zeroifnull("approaches").alias("actual"),
            datediff("day", lit(first_day)).alias("t"),
        )

    forecast = lit(0.0)
    if start:
        history_days = (first_day - start).days
        calendar = spark.range(history_days).select(
            date_add(lit(start), col("id").cast("int")).alias("day")
        )
        is_outage = F.sum("actual").over(Window.partitionBy(week_start("day"))) == 0
        training = with_counts(calendar).withColumn("outage", is_outage.cast("int"))
        # Scale by the mean so the fit starts close enough to converge, even with a mix of zero and very large counts.
        mean = total / history_days
        model = LinearModel.fit(
            training,
            col("actual") / mean,
            _TERMS,
            "poisson",
            ridge=_PRIOR_DAYS / history_days,
        )
        forecast = mean * exp(model.predictor())
    return (
        with_counts(horizon)
        .withColumn("outage", lit(0))
        .select("day", "actual", forecast.alias("forecast"))
    )
