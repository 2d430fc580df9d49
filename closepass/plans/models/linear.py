"""Generalized linear models whose terms are SQL expressions.

Models are fitted with Spark ML and stored as a small table of terms and weights. Scoring uses a plain
column expression, so it works in both batch and streaming queries.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit

from closepass.functions.columns import ColumnOrName, as_column
from closepass.sources.dataset import create_local_dataframe
from closepass.sources.scratch import materialize
from closepass.sources.tables import Table

logger = logging.getLogger(__name__)

MODEL_SCHEMA = "term string, weight double"

_INTERCEPT = "1"

# A small ridge (L2) penalty keeps the weights finite when terms are collinear or classes are separable.
_RIDGE = 1e-4


@dataclass(frozen=True)
class LinearModel:
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        label: ColumnOrName,
        terms: Sequence[str],
        family: str,
        weight: str | None = None,
        ridge: float = _RIDGE,
    ) -> "LinearModel":
        """Fit a GLM for ``label`` with the canonical link of ``family``. For empty input, the predictor is always 0."""
        training_data = materialize(
            rows.select(
                as_column(label).cast("double").alias("label"),
                (col(weight) if weight else lit(1)).cast("double").alias("weight"),
                array(*map(expr, terms)).cast("array<double>").alias("features"),
            )
        )
        if training_data.isEmpty():
            logger.warning("There are no rows to learn from")
            return cls({_INTERCEPT: 0.0})
        estimator = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=ridge, tol=1e-3
        )
        model = estimator.fit(
            training_data.withColumn("features", array_to_vector(col("features")))
        )
        return cls(
            {
                _INTERCEPT: model.intercept,
                **dict(zip(terms, model.coefficients.tolist())),
            }
        )

    @classmethod
    def load(cls, table: Table) -> "LinearModel":
        return cls(dict(table.read().collect()))

    def save(self, table: Table) -> None:
        table.replace(
            create_local_dataframe(
                table.spark, term=list(self.weights), weight=list(self.weights.values())
            )
        )

    def predictor(self) -> Column:
        """Return the linear predictor: the weighted sum of the terms, before applying the inverse link function."""
        return expr(
            " + ".join(
                f"{weight!r}D * ({term})"
                for term, weight in sorted(self.weights.items())
            )
        )
