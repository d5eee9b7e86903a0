"""Model fitting and persistence, so that saved models can score without retraining."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

from tillwise.scratch import materialize
from tillwise.sources.literals import create_literal_df
from tillwise.sources.tables import TableFolder, TableWrite

_RIDGE_PENALTY = 1e-4
_PRIOR_WEIGHT = 1e-3


@dataclass(frozen=True)
class FittedModel:
    """Trained model artifacts: a regression, lookup tables and scalar values, each optional."""

    regression: GeneralizedLinearRegressionModel | None = None
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    values: Mapping[str, object] = field(default_factory=dict)

    def save(self, catalog: TableFolder) -> "FittedModel":
        """Publish the model, replacing any previous one. Return a copy backed by the saved tables."""
        regression_path = None
        if self.regression:
            regression_path = f"regression/{uuid.uuid4().hex}"
            self.regression.save(f"{catalog.root}/{regression_path}")
        metadata = {
            "regression": regression_path,
            "tables": [*self.tables],
            "values": {**self.values},
        }
        catalog.publish(
            *(TableWrite(name, df) for name, df in self.tables.items()), model=metadata
        )
        return replace(self, tables={name: catalog.read(name) for name in self.tables})

    @classmethod
    def load(cls, catalog: TableFolder) -> "FittedModel":
        """Load the most recently saved model from ``catalog``."""
        metadata = catalog.notes["model"]
        regression = None
        if regression_path := metadata["regression"]:
            regression = GeneralizedLinearRegressionModel.load(
                f"{catalog.root}/{regression_path}"
            )
        tables = {name: catalog.read(name) for name in metadata["tables"]}
        return cls(regression, tables, metadata["values"])

    def predict(self, df: DataFrame, features: Sequence[Column]) -> DataFrame:
        """Add the regression's ``prediction`` column to ``df``."""
        features_df = df.withColumn(
            "features", array_to_vector(_to_double_array(features))
        )
        return self.regression.transform(features_df).drop("features")


def fit_regression(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: Literal["binomial", "poisson"],
    weight: Column | float = 1.0,
) -> GeneralizedLinearRegressionModel:
    """Fit a logistic or Poisson regression in a few passes over the training data.

    Two pseudo-observations with near-zero weight keep the fit well defined for a new shop that
    has no training data yet, or only one label value.
    """
    observed_df = train_df.select(
        _to_double_array(features), label.cast("double"), lit(weight)
    )
    prior_df = create_literal_df(
        train_df.sparkSession,
        [([0.0] * len(features), outcome, _PRIOR_WEIGHT) for outcome in (0.0, 1.0)],
        "features array<double>, label double, weight double",
    )
    combined_df = materialize(prior_df.coalesce(1).union(observed_df))
    features_df = combined_df.withColumn("features", array_to_vector("features"))
    return GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_RIDGE_PENALTY, tol=1e-3
    ).fit(features_df)


def _to_double_array(features: Sequence[Column]) -> Column:
    return array(*(feature.cast("double") for feature in features))
