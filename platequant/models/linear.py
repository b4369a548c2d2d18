"""Linear models: fitted by MLlib, stored as a small table, and applied as an ordinary column expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platequant.plans.workspace import checkpoint
from platequant.sources.paths import literal_path

_SCHEMA = "intercept double, weights map<string, double>"

# Fitting merges partial sums in nondeterministic order. Rounding the weights makes scores bit-for-bit reproducible.
_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        feature_cols: Sequence[str],
        family: Literal["gaussian", "binomial"],
        reg_param: float,
    ) -> LinearModel:
        """Fit a ridge regression of ``label`` on non-null feature columns: linear, or logistic if ``binomial``.

        Two pseudo-observations at the origin with opposite labels act as a neutral prior, so the fit is well
        defined even with little or no training data.
        """
        negative_label = 0 if family == "binomial" else -1
        prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
            f"double(IF(id = 0, {negative_label}, 1)) AS label",
            *(f"0D AS {name}" for name in feature_cols),
        )
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        training_data = checkpoint(
            assembler.transform(
                examples.select("label", *feature_cols).unionByName(prior)
            )
        )
        model = GeneralizedLinearRegression(
            family=family, regParam=reg_param, tol=1e-4
        ).fit(training_data)
        weights = (round(float(weight), _DECIMALS) for weight in model.coefficients)
        return cls(
            round(model.intercept, _DECIMALS),
            dict(zip(feature_cols, weights, strict=True)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by ``save``."""
        return cls(*spark.read.schema(_SCHEMA).parquet(literal_path(path)).first())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table."""
        weights = F.create_map(
            *(F.lit(item) for entry in self.weights.items() for item in entry)
        )
        model_df = spark.range(1, numPartitions=1).select(
            F.lit(self.intercept).alias("intercept"), weights.alias("weights")
        )
        model_df.write.parquet(path)

    def score(self) -> Column:
        """Return the linear predictor as a column expression."""
        terms = (
            f"{weight!r}D * {name}" for name, weight in sorted(self.weights.items())
        )
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))
