"""Least-squares lines in several measures, fitted from sums that tasks add up."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class LinearModel:
    """prediction = intercept + sum of coefficient * feature."""

    features: list[str]
    coefficients: list[float]
    intercept: float
    target_mean: float

    def predict(self) -> Column:
        """The prediction as an expression of the feature columns."""
        return sum((F.col(f).cast("double") * F.lit(c) for f, c in zip(self.features, self.coefficients)),
                   F.lit(self.intercept))

    def table(self, df: DataFrame) -> DataFrame:
        """(feature, coefficient), the intercept first, in the session of ``df``."""
        rows = [("intercept", self.intercept), *zip(self.features, self.coefficients)]
        return df.sparkSession.createDataFrame(rows, "feature string, coefficient double")


def fit_linear(df: DataFrame, features: list[str], target: str) -> LinearModel:
    """Fit ``target`` on ``features`` over rows where all of them are present.

    The first aggregate finds each column's mean and deviation, the second the products of all
    pairs of standardized columns; both are a few numbers however many rows there are.  Constant
    features get the coefficient 0, and features that repeat each other share one effect, so the
    fit has the least squares even where its coefficients are not unique.
    """
    columns = [*features, target]
    rows = df.select(*[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(columns)]).dropna()
    moments = rows.agg(*[f(f"_{i}") for i in range(len(columns)) for f in (F.avg, F.stddev_pop)]).first()
    if moments[0] is None:
        raise ValueError("no complete rows to fit")
    means, scales = moments[0::2], [s or 1.0 for s in moments[1::2]]
    z = [(F.col(f"_{i}") - F.lit(means[i])) / F.lit(scales[i]) for i in range(len(columns))]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = rows.agg(*[F.avg(z[i] * z[j]) for i, j in pairs]).first()
    products = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    slopes = np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=1e-12)[0]
    coefficients = [float(b * scales[-1] / s) for b, s in zip(slopes, scales)]
    intercept = means[-1] - sum(c * m for c, m in zip(coefficients, means))
    return LinearModel(list(features), coefficients, float(intercept), float(means[-1]))
