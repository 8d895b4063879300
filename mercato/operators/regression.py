"""Closed-form least squares over a DataFrame.

The fit is one aggregate of population covariance and variance, which Spark
computes with mergeable, numerically stable running moments.  A fit with
fewer than two points or a constant ``x`` has no defined slope and returns
nulls instead of infinities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def linear_fit(df: DataFrame, x: str | Column, y: str | Column) -> DataFrame:
    """One row: ``intercept`` and ``slope`` of ``y = intercept + slope * x``."""
    pts = df.select(_c(x).cast("double").alias("x"), _c(y).cast("double").alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    moments = pts.agg(F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"),
                      F.avg("x").alias("mx"), F.avg("y").alias("my"), F.count("x").alias("n"))
    slope = F.when((F.col("n") >= 2) & (F.col("vx") > 0), F.col("cxy") / F.col("vx"))
    return moments.select((F.col("my") - slope * F.col("mx")).alias("intercept"), slope.alias("slope"))


def threshold_fit(df: DataFrame, x: str | Column, value: str | Column, threshold: float) -> DataFrame:
    """Straight-line fit of the indicator ``value >= threshold`` on ``x``,
    reported as location ``u = -b0 / b1`` and scale ``s = 1 / b1``.

    This is a cheap linear stand-in for a logistic curve's location and
    scale, not a logistic regression.
    """
    pts = df.where(_c(x).isNotNull() & _c(value).isNotNull()).select(
        _c(x).alias("x"), (_c(value) >= threshold).cast("double").alias("y"))
    fit = linear_fit(pts, "x", "y")
    b1 = F.when(F.col("slope") != 0, F.col("slope"))
    return fit.select((-F.col("intercept") / b1).alias("u"), (F.lit(1.0) / b1).alias("s"))
