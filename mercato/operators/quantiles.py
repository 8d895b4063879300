"""Exact and approximate quantiles.

Exact quantiles never hold a whole group in one aggregation buffer.  Values
are first compressed to ``(group, value, count)`` with a partially
aggregated group-by, so repeated values cost nothing, and each group is cut
into value ranges.  The ranges' totals tell which of them hold a wanted
rank; only those are sorted, the others are never moved.

Approximate quantiles use Spark's ``percentile_approx`` (a mergeable
Greenwald-Khanna summary), whose rank error is at most ``1/accuracy`` of
the group size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Value ranges that each group's distinct values are split into.
RANGES = 64


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Equi-join on ``keys`` treating null keys as equal (group keys may be null)."""
    if not keys:
        return _attach_single_row(left, right)
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def _attach_single_row(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.select("*", *[right.select(c).scalar().alias(c) for c in right.columns])


def _in_ranges(df: DataFrame, value: str, by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Distinct values per group with their count ``_c`` and value range ``_b``, and the ranges.

    A range has ``_bt`` rows of its group's ``_n``, and ``_off`` rows lie below it.  Ranges are cut
    at approximate quantiles of the distinct values, so a group holding most rows is spread evenly.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    if RANGES <= 1:
        keyed = counts.withColumn("_b", F.lit(0))
    else:
        cuts = counts.groupBy(*by).agg(F.percentile_approx(value, [i / RANGES for i in range(1, RANGES)], 10_000).alias("_cuts"))
        keyed = _join_on(counts, cuts, by) \
            .withColumn("_b", F.size(F.filter("_cuts", lambda c: c < F.col(value)))).drop("_cuts")
    group = Window.partitionBy(*by)
    through = F.sum("_bt").over(group.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0))
    ranges = keyed.groupBy(*by, "_b").agg(F.sum("_c").alias("_bt")) \
        .select("*", (through - F.col("_bt")).alias("_off"), F.sum("_bt").over(group).alias("_n"))
    return keyed, ranges


def _counted(keyed: DataFrame, ranges: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Values of the given ranges with ``_cum``, the number of values up to them in the whole group."""
    own = Window.partitionBy(*by, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return _join_on(keyed, ranges, [*by, "_b"]).withColumn("_cum", F.col("_off") + F.sum("_c").over(own))


def competition_rank(df: DataFrame, value: str, by: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: 1 plus the number of rows of the group with a greater ``value``, which must not be null.

    Equal values share a rank.  Unlike a window over the group, this spreads a large group over many tasks.
    """
    ranks = _counted(*_in_ranges(df, value, by), value, by).select(*by, value, (F.col("_n") - F.col("_cum") + 1).alias(name))
    return _join_on(df, ranks, [*by, value])


def _values_at(df: DataFrame, value: str, by: Sequence[str], ranks: Sequence[Callable[[Column], Column]]) -> tuple[DataFrame, list[Column]]:
    """Grouped rows and, for each of ``ranks``, the aggregate that gives the value there.

    A rank is worked out from the group's size and counted from 1.
    """
    keyed, ranges = _in_ranges(df, value, by)
    wanted = [rank(F.col("_n")) for rank in ranks]
    holds = [(rank > F.col("_off")) & (rank <= F.col("_off") + F.col("_bt")) for rank in wanted]
    found = _counted(keyed, ranges.where(reduce(or_, holds)), value, by)
    return found.groupBy(*by), [F.min(F.when(F.col("_cum") >= rank, F.col(value))) for rank in wanted]


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    by: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    """Discrete quantiles: for each p, the smallest value v such that at
    least ``p * n`` of the group's values are ``<= v``.  Never interpolated."""
    names = list(names or [f"p{int(round(p * 100))}" for p in probs])
    groups, values = _values_at(df, value, by, [lambda n, p=p: F.greatest(F.ceil(F.lit(p) * n), F.lit(1)) for p in probs])
    return groups.agg(*[v.alias(name) for v, name in zip(values, names)])


def exact_median(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "median") -> DataFrame:
    """Middle value, or the mean of the two middle values when the count is even."""
    groups, (low, high) = _values_at(df, value, by, [lambda n: F.floor((n + 1) / 2), lambda n: F.ceil((n + 1) / 2)])
    return groups.agg(((low + high) / 2).cast("double").alias(name))


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                     names: Sequence[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Quantiles with rank error at most ``n / accuracy``; each result is a
    value of the group."""
    names = list(names or [f"p{int(round(p * 100))}" for p in probs])
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    return (df.where(F.col(value).isNotNull()).groupBy(*by).agg(q.alias("_q"))
            .select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))
