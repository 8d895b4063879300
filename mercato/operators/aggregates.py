"""Grouped aggregates.

Every operator here is a single hash aggregate (or two stacked ones), so
Spark combines partial results on the map side before the shuffle.  A key
holding a large share of the rows therefore costs one partial row per map
task, not one hot reducer.  Winners are picked with ``min_by`` over a struct
sort key, which is deterministic and also partially aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.quantiles import exact_median


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key (null keys form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], value: str | Column, name: str = "total") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def mean_by(df: DataFrame, keys: Sequence[str], value: str | Column, name: str = "mean",
            count_name: str | None = None) -> DataFrame:
    aggs = [F.avg(value).alias(name)]
    if count_name:
        aggs.append(F.count(value).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def desc_key(score: str | Column) -> Column:
    """Sort key that orders a numeric score from highest to lowest."""
    s = F.col(score) if isinstance(score, str) else score
    return -s


def argmax_by(df: DataFrame, keys: Sequence[str], item: str, score: str,
              name: str | None = None) -> DataFrame:
    """Item on the highest-scoring row of each group.

    Rows with a null score are ignored; ties go to the smallest item, a null
    item counting last.
    """
    it = F.col(item)
    order = F.struct(desc_key(score).alias("s"), it.isNull().alias("z"), it.alias("i"))
    return (df.where(F.col(score).isNotNull())
            .groupBy(*keys).agg(F.min_by(it, order).alias(name or item)))


def mode_by(df: DataFrame, keys: Sequence[str], item: str, name: str | None = None) -> DataFrame:
    """Most frequent non-null item per group; ties go to the smallest item.

    Two stacked aggregates: counts per (keys, item), then the winner per key.
    """
    counts = count_by(df.where(F.col(item).isNotNull()), [*keys, item], "_n")
    return argmax_by(counts, keys, item, "_n", name)


def peak_per_occurrence(df: DataFrame, keys: Sequence[str], value: str,
                        name: str = "ratio") -> DataFrame:
    """Group maximum divided by the number of rows that reach it."""
    counts = count_by(df.where(F.col(value).isNotNull()), [*keys, value], "_n")
    return counts.groupBy(*keys).agg(
        (F.max(value) / F.max_by("_n", value)).alias(name))


def tag_frequency(df: DataFrame, lists: Sequence[str | Column], name: str = "tag",
                  count_name: str = "count") -> DataFrame:
    """Occurrences of each element over one or more list columns."""
    cols = [F.col(c) if isinstance(c, str) else c for c in lists]
    merged = cols[0] if len(cols) == 1 else F.concat(*[F.coalesce(c, F.array().cast("array<string>")) for c in cols])
    return (df.select(F.explode(merged).alias(name))
            .groupBy(name).agg(F.count(F.lit(1)).alias(count_name)))


def profile(df: DataFrame) -> DataFrame:
    """Type, row count and null count of every column, one row per column.

    One pass computes every null count together; the result is unpivoted to
    rows.  Empty strings are not nulls.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    stack = [F.struct(F.lit(f.name).alias("column_name"),
                      F.lit(f.dataType.simpleString()).alias("data_type"),
                      F.col(f"_n{i}").alias("n_nulls")) for i, f in enumerate(fields)]
    return (wide.select(F.col("_rows").alias("n_rows"), F.explode(F.array(*stack)).alias("c"))
            .select("c.column_name", "c.data_type", "n_rows", "c.n_nulls"))


def summary_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """n, mean, exact median, population standard deviation, max and min.

    The median is the middle value, or the mean of the two middle values;
    see :mod:`mercato.operators.quantiles` for how it stays exact at scale.
    """
    vals = df.where(F.col(value).isNotNull())
    moments = vals.groupBy(*by).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("stddev"), F.max(value).alias("max"), F.min(value).alias("min"))
    med = exact_median(vals, value, by)
    if not by:
        return _one_row_join(moments, med)
    return moments.join(med, list(by), "left")


def _one_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put two single-row frames side by side without a join."""
    return a.select("*", *[b.select(F.col(c)).scalar().alias(c) for c in b.columns])
