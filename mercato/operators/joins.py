"""Operators that relate rows to a statistic of their own group.

None of them materialises pairs: group statistics are aggregated and joined
back, or come from a scalar subquery that Spark evaluates once
and inlines as a literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.quantiles import exact_median


def member_totals_vs_mean(df: DataFrame, group: str, member: str, value: str) -> DataFrame:
    """Per (group, member): the member's summed value and the group's mean
    value per row, plus whether the member reaches that mean.

    The mean covers every row of the group, rows without a member included
    (they form a null member here and never qualify).  Means are aggregated
    from the per-member rows and joined back, so the members of a large group
    stay spread over many tasks.
    """
    per = df.groupBy(group, member).agg(F.sum(value).alias("member_total"),
                                        F.count(value).alias("_rows"))
    means = per.groupBy(F.col(group).alias("_group")).agg(
        (F.sum("member_total") / F.sum("_rows")).cast("double").alias("mean"))
    return (per.join(means, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
            .withColumn("is_member", F.col(member).isNotNull() & (F.col("member_total") >= F.col("mean")))
            .drop("_rows"))


def members_above_mean(df: DataFrame, group: str, member: str, value: str,
                       list_name: str = "members") -> DataFrame:
    """One row per group: its mean value per row and the sorted list of
    members whose total reaches it (empty when none).

    The list holds at most one entry per distinct member of the group; use
    :func:`member_totals_vs_mean` for the one-row-per-member form when
    groups have very many members.
    """
    per = member_totals_vs_mean(df, group, member, value)
    return per.groupBy(group).agg(
        F.first("mean").alias("mean"),
        F.sort_array(F.collect_list(F.when(F.col("is_member"), F.col(member)))).alias(list_name))


def closest_to_mean(totals: DataFrame, key: str, value: str) -> DataFrame:
    """Mean and exact median of ``value`` over all rows, and the key whose
    value is nearest the mean (ties to the smallest key).  Exactly one row,
    nulls when ``totals`` is empty."""
    mean = totals.select(F.avg(value)).scalar()
    dist = F.abs(F.col(value) - mean)
    nearest = totals.where(F.col(value).isNotNull()).agg(
        F.min_by(F.col(key), F.struct(dist.alias("d"), F.col(key).alias("k"))).alias(key))
    median = exact_median(totals, value)
    return nearest.select(mean.cast("double").alias("mean"),
                          median.select("median").scalar().alias("median"), key)
