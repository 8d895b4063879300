"""K-means run separately inside each group, from given starting centres.

Spark ML's ``KMeans`` fits one model per DataFrame and chooses its own
starting centres, so grouped k-means with fixed starts is written here as
plain DataFrame steps:

* the centres of every group are gathered into one small array per group
  and joined to the points on the group key; Spark broadcasts that table
  where it is small, so that points need not move;
* a point's nearest centre is ``array_min`` over ``(squared distance, id)``
  structs, which breaks ties towards the smallest id;
* new centres are a partially aggregated mean per (group, id).

The iterative fit keeps its centres in such a table too and collects nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mercato.session import scratch_dir

def seed_centroids(points: DataFrame, by: str, features: Sequence[str], k: int, seed: int) -> DataFrame:
    """``k`` starting centres per group, uniform within each feature's
    [min, max] over the whole table.

    Coordinates are hashed from (seed, group, id, feature), so they do not
    depend on partitioning or row order.
    """
    groups = points.where(F.col(by).isNotNull()).select(by).distinct()
    base = groups.select(by, F.explode(F.sequence(F.lit(1), F.lit(k))).alias("centroid_id"))
    cols = [by, "centroid_id"]
    for f in features:
        lo = points.select(F.min(f)).scalar()
        hi = points.select(F.max(f)).scalar()
        h = F.xxhash64(F.lit(seed), F.col(by), F.col("centroid_id"), F.lit(f))
        unit = (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))
        cols.append((lo + (hi - lo) * unit).cast("double").alias(f))
    return base.select(*cols)


def _centre_array(centroids: DataFrame, by: str, features: Sequence[str], name: str) -> DataFrame:
    return centroids.groupBy(by).agg(
        F.collect_list(F.struct(F.col("centroid_id").alias("id"),
                                *[F.col(f).cast("double").alias(f) for f in features])).alias(name))


def _nearest(points_col: Sequence[Column], centres: str, features: Sequence[str]) -> Column:
    def dist(c):
        total = None
        for p, f in zip(points_col, features):
            d = (p - c[f]) * (p - c[f])
            total = d if total is None else total + d
        return F.struct(total.alias("d"), c["id"].alias("id"))

    return F.array_min(F.transform(F.col(centres), dist))["id"]


def assign(points: DataFrame, centroids: DataFrame, by: str, features: Sequence[str],
           name: str = "centroid_id") -> DataFrame:
    """Add the id of each point's nearest centre of its own group; points of
    groups without centres are dropped."""
    arr = _centre_array(centroids, by, features, "_centres")
    joined = points.join(arr, by, "inner")
    return joined.withColumn(name, _nearest([F.col(f) for f in features], "_centres", features)) \
        .drop("_centres")


def kmeans_step(points: DataFrame, centroids: DataFrame, by: str, features: Sequence[str]) -> DataFrame:
    """One Lloyd update: mean of the points assigned to each centre, with
    ``n_points``.  Centres that attract no point disappear."""
    assigned = assign(points, centroids, by, features)
    return assigned.groupBy(by, "centroid_id").agg(
        *[F.avg(f).alias(f) for f in features], F.count(F.lit(1)).alias("n_points"))


def points_frame(points: DataFrame, by: str, features: Sequence[str]) -> DataFrame:
    cond = F.col(by).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return points.where(cond).select(by, *[F.col(f).cast("double").alias(f) for f in features])


def kmeans(spark: SparkSession, points: DataFrame, centroids: DataFrame, by: str,
           features: Sequence[str], max_updates: int = 20) -> DataFrame:
    """Lloyd iterations per group until no assignment changes, or
    ``max_updates`` updates.

    Each pass over the points assigns them under both the previous and the
    current centres, so one scan yields the next centres and the number of
    points whose assignment changed, per group.  A group stops as soon as
    nothing changed for it; the loop ends when every group has stopped.
    Returns the final centres with ``n_points`` (the points they are the
    mean of) and ``iterations`` (updates done for the group).

    Centres stay a table of one row per group, written after every pass, so
    their number is not limited by the driver and a lost executor repeats
    one pass at most.
    """
    pts = points_frame(points, by, features).persist(StorageLevel.MEMORY_AND_DISK)
    centre = F.struct(F.col("centroid_id").cast("int").alias("id"), *[F.col(f).cast("double").alias(f) for f in features],
                      F.lit(None).cast("long").alias("n"))
    groups = centroids.groupBy(by).agg(F.collect_list(centre).alias("_cur")).select(
        by, "_cur", F.when(F.lit(False), F.col("_cur")).alias("_prev"), F.lit(0).alias("iterations"), F.lit(True).alias("_moving"))
    try:
        for _ in range(max_updates):
            moving = Observation()
            path = scratch_dir(spark, "kmeans")
            _next_centres(pts, groups, by, features).observe(moving, F.count_if("_moving").alias("groups")).write.parquet(path)
            groups = spark.read.schema(groups.schema).parquet(path)
            if not moving.get["groups"]:
                break
    finally:
        pts.unpersist()
    return groups.select(by, F.explode("_cur").alias("c"), "iterations").where("c.n IS NOT NULL").select(
        by, F.col("c.id").alias("centroid_id"), *[F.col("c")[f].alias(f) for f in features], F.col("c.n").alias("n_points"), "iterations")


def _next_centres(pts: DataFrame, groups: DataFrame, by: str, features: Sequence[str]) -> DataFrame:
    """One pass: groups whose points changed their centre get new ones, the others stop moving."""
    columns = [F.col(f) for f in features]
    assigned = pts.join(groups.where("_moving").select(by, "_cur", "_prev"), by).select(
        by, *features, _nearest(columns, "_cur", features).alias("id"), _nearest(columns, "_prev", features).alias("_before"))
    means = assigned.groupBy(by, "id").agg(*[F.avg(f).alias(f) for f in features], F.count(F.lit(1)).alias("n"),
                                           F.count_if(~F.col("id").eqNullSafe(F.col("_before"))).alias("_changed"))
    found = means.groupBy(by).agg(F.collect_list(F.struct("id", *features, "n")).alias("_new"), F.sum("_changed").alias("_changed"))
    moves = F.coalesce(F.col("_changed") > 0, F.lit(False))
    return groups.join(found, by, "left").select(
        by, F.when(moves, F.col("_new")).otherwise(F.col("_cur")).alias("_cur"),
        F.when(moves, F.col("_cur")).otherwise(F.col("_prev")).alias("_prev"),
        (F.col("iterations") + moves.cast("int")).alias("iterations"), moves.alias("_moving"))
