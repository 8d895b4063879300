"""Helpers that several corpus operators use: staging, running offsets, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.session import scratch_dir

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def staged(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` once to the cluster's shared scratch folder and read it back.

    Later steps then start from files that outlive any executor, and a result
    that is read twice is computed once.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def piped(df: DataFrame, schema: str | T.StructType, *steps: Step) -> DataFrame:
    """Send Arrow batches through several steps in one worker process, a few hundred rows at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch.slice(at, 256) for batch in batches for at in range(0, len(batch), 256))
        for step in steps:
            batches = step(batches)
        return batches

    return df.mapInArrow(run, schema)


def running_totals(size: str) -> Step:
    """Step that adds ``part`` (the partition) and ``before`` (sum of ``size`` over its earlier rows).

    Stage the result before using it, so that both columns stay as written
    whatever is recomputed later.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch.column(batch.schema.get_field_index(size)).cast(pa.int64())
            ends = pc.add(pc.cumulative_sum(sizes), total)
            columns = [*batch.columns, pa.array([part] * len(batch), pa.int32()), pc.subtract(ends, sizes)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "part", "before"])
            total = ends[-1].as_py() if len(batch) else total

    return number


def with_global_offsets(df: DataFrame, size: str) -> DataFrame:
    """Replace ``part`` and ``before`` by ``start``: the sum of ``size`` over all earlier rows.

    Only one total for each partition is gathered and summed up; that table
    has as many rows as the job had tasks, which bounds the broadcast.
    """
    totals = df.groupBy("part").agg(F.sum(size).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    return (df.join(F.broadcast(offsets), "part")
            .withColumn("start", F.col("offset") + F.col("before"))
            .drop("part", "before", "offset"))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node in ``links(a, b)``: rows ``(node, component)``.

    The component is its smallest node.  Each pass hangs all larger neighbours
    of a node, then the node itself, under the smallest neighbour; the links
    stay on the cluster and their number never grows beyond nodes plus links.
    Self links and null ends are ignored; without links the result is empty.
    """
    a, b = F.col("a"), F.col("b")
    links = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    before = None
    while True:
        links = staged(links, "components")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        links = (both.join(lowest, "a").where(b > a)
                 .select(b.alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (links.join(lowest, "a").where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.withColumnRenamed("low", "b")).distinct())
    return (links.select(a.alias("node"), b.alias("component"))
            .unionByName(links.select(b.alias("node"), b.alias("component")).distinct()))
