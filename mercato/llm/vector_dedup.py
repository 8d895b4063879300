"""Near-duplicate vectors: cells of spherical k-means, compared in blocks.

Centres are fitted on a bounded sample; every vector then belongs to the cell
of its nearest centre.  Two similar vectors can lie on either side of a border, so a
vector also visits each cell whose border is within the angle that similar
vectors can have between them.  No link is lost that way.
Products are taken between blocks of bounded size, and a block returns link counts
and just the links that hold its groups together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from mercato.llm.shared import connected_components, staged
from mercato.sources.tables import read_table

CELLS = 8
SAMPLE = 10_000  # vectors that the centres are fitted on
BLOCK = 8192  # vectors of a cell that are compared with as many others in one task


def unit(vectors: list) -> np.ndarray:
    """Vectors of length 1 in double precision, one in each row."""
    rows = np.array(vectors, np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of tiny and huge components in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(vectors: np.ndarray, cells: int, passes: int = 15) -> np.ndarray:
    """Spherical k-means: unit centres, begun from evenly spaced rows."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(cells, len(vectors))).astype(int)]
    for _ in range(passes):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.array([vectors[nearest == k].sum(axis=0) for k in range(len(centres))])
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def visits(vectors: np.ndarray, centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each vector, and which later cells may hold a vector with a cosine of ``least`` to it."""
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)[home]
    reach = np.sqrt(max(0.0, 1 - least * least)) + 1e-9 if least > 0 else 2.0
    border = near[np.arange(len(near)), home][:, None] - near
    return home, (border <= reach * apart) & (np.arange(len(centres)) > home[:, None])


def block_links(ids: np.ndarray, vectors: np.ndarray, copies: np.ndarray, own: np.ndarray, side: np.ndarray,
                least: float) -> Iterator[tuple[int, int, int]]:
    """``(node, node, n)`` for each vector with ``n`` links, and ``(a, b, 0)`` for links that connect every group.

    Compared are the vectors of the two sides, or all if there is one side;
    two visitors of a cell meet elsewhere.
    """
    both = side.any() and not side.all()
    left, right = (np.flatnonzero(~side), np.flatnonzero(side)) if both else (np.arange(len(ids)),) * 2
    links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for at in range(0, len(left), 256):
        rows = left[at: at + 256]
        near = (vectors[rows] @ vectors[right].T >= least) & (own[rows][:, None] | own[right])
        if not both:
            near &= right > rows[:, None]  # each pair once
        links[rows] += near @ copies[right]
        links[right] += copies[rows] @ near
        for row in np.flatnonzero(near.any(axis=1)):
            others = right[near[row]]
            groups, first = np.unique(group[others], return_index=True)
            joined = groups != group[rows[row]]
            for other in others[first[joined]]:
                yield int(ids[rows[row]]), int(ids[other]), 0
            if joined.any():
                group[np.isin(group, groups)] = group[rows[row]]
    for k in np.flatnonzero(links):
        yield int(ids[k]), int(ids[k]), int(links[k])


def similar_vectors(vectors: DataFrame, least: float, cells: int = CELLS) -> DataFrame:
    """Links and groups of ``vectors(vec_id, embedding, label)``: ``(vec_id, n_links, component_id, kept)``.

    Vectors with equal labels are linked if their cosine is ``least`` or more.
    Null labels and vectors that are null, empty, zero or not finite throughout link with
    nothing and are kept, as are rows without ``vec_id``.  Vectors of different length are never
    compared.  Equal vectors are compared once and all counted; ``vec_id`` tells vectors apart.
    """
    value = F.col("embedding")
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.exists(value, lambda x: x != 0)
              & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    nodes = staged(rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    sample = nodes.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(SAMPLE).toPandas()["embedding"]
    size = sample.map(len).mode().max() if len(sample) else 0
    centres = fit_centres(unit(sample[sample.map(len) == size].tolist()), cells) if size else np.empty((0, 0))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).to_pylist()
            fits = np.array([len(v) == size for v in values], bool)
            homes, away = np.zeros(len(values), int), np.zeros((len(values), len(centres)), bool)
            if fits.any():
                homes[fits], away[fits] = visits(unit([v for v, f in zip(values, fits) if f]), centres, least)
            where = [[int(h), *map(int, np.flatnonzero(a))] for h, a in zip(homes, away)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(where, pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "cells"])

    schema = nodes.select("label", "embedding", "node", "copies").schema.add("cells", ArrayType(IntegerType()))
    members = nodes.select("label", "embedding", "node", "copies").mapInArrow(placed, schema).select(
        "label", F.size("embedding").alias("length"), "embedding", "node", "copies", F.posexplode("cells").alias("visit", "cell"))
    members = staged(members, "vector-cells")
    key = ["label", "length", "cell"]
    blocks = members.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (members.join(blocks, key).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(*key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "node", "copies", "embedding", (F.col("visit") == 0).alias("own")))

    def compared(part: pd.DataFrame) -> pd.DataFrame:
        side = (part["block"] == part["high"]).to_numpy() & (part["low"] != part["high"]).to_numpy()
        if part["low"].iat[0] != part["high"].iat[0] and side.all() | ~side.any():
            return pd.DataFrame([], columns=["a", "b", "n"])
        found = block_links(part["node"].to_numpy(), unit(part["embedding"].tolist()), part["copies"].to_numpy(),
                            part["own"].to_numpy(), side, least)
        return pd.DataFrame(found, columns=["a", "b", "n"])

    links = staged(dealt.groupBy(*key, "low", "high").applyInPandas(compared, "a long, b long, n long"), "vector-links")
    counts = links.where("a = b").groupBy("a").agg(F.sum("n").alias("n"))
    groups = connected_components(links.where("a != b"))
    named = (nodes.join(counts, nodes.node == counts.a, "left").join(groups, "node", "left")
             .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    # Rows that cannot be linked find no partner here: their label is taken as null.
    left = rows.withColumn("label", F.when(usable, F.col("label")))
    return left.join(named, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every row of ``embeddings``."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"), least=0.93)
