"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

A fingerprint has a bit set where more than half of the hashes of a text's
word shingles have it.  Candidates share most of their fingerprint's bytes:
of ``4 * radius`` equal blocks of bits, two fingerprints within ``radius`` differ in
``radius`` blocks at most, so they agree on some choice of the others.  What
is left free in such a bucket is 16 bits, so no bucket ever holds more than
65,536 distinct fingerprints, whatever the data.  Within a bucket the
fingerprints are stored as vertical bit planes, and one pass over the planes
updates the distances from one fingerprint to all others at once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.shared import connected_components, staged
from mercato.sources.tables import read_table

BITS = 64
BLOCK = 1 << 16  # shingles hashed at a time, which bounds the memory of a very long text


def simhash(text: str, words: int, seed: int = 42) -> int:
    """Fingerprint of a text as an unsigned 64-bit number; 0 if it has no word."""
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(tokens))
    starts, ends = starts[: len(tokens) - width + 1], ends[width - 1:]
    set_bits = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at: at + BLOCK].tolist(), ends[at: at + BLOCK].tolist())
        hashes = np.array([digest(line[s:e], seed) for s, e in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document, the fingerprint as a signed long; null text is empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(x.as_py() or "", words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def spanning_links(prints: list[int], radius: int) -> list[tuple[int, int]]:
    """Links between distinct fingerprints within ``radius`` bits: enough to connect each group.

    Every link is a pair within the radius, and two fingerprints are
    connected by the result exactly if they are by all such pairs.
    """
    n, full = len(prints), (1 << len(prints)) - 1
    varying = 0
    for x in prints:
        varying |= x ^ prints[0]
    planes = []  # (bit, plane): plane has bit i set if fingerprint i has the bit
    for bit in (1 << k for k in range(BITS) if varying >> k & 1):
        planes.append((bit, int("".join("1" if x & bit else "0" for x in reversed(prints)), 2)))
    digits = radius.bit_length()
    start = (1 << digits) - 1 - radius  # so that the counters overflow at radius + 1
    first = [full if start >> k & 1 else 0 for k in range(digits)]
    links, unseen = [], full
    while unseen:
        seed = unseen & -unseen
        unseen ^= seed
        queue = [seed.bit_length() - 1]
        while queue and unseen:
            at = queue.pop()
            beyond, counters = 0, first.copy()
            for bit, plane in planes:
                carry = plane ^ full if prints[at] & bit else plane
                for k in range(digits):
                    counters[k], carry = counters[k] ^ carry, counters[k] & carry
                beyond |= carry
                if not unseen & ~beyond:
                    break
            near = unseen & ~beyond
            unseen ^= near
            while near:
                low = near & -near
                near ^= low
                queue.append(low.bit_length() - 1)
                links.append((prints[at], prints[queue[-1]]))
    return links


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all ``fingerprint`` values within ``radius`` bits of each other."""
    blocks = 4 * radius
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in kept)
             for kept in itertools.combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
                     for k, m in enumerate(signed)])
    buckets = (prints.select("fingerprint", F.explode(keys).alias("key"))
               .groupBy("key.choice", "key.bits").agg(F.collect_list("fingerprint").alias("prints"))
               .where(F.size("prints") > 1).select("prints"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [x for group in batch.column(0) for x in spanning_links(
                [v & (1 << BITS) - 1 for v in group.as_py()], radius)]
            ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return buckets.mapInArrow(compared, "a long, b long")


def near_duplicates(docs: DataFrame, words: int, radius: int) -> DataFrame:
    """Near-duplicate groups: ``(doc_id, fingerprint, component_id)`` for every document.

    Documents are linked if their fingerprints differ in ``radius`` bits or fewer
    (1 at least);
    ``component_id`` is the smallest ``doc_id`` that links reach.  Texts without
    a word, null ones included, have fingerprint zero and are linked like any
    other.  Rows that repeat a ``doc_id`` are returned each; a null ``doc_id`` takes part in
    links and never names a group.  Equal fingerprints are one node, so copies are never paired.
    """
    prints = staged(with_fingerprints(docs, words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_links(distinct.select("fingerprint"), radius))
    labelled = (distinct.join(groups, distinct.fingerprint == groups.node, "left")
                .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    labelled = staged(labelled, "fingerprint-groups")
    lowest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = labelled.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, data_dir: str, words: int = 3, radius: int = 2) -> DataFrame:
    """Near-duplicate group of every row of ``documents``, fingerprints in hexadecimal."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), words, radius)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
