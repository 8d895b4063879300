"""Token ids in compact files: patched frames of reference, in order of document.

A document's ids are cut into blocks.  A block stores its least id, the others'
differences to it in as few bits as serve most of them, and the few larger
differences in a list of exceptions.  The start of each block is indexed, so a
part of a long document can be read without unpacking what stands before it.
The blocks lie in Parquet files, which Spark writes whole or not at all on any
store and rewrites if an executor is lost.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.shared import piped, running_totals, with_global_offsets
from mercato.llm.tokens import encoding, tokenizer_file
from mercato.session import scratch_dir
from mercato.sources.tables import read_table

BLOCK = 4096  # ids
FITTING = 0.95  # share of a block's differences that its bit width holds
HEAD = struct.Struct("<IIIB")  # ids, least id, exceptions, bit width


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at least one id."""
    low = int(ids.min())
    above = ids - np.uint32(low)
    width = int(np.partition(above, k := int((len(ids) - 1) * FITTING))[k]).bit_length()
    odd = np.flatnonzero(above >> np.uint32(width)) if width < 32 else np.empty(0, np.intp)
    bits = np.unpackbits(above.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little", count=width)
    return b"".join((HEAD.pack(len(ids), low, len(odd), width), np.packbits(bits, bitorder="little").tobytes(),
                     odd.astype("<u4").tobytes(), above[odd].astype("<u4").tobytes()))


def unpack_block(data: bytes, at: int = 0) -> np.ndarray:
    """Ids of the block that begins at byte ``at``."""
    n, low, odd, width = HEAD.unpack_from(data, at)
    at += HEAD.size
    size = (n * width + 7) // 8
    above = np.zeros((n, 32), np.uint8)
    above[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, size, at), bitorder="little", count=n * width).reshape(n, width)
    ids = np.packbits(above, axis=1, bitorder="little").view("<u4").ravel()
    where, what = np.frombuffer(data, "<u4", 2 * odd, at + size).reshape(2, odd)
    ids[where] = what
    return ids + np.uint32(low)


def pack_ids(ids: np.ndarray) -> bytes:
    """Number of blocks, the byte where each begins, and the blocks."""
    packed = [pack_block(ids[k: k + BLOCK]) for k in range(0, len(ids), BLOCK)]
    starts = np.cumsum([4 + 8 * len(packed), *map(len, packed)])[:-1] if packed else np.empty(0)
    return b"".join((struct.pack("<I", len(packed)), starts.astype("<u8").tobytes(), *packed))


def unpack_ids(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """All ids, or those from ``first`` up to ``last``; only the blocks that hold them are unpacked."""
    starts = np.frombuffer(data, "<u8", struct.unpack_from("<I", data)[0], 4)
    last = len(starts) * BLOCK if last is None else last
    chosen = range(first // BLOCK, min(len(starts), -(-last // BLOCK)))
    ids = np.concatenate([np.empty(0, np.uint32), *(unpack_block(data, int(starts[k])) for k in chosen)])
    return ids[first % BLOCK if chosen else 0: last - first // BLOCK * BLOCK]


def write_tokens(docs: DataFrame, tokenizer_json: str, end_id: int, path: str) -> None:
    """Write the ids of all documents to new files under ``path``, in ascending order of ``doc_id``.

    Each document ends in ``end_id``; null and empty texts are that id alone.  Null
    ids come first, and rows that repeat a ``doc_id`` are written each.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [pack_ids(np.frombuffer(x.as_buffer(), "<u4")) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(blocks, pa.binary())],
                                             names=["doc_id", "n_tokens", "blocks"])

    # Texts are put in order before they are encoded: finding the ranges reads the rows once more.
    in_order = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = piped(in_order, "doc_id long, n_tokens long, blocks binary, part int, before long",
                 encoding(tokenizer_json, end_id), packed, running_totals("n_tokens"))
    rows.write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of all documents in the files.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [unpack_ids(x.as_py()).astype("<u4").tobytes() for x in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.binary())],
                                             names=["doc_id", "start", "n_tokens", "ids"])

    stored = with_global_offsets(spark.read.parquet(path), "n_tokens")
    return piped(stored.select("doc_id", "start", "n_tokens", "blocks"), "doc_id long, start long, n_tokens long, ids binary", unpacked)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all ``documents``, read the files back, and return each document's place and checksum."""
    path = scratch_dir(spark, "token-files")
    write_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 0, path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
