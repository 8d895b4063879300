"""Training sequences of fixed length: documents in a row, cut at every window end.

Documents are tokenized once.  The first pass sums the tokens of each
partition, a prefix sum over these totals gives every document its place in
one long stream, and the second pass cuts documents where windows end.  Only
the very last window can be short.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.shared import piped, running_totals, staged, with_global_offsets
from mercato.llm.tokens import encoding, tokenizer_file
from mercato.sources.tables import read_table

PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack(docs: DataFrame, tokenizer_json: str, end_id: int, length: int = 2048) -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` tokens, in the documents' order.

    A piece has ``start`` (its document's tokens before it), its own ``length``,
    ``doc_tokens`` (all of its document's, with the end id), its ``sequence_id`` and its
    ``offset`` there, and ``ids`` as little-endian unsigned 32-bit integers.  A
    document that crosses window ends has a piece in each window.  Null and empty texts are an end
    id alone; rows that repeat a ``doc_id`` are packed each; no documents give no pieces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                at, tokens = row["start"], row["doc_tokens"]
                ends = [*range(length - at % length, tokens, length), tokens]
                for start, end in zip([0, *ends], ends):
                    window, offset = divmod(at + start, length)
                    rows.append((row["doc_id"], start, end - start, tokens, window, offset, row["ids"][4 * start: 4 * end]))
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            types = [*[pa.int64()] * 6, pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows
                                             else [pa.array([], t) for t in types], names=names)

    numbered = piped(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id long, doc_tokens long, ids binary, part int, before long",
                     encoding(tokenizer_json, end_id), running_totals("doc_tokens"))
    placed = with_global_offsets(staged(numbered, "packing"), "doc_tokens")
    return piped(placed.select("doc_id", "doc_tokens", "ids", "start"), PIECE, cut)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each part of every row of ``documents`` lies in sequences of 2,048 tokens, with its ids' checksum."""
    pieces = pack(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
