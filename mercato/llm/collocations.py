"""Phrases whose words stand together more often than apart, mined in shards.

Documents are dealt into ``SHARDS`` shards.  A phrase that occurs ``least``
times in all must reach its share of that in at least one shard, so each shard
is mined completely at that lower support, and only phrases that are frequent in some
shard are then counted exactly over all documents.

A shard takes as many tasks as it needs.  It is mined by length: a longer phrase can
only be frequent if its beginning and its end are.  While mining, phrases are
64-bit codes, and what was found is kept as a set of marks of fixed size.  Two
phrases with one code, or one mark, can add a phrase to the exact count but never
hide one; the exact count compares the words themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.shared import staged
from mercato.sources.tables import read_table

SHARDS = 4
MARKS = 1 << 27  # bits for the phrases found of one length: 16 MB
BLOCK = 1 << 22  # bytes of text whose words are numbered together
UNKNOWN = "und"
#: A-Z in lower case, tabs as spaces, and every sign or line break that ends a piece as a line feed.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


class Words:
    """The words of some texts: ``vocabulary``, each word's ``number`` in it, and the ``piece`` it stands in."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"\n".join(texts).translate(FOLDED), np.uint8)
        ends_piece = data == 10
        letter = ~ends_piece & (data != 32)
        edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(ends_piece)[starts]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[letter])])
        coded = words.dictionary_encode()
        self.vocabulary = coded.dictionary.to_pylist()
        self.number = coded.indices.to_numpy().astype(np.int64)


def marked(marks: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each code's mark is set."""
    place = codes & np.uint64(64 * len(marks) - 1)
    return (marks[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def runs(words: Words, lang: str, size: int, found: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``size``: codes of the phrases from each word on, and which can be frequent by ``found``."""
    seed = xxhash.xxh3_64_intdigest(lang)
    own = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words.vocabulary), np.uint64, len(words.vocabulary))[words.number]
    codes, able = own, np.ones(len(own), bool)
    for n in range(1, size + 1):
        if n > 1:
            codes = (codes[:-1] ^ codes[:-1] >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + own[n - 1:]
            able = able[:-1] & able[1:] & (words.piece[:len(codes)] == words.piece[n - 1:])
        if n <= len(found):
            able[able] = marked(found[n - 1], codes[able])
        yield codes, able


def blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[str, Words]]:
    """Words of ``(text, lang)`` rows, language by language, from about ``most`` bytes of text at a time."""
    held, size = defaultdict(list), 0
    for batch in batches:
        texts = batch.column(0).cast(pa.binary())
        for text, lang in zip(texts, batch.column(1).to_pylist()):
            held[lang].append(text.as_py())
            size += len(held[lang][-1])
            if size > most:
                yield from ((k, Words(v)) for k, v in held.items())
                held, size = defaultdict(list), 0
    yield from ((k, Words(v)) for k, v in held.items())


def mine(texts: DataFrame, size: int, support: int, found: Broadcast[list[np.ndarray]]) -> np.ndarray:
    """Marks of all phrases of ``size`` words that occur ``support`` times in a shard."""
    block = BLOCK

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for lang, words in blocks(batches, block):
            *_, (codes, able) = runs(words, lang, size, found.value)
            codes, times = np.unique(codes[able], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), shard, np.int32)), pa.array(codes.view(np.int64)), pa.array(times)],
                                             names=["shard", "code", "n"])

    frequent = (texts.mapInArrow(counted, "shard int, code long, n long").groupBy("shard", "code").agg(F.sum("n").alias("n"))
                .where(F.col("n") >= support))
    place = F.col("code").bitwiseAND(MARKS - 1)
    bit = F.expr("shiftleft(1L, cast(code & 63 as int))")
    rows = frequent.groupBy(F.shiftright(place, 6).cast("int").alias("place")).agg(F.bit_or(bit).alias("bits")).toPandas()
    marks = np.zeros(MARKS // 64, np.uint64)
    marks[rows["place"]] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return marks


def count(texts: DataFrame, size: int, found: Broadcast[list[np.ndarray]]) -> DataFrame:
    """Exact occurrences ``(lang, words, phrase, n)`` of all phrases found, and of all words together as the null phrase."""
    block = BLOCK

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in blocks(batches, block):
            phrases, lengths, times = [None], [0], [len(words.number)]
            rank = np.zeros(len(words.number), np.int64)
            for n, (_, able) in enumerate(runs(words, lang, size, found.value), 1):
                at = np.flatnonzero(able)
                # The phrase without its last word has a number already; both numbers name the longer phrase.
                pairs = rank[at] * len(words.vocabulary) + words.number[at + n - 1]
                _, first, number, often = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
                rank[at] = number
                spelt = words.number[at[first][:, None] + np.arange(n)].tolist()
                phrases += [b" ".join([words.vocabulary[w] for w in phrase]) for phrase in spelt]
                lengths += [n] * len(first)
                times += often.tolist()
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases)), pa.array(lengths, pa.int32()), pa.array(phrases, pa.binary()).cast(pa.string()),
                                              pa.array(times, pa.int64())], names=["lang", "words", "phrase", "n"])

    return (texts.mapInArrow(counted, "lang string, words int, phrase string, n long")
            .groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")))


def part(first: Column, length: Column) -> Column:
    """Some consecutive words of ``phrase``."""
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def wide(count: str) -> Column:
    """A count as a decimal, so that products are exact beyond 64 bits."""
    return F.col(count).cast("decimal(20,0)")


def collocations(docs: DataFrame, least: int = 30, size: int = 4, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language in ``docs(text, lang)``: ``(lang, rank, phrase, a, l, r, n, score)``.

    Texts lose their capitals A-Z, are cut into pieces at ``. , ; : ! ?`` and line breaks, and into words at spaces and
    tabs; a phrase has 2 to ``size`` words of one piece and occurs ``a`` times, at least ``least``.  Cut in two after any
    of its words, with parts that occur ``l`` and ``r`` times, it scores ``floor(2000000 * a / (l + r))``; its lowest
    cut counts, and of equal ones the first.  Phrases of which 80 in 100 occurrences lie in the same longer phrase are left
    out.  ``n`` is the number of words of the language.  Equal scores are ordered by ``a``, then by phrase.

    Null text is empty, and a null language is ``und``.  Every row counts, repeated ones too; an empty table has no phrases.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang")).where("text is not null")
    context, found = docs.sparkSession.sparkContext, []
    for n in range(1, size + 1):
        known = context.broadcast(found)
        found = [*found, mine(texts, n, (least - 1) // SHARDS + 1, known)]
        known.unpersist()
    counts = staged(count(texts, size, context.broadcast(found)).where((F.col("n") >= least) | F.col("phrase").isNull()), "phrases")
    phrases = counts.where("phrase is not null")
    longer = phrases.where("words > 1")

    lengths = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    cuts = longer.select("lang", "phrase", "words", F.col("n").alias("a"), lengths.alias("k")).select(
        "*", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("tail"))
    cuts = (cuts.join(phrases.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
            .join(phrases.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"]))
    score = F.expr("cast(2000000 * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0))) as bigint)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = (longer.where("words > 2").select("lang", "phrase", "words", "n", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("k"))
             .select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("k") + 1)).alias("at"))
             .select("lang", part(F.col("at"), F.col("k")).alias("phrase"), "n")
             .groupBy("lang", "phrase").agg(F.max("n").alias("around")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * wide("around") < 80 * wide("a")))

    # A language can hold most phrases, so the best are first taken from parts of it.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    dealt = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("deal"))
    best = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "deal").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("phrase is null").select("lang", F.col("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language in ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
