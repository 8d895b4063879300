"""Personal data in texts: addresses and numbers, and words that give them away.

Addresses and numbers are found by their form.  A word can reveal one of them
too, if the two keep turning up in the same documents.  How much it reveals is measured
on all different texts: the pointwise mutual information of word and entity, as a share of the
information that the entity itself carries.  At 1 the word occurs with that
entity alone.  Words beyond a threshold are masked in every text
that holds the entity.  Edits of one text prove no more than the text itself:
word and entity must meet in several texts that differ in most of their words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.exact_dedup import normalised
from mercato.llm.shared import staged
from mercato.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"\w+")
NOT_DIGIT = re.compile(r"[^0-9]+")

TEXTS = 3  # different texts in which a word and an entity must meet, so that copies and edits prove nothing
SHINGLE = 5  # words in a row by which edits of a text are known
SKETCH = 12  # least shingle hashes of each text; two edits share most of them
DISCLOSED = 0.9  # share of an entity's information that a word may reveal
BROADCAST_ROWS = 200_000  # larger tables of words are joined by a shuffle

Span = tuple[int, int, int]  # start, place in KINDS, end


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def entities(text: str) -> list[Span]:
    """Addresses and numbers in order of their start."""
    found = [(start, 0, end) for start, end in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m.groups())]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text)
              if m.end() - m.start() < 40 and 12 <= len(d := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(d)]
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def free_words(text: str, spans: list[Span]) -> Iterator[re.Match[str]]:
    """Words that touch none of the spans, which are in order of their start."""
    at = 0
    for word in WORD.finditer(text):
        while at < len(spans) and spans[at][2] <= word.start():
            at += 1
        if at == len(spans) or spans[at][0] >= word.end():
            yield word


def all_spans(text: str, terms: list[str] | None) -> list[Span]:
    """Entities, and the given words where they do not touch one."""
    found = entities(text)
    if terms:
        wanted = set(terms)
        found += [(w.start(), 4, w.end()) for w in free_words(text, found) if w[0].lower() in wanted]
    return sorted(found)


def masked(text: str, spans: list[Span]) -> str:
    """Text with every span replaced by the name of its kind."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def text_key() -> Column:
    """Equal for texts that differ in white space only."""
    return F.xxhash64(normalised(F.col("text")))


def distinct_words(text: str, spans: list[Span]) -> list[str]:
    """Words that can reveal an entity, in lower case."""
    found = {w[0] for w in free_words(text, spans)} if spans else set(WORD.findall(text))
    return sorted({w.lower() for w in found})


def sketch(text: str, spans: list[Span]) -> list[int] | None:
    """The least hash of all runs of ``SHINGLE`` words outside the spans, under each of ``SKETCH`` hash functions.

    Texts with fewer words have none: too little stands in them to tell an edit from another text.
    """
    words = np.array([crc32(w[0].lower().encode()) for w in free_words(text, spans)], "u8")
    runs = len(words) - SHINGLE + 1
    if runs < 1:
        return None
    mixed = np.zeros(runs, "u8")
    for k in range(SHINGLE):
        mixed = (mixed ^ words[k: k + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return [int((mixed * np.uint64(2 * k + 1) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(1)).min()) for k in range(SKETCH)]


def contents(docs: DataFrame, with_entity: bool) -> DataFrame:
    """``(text_key, entities, words, sketch)``: what each text holds, of all texts or only of those with an entity.

    Only texts with an entity have a sketch.
    """

    def value(text: str, start: int, kind: int, end: int) -> str:
        found = text[start:end].lower() if kind == 0 else NOT_DIGIT.sub("." if kind == 1 else "", text[start:end])
        return f"{KINDS[kind]}:{found}"

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, len(batch), 256)):
                rows = [(key, sorted({value(text, *s) for s in spans}), distinct_words(text, spans), sketch(text, spans) if spans else None)
                        for key, text in zip(*(c.to_pylist() for c in part.columns)) if (spans := entities(text)) or not with_entity]
                types = (pa.int64(), pa.list_(pa.string()), pa.list_(pa.string()), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, types)],
                                                 names=["text_key", "entities", "words", "sketch"])

    texts = docs.where("text is not null").select(text_key().alias("text_key"), "text")
    return texts.mapInArrow(found, "text_key long, entities array<string>, words array<string>, sketch array<long>")


def originals(texts: DataFrame) -> DataFrame:
    """``(text_key, original)``: one text of each group of edits that hold the same entities.

    Two edits differ in some of their least hashes at most.  Texts that agree in the first two are
    reduced to one, those that are left by the next two, and so on; this leaves a single one even
    of many edits, while most texts that only share a passage remain.
    """
    left = texts.select("text_key", F.xxhash64("entities").alias("held"), "sketch")
    for k in range(0, SKETCH, 2):
        alike = F.coalesce(F.slice("sketch", k + 1, 2), F.array("text_key"))
        left = (left.groupBy("held", alike.alias("alike")).agg(F.min_by(F.struct("text_key", "sketch"), "text_key").alias("one"))
                .select("one.text_key", "held", "one.sketch"))
    return left.select("text_key", F.lit(True).alias("original"))


def sized(table: DataFrame) -> DataFrame:
    """The staged table, marked for broadcast if it has few enough rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def disclosed() -> Column:
    """Share of an entity's information that a word reveals; it falls with the number of documents with the word."""
    both = F.least("both", "with_term", "with_entity")
    information = F.log(F.col("n") / F.col("with_entity"))
    return F.when(information > 0, F.log(F.col("n") * both / (F.col("with_term") * F.col("with_entity"))) / information)


def disclosing_terms(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``(entity, term)``: words that reveal an entity, measured on all different texts."""
    total = docs.agg(F.count_distinct(text_key()).alias("n")).scalar()
    texts = texts.join(sized(staged(originals(texts), "original-texts")), "text_key", "left")
    different = F.count("original") >= TEXTS
    # An entity in fewer texts cannot meet any word often enough.
    present = (texts.select(F.explode("entities").alias("entity"), "original").groupBy("entity")
               .agg(F.count("*").alias("with_entity"), different.alias("often")).where("often").drop("often"))
    present = sized(staged(present, "entities"))
    # A word occurs in at least the texts that hold it and any entity.
    nearby = texts.select(F.explode("words").alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    together = (texts.select(F.explode("entities").alias("entity"), "words", "original").join(present, "entity")
                .select("entity", "with_entity", "original", F.explode("words").alias("term"))
                .groupBy("entity", "with_entity", "term").agg(F.count("*").alias("both"), different.alias("often"))
                .where("often").drop("often")
                .join(nearby, "term").withColumn("n", total))
    together = staged(together.where(disclosed() >= DISCLOSED).drop("with_term"), "entity-terms")
    terms = sized(staged(together.select("term").distinct(), "terms"))
    used = (contents(docs, with_entity=False).select("text_key", F.explode("words").alias("term")).join(terms, "term")
            .groupBy("term").agg(F.count_distinct("text_key").alias("with_term")))
    return together.join(used, "term").where(disclosed() >= DISCLOSED).select("entity", "term")


def with_terms(docs: DataFrame, column: str) -> DataFrame:
    """Documents with the words to mask in each, as one more column; null where there are none."""
    texts = (contents(docs, with_entity=True).groupBy("text_key")
             .agg(F.array_distinct(F.flatten(F.collect_set("entities"))).alias("entities"), F.first("words").alias("words"), F.first("sketch").alias("sketch")))
    texts = staged(texts, "entity-texts")
    revealing = sized(staged(disclosing_terms(docs.select("text"), texts), "revealing-terms"))
    chosen = (texts.select("text_key", "words", F.explode("entities").alias("entity"))
              .join(sized(staged(revealing.select("entity").distinct(), "revealed")), "entity")
              .select("text_key", "entity", F.explode("words").alias("term")).join(revealing, ["entity", "term"])
              .groupBy(F.col("text_key").alias(f"{column}_key")).agg(F.collect_set("term").alias(column)))
    chosen = sized(staged(chosen, "text-terms"))
    return docs.join(chosen, text_key() == chosen[f"{column}_key"], "left").select(docs["*"], column)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row: all spans as ``(kind, start, end)`` in code points, end exclusive.

    Null and empty texts have none.  Spans of one kind never overlap; those of
    different kinds can.  Rows that repeat a ``doc_id``, and those without
    one, are returned each with the spans of their own text.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in all_spans(text or "", terms)]
                     for text, terms in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], names=["doc_id", "spans"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return with_terms(docs, "terms").mapInArrow(found, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")


def without_personal_data(docs: DataFrame) -> DataFrame:
    """Documents with the same columns, each span in ``text`` replaced by the name of its kind; null text stays null."""
    at = docs.columns.index("text")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, terms = batch.columns
            texts = [t and masked(t, all_spans(t, w)) for t, w in zip(columns[at].to_pylist(), terms.to_pylist())]
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return with_terms(docs, "_".join([*docs.columns, "terms"])).mapInArrow(cleaned, docs.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every row of ``documents``."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("spans", lambda s: s.kind != "term")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
