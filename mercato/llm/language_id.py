"""Language of a text by multinomial naive Bayes over hashed character n-grams.

Learning counts the n-grams of all labelled texts, one small table for each
task, and sums the tables.  The model is a matrix of log-probabilities with a
column for each language and ``BUCKETS`` rows, 256 KB a language, which every
task receives; a text's score is the sum of the rows that its n-grams hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.sources.tables import read_table

BUCKETS = 1 << 16
BLOCK = 1 << 20  # characters hashed at a time
UNKNOWN = "und"
EXCERPTS = (16, 64, 256)  # characters; shorter texts have too few n-grams to tell a language from junk
LABELLED = 20  # held-out texts that a language needs for a least fit
ROOM = 1.5  # how far below the fit of 99 in 100 held-out texts a text may lie, so that unusual ones stay


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(text: str) -> np.ndarray | None:
    """Buckets of a text's single letters, pairs and triples, other characters read as spaces; None without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    known = letters()[codes]
    if not known.any():
        return None
    codes = np.where(known, codes, np.uint32(32))
    first, second = codes[:-1] * np.uint32(0x9E3779B1), codes[1:] * np.uint32(0x85EBCA77)
    pairs = first + second
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
    return np.concatenate([codes * np.uint32(0x165667B1), pairs, triples]) >> np.uint32(16)


def parts(text: str | None) -> Iterator[np.ndarray]:
    """The n-grams of a whole text in blocks of bounded size."""
    for at in range(0, len(text or ""), BLOCK):
        if (found := grams(text[at: at + BLOCK])) is not None:
            yield found


@dataclass
class LanguageModel:
    """``weights[bucket, k]`` is the log-probability of a bucket in language ``k``; ``prior[k]`` that of the language."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most probable language and its probability; ``und`` and 0 for a text without letters."""
        return self.judge(text)[:2]

    def judge(self, text: str | None) -> tuple[str, float, float]:
        """As ``predict``, and the text's fit: its mean log-probability for each n-gram in that language."""
        total, seen = self.prior.copy(), 0
        for found in parts(text):
            hit, times = np.unique(found, return_counts=True) if len(found) > BUCKETS else (found, None)
            rows = self.weights[hit]
            total += rows.sum(axis=0, dtype=np.float64) if times is None else times @ rows.astype(np.float64)
            seen += len(found)
        if not seen or not self.languages:
            return UNKNOWN, 0.0, 0.0
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum()), float((total[best] - self.prior[best]) / seen)


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled(text, lang)`` that have both; without any, every text is ``und``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}

        def rows(lang: str) -> pa.RecordBatch:
            table = tables.pop(lang)
            hit = np.flatnonzero(table)
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(hit), pa.string()), pa.array(hit.astype(np.int32)),
                                               pa.array(table[hit])], names=["lang", "bucket", "n"])

        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                if lang not in tables:
                    if len(tables) == 64:
                        yield rows(next(iter(tables)))
                    tables[lang] = np.zeros(BUCKETS + 1, np.int64)
                tables[lang][BUCKETS] += 1  # texts of the language
                for found in parts(text):
                    tables[lang][:BUCKETS] += np.bincount(found, minlength=BUCKETS)
        yield from map(rows, list(tables))

    texts = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = (texts.mapInArrow(counted, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"]) if languages else []] = counts["n"]
    grams_of, texts_of = table[:BUCKETS] + 0.5, table[BUCKETS]
    return LanguageModel(languages, np.log(grams_of / grams_of.sum(axis=0)).astype(np.float32), np.log(texts_of / texts_of.sum()))


def held_out(doc_id: Column) -> Column:
    """Whether a document is in the fifth that is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row, from its text alone; null text is ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x[0] for x in found], pa.string()),
                                              pa.array([x[1] for x in found], pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, lang_pred string, score double")


def least_fits(labelled: DataFrame, model: Broadcast[LanguageModel]) -> dict[str, float]:
    """Least fit of a text in each language, from labelled texts that the model has not learnt and their beginnings."""

    def fits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                lang, _, fit = model.value.judge(text)
                short = [model.value.judge(text[:n])[2] for n in EXCERPTS if n < len(text)]
                if lang != UNKNOWN and len(text) >= EXCERPTS[0]:
                    rows.append((lang, min([fit, *short])))
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in rows], pa.string()), pa.array([x[1] for x in rows], pa.float64())],
                                             names=["lang", "fit"])

    texts = labelled.where("text is not null and lang is not null").select("text")
    usual = texts.mapInArrow(fits, "lang string, fit double").groupBy("lang").agg(
        F.percentile_approx("fit", 0.01).alias("fit"), F.count("*").alias("n"))
    return {row.lang: row.fit - ROOM for row in usual.where(F.col("n") >= LABELLED).collect()}


def with_known_language(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Documents whose language can be told, with their columns as they are.

    The model learns from the documents' own labels.  Texts without letters and
    those whose best language has a probability under ``least_score`` go.  So do texts
    in other languages and junk, which fit their best language far worse than labelled
    texts do that were held out from learning.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs.where(~held_out(F.col("doc_id")))))
    least = least_fits(docs.where(held_out(F.col("doc_id"))), model)
    at = docs.columns.index("text")

    def known(text: str | None) -> bool:
        lang, score, fit = model.value.judge(text)
        return lang != UNKNOWN and score >= least_score and (len(text) < EXCERPTS[0] or fit >= least.get(lang, fit))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([known(x.as_py()) for x in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``; a fifth of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return predict(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
