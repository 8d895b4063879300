"""Text quality by supervised subword embeddings.

Every word, pair of neighbouring words and run of 2 to 4 characters has a
vector, found by hash.  A document is the mean of its vectors, and a softmax
over two classes judges it.
Vectors and classes are learnt together by stochastic gradient descent.  The
classes are linear, so a learnt vector is worth one number, how far it moves the
score, and scoring a text takes only the mean of those numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.language_id import held_out
from mercato.sources.tables import read_table

BUCKETS = 1 << 16
BLOCK = 1 << 18  # characters hashed at a time
SAMPLE = 4000  # labelled documents that the model learns from
WIDTH = 8  # numbers in a vector
PASSES = 4
RATE = 0.3
SHORT = 20  # added to the number of a text's vectors, so that a few of them alone decide little
GOOD = 0.3  # least score of a text to keep
ODD = np.uint32(0x9E3779B1)
PLACES = np.cumprod(np.full(64, 0x85EBCA6B, np.uint32), dtype=np.uint32)  # factors by place in a word


def parts(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of a whole text's words and runs of characters, in blocks of bounded size."""
    for at in range(0, len(text or ""), BLOCK):
        codes = np.frombuffer(text[at: at + BLOCK].encode("utf-32-le", "surrogatepass"), "<u4")
        found, run = [], codes
        for n in range(1, min(4, len(codes))):
            run = (run[:-1] ^ run[:-1] >> np.uint32(15)) * ODD + codes[n:]
            found.append(run * ODD)
        inside = codes > 32
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        if len(edges):
            starts, lengths = edges[::2], edges[1::2] - edges[::2]
            place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            words = np.add.reduceat(codes[inside] * PLACES[place % 64], np.cumsum(lengths) - lengths, dtype=np.uint32)
            words = (words ^ words >> np.uint32(15)) * ODD
            # Pairs are told apart by the difference of their hashes, so all words that stand twice in a row count alike.
            found += [words, (words[1:] - words[:-1]) * ODD]
        if found:
            yield np.concatenate(found) >> np.uint32(16)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a text hits, and the share of the text that each has."""
    counts = np.zeros(BUCKETS, np.int64)
    for found in parts(text):
        counts += np.bincount(found, minlength=BUCKETS)
    hit = np.flatnonzero(counts)
    return hit, (counts[hit] / (counts.sum() + SHORT)).astype(np.float32)


@dataclass
class QualityModel:
    """``weights[bucket]`` is how far a vector moves the log-odds of the good class, and ``bias`` where they begin."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of the good class."""
        total, seen = 0.0, 0
        for found in parts(text):
            total += float(self.weights[found].sum(dtype=np.float64))
            seen += len(found)
        return float(1 / (1 + np.exp(-np.clip(total / (seen + SHORT) + self.bias, -500, 500))))


def learn(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> QualityModel:
    """Stochastic gradient descent over ``(buckets, their shares of the text, class)`` rows."""
    rnd = np.random.default_rng(1)
    vectors = rnd.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    classes, bias = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    steps = PASSES * len(rows)
    for step, k in enumerate(k for _ in range(PASSES) for k in rnd.permutation(len(rows))):
        buckets, shares, label = rows[k]
        rate = RATE * (1 - step / steps)
        own = vectors[buckets]
        text = shares @ own
        odds = np.exp((odds := text @ classes + bias) - odds.max())
        error = (odds / odds.sum() - (np.arange(2) == label)).astype(np.float32)
        # Scaled so that a text's mean moves equally far whatever the number of its vectors.
        vectors[buckets] = own - np.outer(shares, classes @ (error * (rate / max(shares @ shares, 1e-9))))
        classes -= rate * np.outer(text, error)
        bias -= rate * error
    return QualityModel((vectors @ (classes[:, 1] - classes[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit(labelled: DataFrame) -> QualityModel:
    """Learn from ``labelled(doc_id, text, good)``, where ``good`` is 0 or 1.

    At most ``SAMPLE`` rows, chosen by hash, are brought to one task, which learns from their whole texts.
    Without rows every text has the score 0.5.
    """

    def learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(*features(text), good) for batch in batches for text, good in zip(*(c.to_pylist() for c in batch.columns))]
        model = learn(rows)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.bias])], names=["weights", "bias"])

    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.xxhash64("text"), F.col("good")]
    sample = labelled.orderBy(*order).limit(SAMPLE).select("text", "good").coalesce(1)
    models = sample.mapInArrow(learnt, "weights binary, bias double").collect()
    row = next(iter(models), None)
    return QualityModel(np.frombuffer(row.weights, np.float32), row.bias) if row else QualityModel(np.zeros(BUCKETS, np.float32), 0.0)


def score(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs(doc_id, text)`` with the probability ``name`` that each text is good, from the text alone.

    Null and empty texts have the score of a text without words, which the model's bias gives.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", name])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, f"doc_id long, {name} double")


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of ``docs`` with their ``quality`` in ``labels`` as ``good``, but for the fifth of ids that is held out.

    Only as many labels are joined as the model learns from, so that texts needn't move to them.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("good"))
    known = known.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(SAMPLE)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every row of ``documents``, learnt from ``labels``; a fifth of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    found = score(docs, fit(labelled(docs, read_table(spark, data_dir, "labels"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
