import random

import numpy as np
from rows import documents, odd_texts

from mercato.llm.quality import features, fit, labelled, parts, score


def invented(rnd, good):
    """Made-up prose, or made-up junk: capitals, signs or one word again and again."""
    words = ["".join(rnd.choices(["ka", "ti", "ro", "mu", "sel"], k=rnd.randint(1, 4))) for _ in range(rnd.choice([8, 40, 300]))]
    if good:
        return " ".join(words) + "."
    kind = rnd.randrange(3)
    return [" ".join(words).upper() + "!!", " ".join(w + rnd.choice(["***", "$$$"]) for w in words), " ".join([words[0]] * len(words))][kind]


def test_held_out_texts_are_told_apart(spark):
    rnd = random.Random(4)
    good = [int(rnd.random() < 0.7) for _ in range(900)]
    texts = [invented(rnd, g) for g in good]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, g if k % 9 else None, 0) for k, g in enumerate(good)], "doc_id long, quality int, toxic int")
    known = labelled(docs, labels)
    learnt = {r.doc_id for r in known.collect()}
    rows = [r for r in score(docs, fit(known)).collect() if r.doc_id not in learnt]
    assert len(rows) > 200
    assert sum((r.score >= 0.3) == good[r.doc_id] for r in rows) >= 0.97 * len(rows)


def test_odd_texts_and_repeated_ids(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    model = fit(docs.selectExpr("doc_id div 2 as doc_id", "text", "cast(doc_id % 2 as int) as good"))
    rows = score(docs.union(docs), model).collect()
    assert len(rows) == 2 * len(texts)
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in rows if not texts[r.doc_id]} == {model.score("")}


def test_long_texts_are_read_whole():
    text = "a b " * 200_000
    assert sum(map(len, parts(text))) > 4 * 800_000 - 100
    assert np.isclose(features(text)[1].sum(), 1, atol=1e-3)


def test_without_labels_or_rows(spark):
    docs = documents(spark, ["some text", None])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score(docs, fit(labelled(docs, none))).collect()} == {0.5}
    assert score(documents(spark, []), fit(labelled(docs, none))).count() == 0
