import random

from rows import documents, odd_texts

from mercato.llm.language_id import fit, predict, with_known_language

SOUNDS = {"aa": ["ka", "ti", "ro", "mu"], "bb": ["sch", "ung", "ei", "ö"], "cc": ["ción", "que", "ll", "os"]}


def invented(lang, rnd, n):
    return " ".join("".join(rnd.choices(SOUNDS[lang], k=rnd.randint(1, 4))) for _ in range(n))


def test_held_out_texts_are_told_apart(spark):
    rnd = random.Random(8)
    langs = [rnd.choice(list(SOUNDS)) for _ in range(300)]
    texts = [invented(x, rnd, 30) for x in langs]
    model = fit(documents(spark, texts[:200], langs))
    rows = predict(documents(spark, texts[200:]), model).collect()
    assert sum(r.lang_pred == langs[200 + r.doc_id] for r in rows) >= 98
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    texts = odd_texts()
    langs = ["aa" if k % 2 else None for k in range(len(texts))]
    docs = documents(spark, texts, langs)
    rows = predict(docs, fit(docs)).collect()
    for row in rows:
        known = any(c.isalpha() for c in texts[row.doc_id] or "")
        assert (row.lang_pred, row.score) == (("aa", 1.0) if known else ("und", 0.0))
    kept = with_known_language(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if r.lang_pred == "aa"}


def test_other_languages_and_junk_go(spark):
    """All texts are made up, the random letters too."""
    rnd = random.Random(13)
    langs = [rnd.choice(list(SOUNDS)) for _ in range(600)]
    texts = [invented(x, rnd, rnd.choice([5, 30, 200])) for x in langs]
    junk = ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz ", k=200)) for _ in range(50)]
    other = ["Wszyscy ludzie rodzą się wolni i równi", "Все люди рождаются свободными и равными"]
    kept = with_known_language(documents(spark, texts + junk + other, langs + [None] * 52)).collect()
    assert {r.doc_id for r in kept} == set(range(600))


def test_without_labels_or_rows(spark):
    docs = documents(spark, ["some text", None])
    assert {r.lang_pred for r in predict(docs, fit(docs)).collect()} == {"und"}
    none = documents(spark, [])
    assert predict(none, fit(none)).count() == 0
