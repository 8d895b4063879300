"""All addresses and numbers here are made up."""

import random
import re

import pytest
from rows import documents, odd_texts

from mercato.llm.pii import entities, find_personal_data, luhn, without_personal_data

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plainly(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            fits = [lambda: True, lambda: all(int(p) <= 255 for p in m[0].split(".")),
                    lambda: 12 <= len(digits) <= 19 and luhn(digits), lambda: 9 <= len(digits) <= 15][kind]
            if fits():
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_luhn():
    assert luhn("4111111111111111") and not luhn("4111111111111112") and luhn("0" * 12)


def test_entities_agree_with_the_patterns():
    rnd = random.Random(6)
    signs = ["a", "b@", "@", ".", "-", "_", " ", "+", "1", "25", "255", "1.2.3.4", "+1 (", ")", "4111 1111 1111 1111", "\n", "é", "\u0663"]
    for text in ["".join(rnd.choices(signs, k=rnd.randint(1, 25))) for _ in range(20_000)]:
        assert entities(text) == plainly(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 100_000, "a@" * 100_000, "+1" * 100_000, "x@" + "a." * 100_000):
        entities(text)


def test_a_word_that_always_stands_by_an_entity_is_masked(spark):
    rnd = random.Random(9)
    words = ["".join(rnd.choices("abcdefgh", k=2)) for _ in range(30)]
    fill = lambda n: " ".join(rnd.choices(words, k=n))
    texts = [f"{fill(20)} {fill(9)} Zorblatt zorb@mail.test {fill(20)}" for _ in range(6)] + [fill(40) for _ in range(200)] + odd_texts()
    docs = documents(spark, texts)
    rows = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    for k in range(6):
        assert [(s.kind, texts[k][s.start:s.end]) for s in rows[k]] == [("term", "Zorblatt"), ("email", "zorb@mail.test")]
    assert len(rows) == len(texts) and not any(rows[k] for k in range(6, len(texts)))
    clean = without_personal_data(docs)
    assert clean.schema == docs.schema
    after = {r.doc_id: r.text for r in clean.collect()}
    assert all(after[k].count("[term] [email]") == 1 and "orb" not in after[k] for k in range(6))
    assert all(after[k] == texts[k] for k in range(6, len(texts)))


def test_copies_prove_nothing(spark):
    texts = ["unique words around a@b.test stand here"] * 50 + ["other text"] * 50
    spans = [r.spans for r in find_personal_data(documents(spark, texts)).collect()]
    assert {s.kind for row in spans for s in row} == {"email"}


@pytest.mark.parametrize("edits", [3, 50])
def test_edits_of_an_article_keep_its_words(spark, edits):
    rnd = random.Random(edits)
    fill = lambda n: ["".join(rnd.choices("abcdefgh", k=2)) for _ in range(n)]
    article = [f"subject{k}" for k in range(60)] + fill(60)
    rnd.shuffle(article)
    texts = []
    for _ in range(edits):
        words = list(article)
        for at in rnd.sample(range(len(words)), 2):
            words[at] = rnd.choice(fill(3))
        texts.append(" ".join(words) + " desk@news.test")
    names = [" ".join(fill(60)) + " regards, Zorblatt zorb@mail.test" for _ in range(6)]
    others = [" ".join(fill(40)) for _ in range(200)]
    rows = {r.doc_id: r.spans for r in find_personal_data(documents(spark, texts + names + others)).collect()}
    assert all([s.kind for s in rows[k]] == ["email"] for k in range(edits))
    assert all("Zorblatt" in {names[k][s.start:s.end] for s in rows[edits + k]} for k in range(6))


def test_a_name_in_a_fixed_signature_is_masked(spark):
    rnd = random.Random(10)
    fill = lambda: " ".join("".join(rnd.choices("abcdefgh", k=2)) for _ in range(40))
    signature = "Kind regards from your friendly advisor at the office, Zorblatt zorb@mail.test"
    texts = [f"{fill()} {signature}" for _ in range(6)] + [fill() for _ in range(200)]
    rows = {r.doc_id: r.spans for r in find_personal_data(documents(spark, texts)).collect()}
    for k in range(6):
        assert "Zorblatt" in {texts[k][s.start:s.end] for s in rows[k] if s.kind == "term"}


def test_words_anywhere_in_the_documents_of_an_entity_are_masked(spark):
    rnd = random.Random(11)
    fill = lambda: " ".join("".join(rnd.choices("abcdefgh", k=2)) for _ in range(60))
    texts = [f"Zorblatt {fill()}. Write to zorb@mail.test today. {fill()} Quuxcorp" for _ in range(6)]
    texts += [f"Plimsy plim@mail.test Vontrap{' ' * k}{'.' * k}" for k in range(6)] + [fill() for _ in range(200)]
    docs = documents(spark, texts)
    rows = {r.doc_id: r.spans for r in find_personal_data(docs.selectExpr("nullif(doc_id, 0) doc_id", "text")).collect()}
    for k in range(12):
        terms = {texts[k][s.start:s.end] for s in rows[k or None] if s.kind == "term"}
        assert terms >= ({"Zorblatt", "Quuxcorp"} if k < 6 else {"Plimsy", "Vontrap"})
    assert not any(rows[k] for k in range(12, len(texts)))


def test_user_names_and_numbers_are_masked(spark):
    rnd = random.Random(12)
    fill = lambda: " ".join("".join(rnd.choices("abcdefgh", k=2)) for _ in range(60))
    texts = [f"{fill()} jdoe42 of 90417 zorb.77x@mail.test {fill()}" for _ in range(6)] + [fill() + " of" for _ in range(200)]
    rows = {r.doc_id: r.spans for r in find_personal_data(documents(spark, texts)).collect()}
    for k in range(6):
        assert [texts[k][s.start:s.end] for s in rows[k]] == ["jdoe42", "90417", "zorb.77x@mail.test"]


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
