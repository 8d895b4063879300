import random
import re

from rows import documents, odd_texts

from mercato.llm.license_scan import NOTICES, PHRASES, document_licenses, scan


def test_phrases_are_found_at_every_place(spark):
    rnd = random.Random(4)
    words = ["CC", "by", "General", "public", "LICENSE", "all", "rights", "reserved", "\u212a", "é"]
    texts = odd_texts() + ["".join(rnd.choice(words) + rnd.choice([" ", "-", "\n", "_. "]) for _ in range(rnd.randrange(60))) for _ in range(80)]
    rows = scan(documents(spark, texts)).collect()
    for k, text in enumerate(texts):
        tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        wanted = sorted((at, label) for label, phrase in PHRASES for at in range(len(tokens))
                        if tokens[at: at + len(phrase.split())] == phrase.split())
        mine = [r for r in rows if r.doc_id == k]
        assert {r.n_words for r in mine} == {len(tokens)}
        assert sorted((r.first, r.label) for r in mine if r.exact) == wanted


def test_notices_are_found_with_small_changes_only(spark):
    label, notice = next(x for x in NOTICES if x[0] == "mit" and "granted" in x[1])
    words = notice.split()
    changed = words[:6] + ["extra"] + words[6:]
    texts = [f"Before. {notice.upper()}; after", "so " + " ".join(changed), " ".join(words[:5]), " and ".join(words), "of the " * 50 + notice]
    found = {r.doc_id: r for r in scan(documents(spark, texts)).where(f"label = '{label}'").collect()}
    assert sorted(found) == [0, 1, 4]
    assert (found[0].first, found[0].last, found[0].score) == (1, len(words), 1.0)
    assert 0.8 <= found[1].score < 1
    assert found[4].first == 100


def test_every_row_has_its_own_labels(spark, tmp_out):
    rows = [(1, "all rights reserved"), (1, "under CC BY"), (1, "all rights reserved"), (None, "nothing"), (None, "cc by"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_out}/documents.parquet")
    found = sorted((str(r.doc_id), r.n_base, r.base_labels) for r in document_licenses(spark, tmp_out).collect())
    assert found == [("1", 1, "cc-by"), ("1", 1, "reserved"), ("1", 1, "reserved"), ("2", 0, ""), ("None", 0, ""), ("None", 1, "cc-by")]


def test_empty_table(spark):
    assert scan(documents(spark, [])).count() == 0
