import hashlib
import re

from rows import documents, odd_texts

from mercato.llm.exact_dedup import exact_duplicates


def test_groups_agree_with_whole_texts(spark):
    long = "".join(f"Sentence {k} of a made-up text. " for k in range(3000))
    texts = odd_texts() + [long, long.replace(" of", "\n\tof"), long[:-1] + "!", "Before. " + long, long, "x" * 30_001]
    rows = exact_duplicates(documents(spark, texts)).collect()
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        same = [k for k, t in enumerate(plain) if t == plain[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (same[0], len(same), row.doc_id == same[0])
        assert row.text_sha256 == hashlib.sha256(plain[row.doc_id].encode()).hexdigest()


def test_rows_without_or_with_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b")], "doc_id long, text string")
    rows = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()]
    assert sorted(rows, key=str) == [(3, 3, 3, True), (3, 3, 3, True), (None, 3, 3, False), (None, None, 1, True)]


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
