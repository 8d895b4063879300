import numpy as np
import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_clean_documents(spark, tmp_out):
    """All texts and addresses are made up."""
    text = lambda k: " ".join(f"w{chr(97 + (k * 7 + j * j) % 26)}{chr(97 + (k + j) % 26)}{'aeiou'[(j + k) % 5]}" for j in range(60))
    texts = [text(0), text(1), text(0), text(2) + " a@b.test", None, "12 + 3", "", text(3), text(3).replace(" ", "  ")]
    rows = [(k, t, "en", "s", len(t or ""), k) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept int").write.parquet(f"{tmp_out}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_out}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, tmp_out)
        assert docs.schema == before.schema
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[0, 1, 2, 3, 7, 8], [0, 1, 3, 7], [0, 1, 3, 7], [0, 1, 3, 7]]
    assert {r.doc_id: r.text for r in docs.collect()}[3].endswith(" [email]")
    pieces = corpus_pipeline.run(spark, tmp_out).collect()
    assert {r.doc_id for r in pieces} == {0, 1, 3, 7}
    assert all(np.frombuffer(r.ids, "<u4")[-1] == 1 for r in pieces)


@pytest.mark.parametrize("stage", ["exact_copies", "near_copies"])
def test_copies_go_row_by_row(spark, stage):
    """Ids that repeat or are missing; all texts are made up."""
    text = lambda k: " ".join(f"{chr(97 + k)}{j * (k + 3)}" for j in range(60))
    rows = [(1, text(0)), (2, text(0)), (2, text(1)), (3, text(2)), (3, text(2)), (None, text(3)), (None, text(3)), (None, text(0))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = getattr(corpus_pipeline, stage)(spark, docs, "")
    assert kept.schema == docs.schema
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], rows[2], rows[3], rows[5]]))


def test_no_documents(spark, tmp_out):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_out}/documents.parquet")
    assert corpus_pipeline.run(spark, tmp_out).count() == 0
