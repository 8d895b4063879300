import math

import pytest

from mercato.operators.text import word_count
from mercato.plans import text as T
from mercato.plans import text_sql as Q
from tests.compare import assert_same


@pytest.mark.parametrize("query,sql", [(T.line_count, Q.LINE_COUNT), (T.word_count, Q.WORD_COUNT),
                                       (T.search_index, Q.SEARCH_INDEX)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql):
    d = f"{data_root}/{folder}"
    assert_same(query(spark, d), d, sql)


def test_word_count_small_case(spark):
    df = spark.createDataFrame([("Día día, - día",), ("",), ("a  b\tc",)], "line string")
    got = {r["word"]: r["n"] for r in word_count(df, "line").collect()}
    assert got == {"Da": 1, "da": 2, "": 3, "a": 1, "bc": 1}


def test_word_count_file_round_trip(spark, sf_dir, tmp_out):
    T.run_word_count(spark, sf_dir, f"{tmp_out}/wc")
    lines = [r.value for r in spark.read.text(f"{tmp_out}/wc").collect()]
    assert len(lines) == T.word_count(spark, sf_dir).count()
    assert all(x.startswith("(") and x.endswith(")") for x in lines)


def test_search_reads_little_of_the_index(spark, tmp_out):
    # Made-up lines: accents stay, signs separate, and a word in every file weighs nothing.
    lines = spark.createDataFrame([("a", 1, "Día y dia, ¡DÍA!"), ("a", 3, "día2 y"), ("b", 1, "y_y"), ("c", 1, "Y"), ("d", 1, None)],
                                  "file_name string, line_no int, line string")
    lines.write.parquet(f"{tmp_out}/text_lines.parquet")
    T.search_index(spark, tmp_out, f"{tmp_out}/index")
    found = T.search(spark, f"{tmp_out}/index", "DÍA")
    assert [(r.file_name, r.n, r.lines) for r in found.collect()] == [("a", 2, [1])]
    assert "EqualTo(word,día)" in found._jdf.queryExecution().executedPlan().toString()
    common = T.search(spark, f"{tmp_out}/index", "y").collect()
    assert [(r.file_name, r.n, r.lines) for r in common] == [("a", 2, [1, 3]), ("b", 2, [1]), ("c", 1, [1])]
    assert [r.weight for r in common] == pytest.approx([2 * math.log(4 / 3), 2 * math.log(4 / 3), math.log(4 / 3)])
