"""Operators on small built rows (ties, nulls, repeats) against plain Python."""

import random
import re

import pytest
from pyspark.sql import functions as F

from mercato.operators import aggregates as agg
from mercato.operators import text as tx
from mercato.operators.joins import closest_to_mean, members_above_mean
from mercato.operators.regression import linear_fit, threshold_fit


def test_argmax_by_ties_and_nulls(spark):
    rows = [("g", "b", 5.0), ("g", "a", 5.0), ("g", None, 9.0), ("h", "x", None), ("h", "y", -1.0),
            ("k", None, 1.0), ("k", "z", 1.0)]
    df = spark.createDataFrame(rows, "g string, item string, score double")
    got = {r["g"]: r["item"] for r in agg.argmax_by(df, ["g"], "item", "score").collect()}
    # g: a null item holds the strict maximum; k: a null ties and counts last.
    assert got == {"g": None, "h": "y", "k": "z"}


def test_mode_and_peak(spark):
    df = spark.createDataFrame([("c", "Visa"), ("c", "Visa"), ("c", "Amex"), ("c", "Amex"), ("c", "Diners"),
                                ("d", None)], "k string, item string")
    assert {r["k"]: r["item"] for r in agg.mode_by(df, ["k"], "item").collect()} == {"c": "Amex"}
    peaks = spark.createDataFrame([("a", 8.0), ("a", 8.0), ("a", 3.0)], "k string, v double")
    assert agg.peak_per_occurrence(peaks, ["k"], "v").first()["ratio"] == 4.0


def test_members_above_mean_small_case(spark):
    df = spark.createDataFrame([("c", "x", 10), ("c", "x", 10), ("c", "y", 5), ("c", "z", 35), ("c", None, 15)],
                               "g string, m string, v bigint")
    row = members_above_mean(df, "g", "m", "v").first()
    assert row["mean"] == 15.0 and row["members"] == ["x", "z"]


def test_closest_to_mean_small_case(spark):
    df = spark.createDataFrame([("a", 10), ("b", 20), ("c", 60)], "k string, t bigint")
    row = closest_to_mean(df, "k", "t").first()
    assert (row["mean"], row["median"], row["k"]) == (30.0, 20.0, "b")
    empty = closest_to_mean(df.where("t < 0"), "k", "t").first()
    assert (empty["mean"], empty["median"], empty["k"]) == (None, None, None)


def test_fits_small_cases(spark):
    pts = spark.createDataFrame([(0.0, 1.0), (1.0, 3.0), (2.0, 5.0)], "x double, y double")
    r = linear_fit(pts, "x", "y").first()
    assert r["intercept"] == pytest.approx(1.0) and r["slope"] == pytest.approx(2.0)
    flat = spark.createDataFrame([(1.0, 1.0), (1.0, 3.0)], "x double, y double")
    assert tuple(linear_fit(flat, "x", "y").first()) == (None, None)
    rt = spark.createDataFrame([(0.0, 60.0), (1.0, 89.0), (2.0, 90.0), (3.0, 120.0)], "x double, r double")
    t = threshold_fit(rt, "x", "r", 90.0).first()
    assert t["u"] == pytest.approx(0.25) and t["s"] == pytest.approx(2.5)


def _python_tags(text, dictionary):
    out = set()
    for label, _, kw in dictionary:
        start = r"(?<![A-Za-z0-9_])" if re.match(r"\w", kw[0]) else ""
        end = r"(?![A-Za-z0-9_])" if re.match(r"\w", kw[-1]) else ""
        if text is not None and re.search(start + re.escape(kw) + end, text, re.I):
            out.add(label)
    return sorted(out)


@pytest.mark.parametrize("in_row", [100_000, 1])
def test_tagging_matches_python_regex(spark, monkeypatch, in_row):
    monkeypatch.setattr(tx, "IN_ROW", in_row)
    # Made-up dictionary and texts, with symbols, phrases and near misses.
    dictionary = [("C++", 1, "c++"), ("C#", 2, "c#"), ("C", 3, "c"), ("Java", 4, "java"),
                  ("ML", 5, "machine learning"), ("CI", 6, "ci/cd"), ("Go", 7, "go"), ("Java", 4, "jvm")]
    rows = spark.createDataFrame([("skills", *d) for d in dictionary], "dictionary string, label string, priority int, keyword string")
    random.seed(3)
    words = ["c++", "c#", "c", "java", "javascript", "machine", "learning", "ci", "cd", "go", "golang",
             "jvm", "x", "c+", "+c", "#c"]
    texts = [" ".join(random.choice(words) for _ in range(random.randint(0, 8))) for _ in range(200)]
    texts += [None, "", "machine  learning", "machine learning", "ci/cd", "c++dev", "dev c++"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    out = tx.with_keywords(df, {"text": ["skills"]}, rows).withColumns(
        {"tags": tx.labels_of("skills"), "best": tx.best_label("skills")}).collect()
    assert len(out) == len(texts)
    for r in out:
        assert r["tags"] == _python_tags(r["text"], dictionary), r["text"]
        hits = {}
        for label, prio, kw in dictionary:
            if _python_tags(r["text"], [(label, prio, kw)]):
                hits[(label, prio)] = hits.get((label, prio), 0) + 1
        want = min(hits, key=lambda lp: (-hits[lp], lp[1]))[0] if hits else "other"
        assert r["best"] == want, r["text"]


def test_keywords_respect_letters_of_other_scripts_and_odd_symbols(spark):
    # Made-up keywords, one of symbols alone and one with the end mark of quoted patterns.
    rows = spark.createDataFrame([("d", k, 1, k) for k in ("ol", "++", r"a\Eb", "Ünal")],
                                 "dictionary string, label string, priority int, keyword string")
    df = spark.createDataFrame([("español ++",), ("ol, ünal",), (r"x a\Eb",), (None,)], "text string")
    got = tx.with_keywords(df, {"text": ["d"]}, rows).select("text", tx.labels_of("d")).collect()
    assert dict(map(tuple, got)) == {"español ++": ["++"], "ol, ünal": ["ol", "Ünal"], r"x a\Eb": [r"a\Eb"], None: []}


@pytest.mark.parametrize("in_row", [100_000, 1])
def test_each_text_is_searched_for_its_own_dictionaries(spark, monkeypatch, in_row):
    monkeypatch.setattr(tx, "IN_ROW", in_row)
    rows = spark.createDataFrame([("a", "go", 1, "go"), ("b", "sql", 1, "sql"), ("b", "go", 2, "go"), ("b", "go", 2, "go")],
                                 "dictionary string, label string, priority int, keyword string")
    df = spark.createDataFrame([("go sql", "sql"), ("sql", "go"), (None, None)], "title string, text string")
    got = tx.with_keywords(df, {"title": ["a"], "text": ["b"]}, rows).select("title", tx.labels_of("a"), tx.labels_of("b"), F.size("keywords"))
    assert sorted([(r[1], r[2], r[3]) for r in got.collect()]) == [([], [], 0), ([], ["go"], 1), (["go"], ["sql"], 2)]


@pytest.mark.parametrize("in_row", [100_000, 5, 1])
def test_word_lists_and_dictionaries_of_any_size(spark, monkeypatch, in_row):
    """Looked up in the row, in the row after a cut to the words that occur, and by a join."""
    monkeypatch.setattr(tx, "IN_ROW", in_row)
    many = spark.range(50_000)
    lemmas = many.selectExpr("concat('form', id) AS form", "concat('lemma', id) AS lemma")
    stops = many.selectExpr("concat('stop', id) AS word")
    keywords = many.selectExpr("'d' AS dictionary", "concat('label', id) AS label", "1 AS priority", "concat('lemma', id) AS keyword")
    df = spark.createDataFrame([("form7 stop9 form49999 other form7",), ("stop1",), ("",), (None,)], "text string")
    out = tx.remove_and_replace(df, "text", stops, lemmas, "tokens")
    out = tx.with_keywords(out, {"tokens": ["d"]}, keywords).select("text", "tokens", tx.labels_of("d")).collect()
    assert sorted(map(tuple, out), key=str) == sorted([
        ("form7 stop9 form49999 other form7", "lemma7 lemma49999 other lemma7", ["label49999", "label7"]),
        ("stop1", "", []), ("", "", []), (None, None, [])], key=str)


def test_word_count_can_drop_the_empty_word(spark):
    df = spark.createDataFrame([("a  b",), ("",)], "line string")
    assert {r["word"] for r in tx.word_count(df, "line", drop_empty=True).collect()} == {"a", "b"}


def test_exact_tag_filter_excludes_javascript(spark, sf_dir):
    from pyspark.sql import functions as F

    from mercato.plans import jobs as J

    loose = {r["job_id"] for r in J.skill_and_languages(spark, sf_dir).collect()}
    exact = J.skill_and_languages(spark, sf_dir, exact=True).collect()
    assert {r["job_id"] for r in exact} <= loose
    for r in exact:
        assert "Java" in r["programming_languages"].split("-") and "Python" in r["programming_languages"].split("-")
    js_only = J.job_tags(spark, sf_dir).where(
        F.col("programming_languages").contains("JavaScript") & ~F.array_contains(
            F.split("programming_languages", "-"), "Java")).select("job_id")
    assert not ({r["job_id"] for r in js_only.collect()} & {r["job_id"] for r in exact})


def test_members_above_mean_matches_brute_force(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice(["p", "q", None]), rnd.choice(["x", "y", "z", None]), rnd.randint(1, 50)) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, m string, v bigint")
    got = {r["g"]: (r["mean"], r["members"]) for r in members_above_mean(df, "g", "m", "v").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = [r for r in rows if r[0] == g]
        mean = sum(r[2] for r in vals) / len(vals)
        totals = {}
        for _, m, v in vals:
            if m is not None:
                totals[m] = totals.get(m, 0) + v
        want[g] = (mean, sorted(m for m, t in totals.items() if t >= mean))
    assert set(got) == set(want)
    for g in want:
        assert got[g][0] == pytest.approx(want[g][0]) and got[g][1] == want[g][1]


def test_two_columns_are_searched_as_one_text(spark):
    df = spark.createDataFrame([("big red", "apple pie"), ("red apple", None), ("bigred", "apple")], "a string, b string")
    rows = spark.createDataFrame([("d", "fruit", 1, "red apple"), ("e", "big", 1, "big"), ("d", "pie", 1, "pie")],
                                 "dictionary string, label string, priority int, keyword string")
    got = tx.with_keywords(df, {"a": ["e"], ("a", "b"): ["d"]}, rows).select("a", tx.labels_of("d"), tx.labels_of("e")).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == {"big red": (["fruit", "pie"], ["big"]), "red apple": (["fruit"], []), "bigred": ([], [])}
