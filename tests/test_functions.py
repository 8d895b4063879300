"""Column functions on random odd strings against plain-Python definitions."""

import random
import re

from mercato.functions.columns import (LETTERS, SKILL_CHARS, clean_text, split_list, tag_count, valid_price,
                                       year_of, year_text)

ALPHABET = list("0123456789 ,-+#/\t\nabcXYZ") + ["é", "ñ", "¿", "  ", "n/a", "No found", "Objective-C"]


def _random_strings(n, seed):
    rnd = random.Random(seed)
    out = [None, "", " ", "  12 ", "13,000", "007", "-5", "1e3", "2024-01-01", "1999", "99-12", "No found"]
    out += ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 12))) for _ in range(n)]
    return out


def _py_price(s):
    if s is None:
        return None
    t = s.strip(" ")
    return int(t) if re.fullmatch(r"[0-9]+", t) and int(t) < 2**63 else None


def _py_clean(s, keep):
    if s is None:
        return None
    return re.sub(f"[^{keep}]+", " ", s).strip(" ").lower()


def _py_split(s):
    if s is None:
        return None
    return [p.strip(" ") for p in s.split(",") if p.strip(" ") != ""]


def _py_year(s):
    if s is None:
        return None
    head = s.split("-")[0]
    return int(head) if re.fullmatch(r"[0-9]{4}", head) else None


def _py_tags(s):
    if s is None or s == "No found":
        return 0
    return len([p for p in s.split("-") if p != ""])


def test_column_functions_match_python(spark):
    values = _random_strings(400, 11)
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", valid_price("s").alias("price"), clean_text("s", LETTERS).alias("letters"),
                     clean_text("s", SKILL_CHARS).alias("skills"), split_list("s").alias("parts"),
                     year_of("s").alias("year"), year_text("s").alias("ytext"),
                     tag_count("s").alias("tags")).collect()
    for r in rows:
        s = r["s"]
        assert r["price"] == _py_price(s), s
        assert r["letters"] == _py_clean(s, "a-zA-Z"), s
        assert r["skills"] == _py_clean(s, "a-zA-Z0-9#+"), s
        assert r["parts"] == _py_split(s), s
        assert r["year"] == _py_year(s), s
        assert r["ytext"] == ("" if s is None else s.split("-")[0]), s
        assert r["tags"] == _py_tags(s), s


def test_sql_functions_are_null_safe(spark):
    from mercato.functions.sql import register_functions

    register_functions(spark)
    row = spark.sql("""SELECT contains_ci(NULL, 'x') AS a, contains_ci('Web Development', 'web dev') AS b,
                              split_tags(NULL) AS c, split_tags('No found') AS d, split_tags('a--b-') AS e,
                              count_tags('Objective-C') AS f, wants_teamwork_python_java(NULL, 'Python') AS g,
                              in_city_with_degree('Cincinnati', 'No found', 'Cincinnati') AS h""").first()
    assert (row["a"], row["b"], row["c"], row["d"], row["e"], row["f"], row["g"], row["h"]) == \
        (False, True, [], [], ["a", "b"], 2, False, False)


def test_user_python_function_from_sql(spark):
    from mercato.functions.sql import register_python_function

    register_python_function(spark, "initials", lambda s: None if s is None else "".join(w[0] for w in s.split()),
                             "string")
    rows = spark.sql("SELECT initials(x) AS i FROM VALUES ('Data Engineer'), (NULL) AS t(x)").collect()
    assert sorted((r["i"] for r in rows), key=lambda v: (v is None, v)) == ["DE", None]
