from collections import Counter
from itertools import combinations

import pytest

from mercato.plans import jobs as J
from mercato.plans import jobs_sql as Q
from tests.compare import assert_same

CASES = [
    (J.features, Q.FEATURES, False),
    (J.label_index, Q.LABEL_INDEX, False),
    (J.majority_baseline_metrics, Q.MAJORITY_BASELINE_METRICS, False),
    (J.skill_and_languages, Q.SKILL_AND_LANGUAGES, False),
    (J.skill_and_languages_sql, Q.SKILL_AND_LANGUAGES, False),
    (J.city_with_degree, Q.CITY_WITH_DEGREE, True),
    (J.city_with_degree_sql, Q.CITY_WITH_DEGREE, True),
    (J.knowledge_certified, Q.KNOWLEDGE_CERTIFIED, False),
    (J.knowledge_certified_sql, Q.KNOWLEDGE_CERTIFIED, False),
    (J.knowledge_and_degree, Q.KNOWLEDGE_AND_DEGREE, False),
    (J.knowledge_and_degree_sql, Q.KNOWLEDGE_AND_DEGREE_SQL, False),
    (J.avg_skills_by_level, Q.AVG_SKILLS_BY_LEVEL, False),
    (J.avg_skills_by_level_sql, Q.AVG_SKILLS_BY_LEVEL, False),
    (J.top_language, Q.TOP_LANGUAGE, True),
    (J.top_language_sql, Q.TOP_LANGUAGE, True),
    (J.knowledge_counts, Q.KNOWLEDGE_COUNTS, True),
    (J.knowledge_counts_sql, Q.KNOWLEDGE_COUNTS, True),
    (J.skill_counts, Q.SKILL_COUNTS, False),
    (J.skill_quartile_members, Q.SKILL_QUARTILE_MEMBERS, False),
    (J.skill_quartiles, Q.SKILL_QUARTILES, False),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=IDS)
def test_matches_sql(spark, sf_dir, query, sql, ordered):
    assert_same(query(spark, sf_dir), sf_dir, sql, ordered=ordered)


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, data_root, query, sql, ordered):
    odd = f"{data_root}/odd"
    assert_same(query(spark, odd), odd, sql, ordered=ordered)


def test_split_is_repeatable_and_near_share(spark, sf_dir):
    a = J.train_test_split(spark, sf_dir)
    b = J.train_test_split(spark, sf_dir)
    rows_a = sorted(a.collect())
    assert rows_a == sorted(b.repartition(7).collect())
    share = sum(r["split"] == "test" for r in rows_a) / len(rows_a)
    assert 0.15 < share < 0.25


def test_skill_rules_agree_with_counting_every_set(spark, small_dir):
    jobs = [frozenset(x for text in (r.programming_languages, r.technologies) if text not in (None, "No found")
                      for x in text.split("-") if x) for r in J.job_tags(spark, small_dir).collect()]
    found = Counter(frozenset(c) for job in jobs for k in range(1, len(job) + 1) for c in combinations(sorted(job), k))
    want = {}
    for skills, n in found.items():
        for last in skills if len(skills) > 1 and n / len(jobs) >= 0.02 else ():
            rest = skills - {last}
            if n / found[rest] >= 0.3:
                want[tuple(sorted(rest)), last] = (n, n / found[rest], n / found[rest] / (found[frozenset([last])] / len(jobs)))
    got = {(tuple(r.antecedent), r.consequent): (r.n, r.confidence, r.lift) for r in J.skill_rules(spark, small_dir).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
