import glob

import duckdb
import pytest

from mercato.plans import postings as P
from mercato.plans import postings_sql as Q
from tests.compare import assert_same

CASES = [
    (P.clean, Q.CLEAN_TEXT),
    (P.complete_rows, Q.COMPLETE_ROWS),
    (P.summary_tokens, Q.SUMMARY_TOKENS),
    (P.job_name, Q.JOB_NAME),
    (P.keyword_tags, Q.KEYWORD_TAGS),
    (P.label_counts, Q.LABEL_COUNTS),
    (P.top_degree, Q.TOP_DEGREE),
    (P.top_terms, Q.TOP_TERMS),
    (P.profile, Q.PROFILE),
    (P.upsert, Q.UPSERT),
    (P.enrich_rows, Q.ENRICH_ROWS),
    (P.keyword_coverage, Q.KEYWORD_COVERAGE),
    (P.unlisted_skills, Q.UNLISTED_SKILLS),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_same(query(spark, odd), odd, sql)


def test_upsert_keeps_latest_per_link(spark, sf_dir):
    got = P.upsert(spark, sf_dir).select("job_link", "last_processed_time")
    assert_same(got, sf_dir, Q.UPSERT_KEYS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_script_fills_a_typed_table(spark, data_root, tmp_out, folder):
    rows = P.load_jobs(spark, f"{data_root}/{folder}", script_path=f"{tmp_out}/load")
    con = duckdb.connect()
    for _ in range(2):  # a second load replaces the first
        for part in ("table", "rows"):
            for file in glob.glob(f"{tmp_out}/load/{part}/part-*"):
                with open(file, newline="") as script:
                    con.execute(script.read())
    loaded = con.execute("SELECT * FROM jobs")
    assert [c[0] for c in loaded.description] == rows.columns
    assert sorted(loaded.fetchall()) == sorted(map(tuple, rows.collect()))
    types = {name: kind for name, kind, *_ in con.execute("DESCRIBE jobs").fetchall()}
    assert (types["job_id"], types["n_languages"], types["job_link"]) == ("BIGINT", "INTEGER", "VARCHAR")


def test_job_ids_depend_on_the_link_alone(spark, small_dir, tmp_out):
    ids = {r.job_link: r.job_id for r in P.load_rows(spark, small_dir).collect()}
    for table in ("keyword_lists", "stop_words", "lemma_forms"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{tmp_out}/{table}.parquet")
    half = spark.read.parquet(f"{small_dir}/postings.parquet").where("hash(job_link) % 2 = 0")
    half.write.parquet(f"{tmp_out}/postings.parquet")
    again = {r.job_link: r.job_id for r in P.load_rows(spark, tmp_out).collect()}
    assert 0 < len(again) < len(ids) == len(set(ids.values()))
    assert all(ids[link] == job for link, job in again.items())
