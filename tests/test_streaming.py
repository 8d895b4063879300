"""Streaming jobs: split the input into several files, stream part of them,
stop, add the rest and resume; the result must equal one batch computation."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from mercato.streaming import jobs as S
from mercato.streaming import streaming_sql as Q
from tests.compare import assert_same, duck


def _split(src_dir, table, dst_dir, parts):
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    step = (t.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = os.path.join(dst_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def _staged(src_dir, table, parts=4):
    """All parts in a side folder; the stream folder gets them in two steps."""
    side = tempfile.mkdtemp(prefix="mercato-parts-")
    stream_dir = tempfile.mkdtemp(prefix="mercato-stream-")
    paths = _split(src_dir, table, side, parts)
    return paths, stream_dir


def _move_in(paths, stream_dir):
    for p in paths:
        os.link(p, os.path.join(stream_dir, os.path.basename(p)))


CASES = [
    (S.purchase_count_by_country, "purchases", Q.PURCHASE_COUNT_BY_COUNTRY),
    (S.purchase_ingest, "purchases", Q.PURCHASE_INGEST),
    (S.purchase_daily_totals, "purchases", Q.PURCHASE_DAILY_TOTALS),
    (S.text_word_count, "text_lines", Q.TEXT_WORD_COUNT),
]


@pytest.mark.parametrize("job,table,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_resume_equals_batch(spark, sf_dir, job, table, sql):
    paths, stream_dir = _staged(sf_dir, table)
    work = tempfile.mkdtemp(prefix="mercato-work-")
    _move_in(paths[:2], stream_dir)
    job(spark, stream_dir, work, files_per_batch=1, glob=None)
    _move_in(paths[2:], stream_dir)
    out = job(spark, stream_dir, work, files_per_batch=1, glob=None)
    # Running again with nothing new must not change the result.
    again = job(spark, stream_dir, work, files_per_batch=1, glob=None)
    assert_same(out, sf_dir, sql)
    assert_same(again, sf_dir, sql)


@pytest.mark.parametrize("job,table,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_whole_table_in_one_go(spark, data_root, job, table, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)


def test_postings_job_name_counts_resume(spark, sf_dir):
    from mercato.plans import postings_sql

    paths, stream_dir = _staged(sf_dir, "postings")
    work = tempfile.mkdtemp(prefix="mercato-work-")
    _move_in(paths[:1], stream_dir)
    S.postings_job_name_counts(spark, stream_dir, work, files_per_batch=1, glob=None, dictionary_dir=sf_dir)
    _move_in(paths[1:], stream_dir)
    out = S.postings_job_name_counts(spark, stream_dir, work, files_per_batch=2, glob=None,
                                     dictionary_dir=sf_dir)
    sql = postings_sql.JOB_NAME.replace("SELECT * , ", "SELECT *, ")
    firsts = """
    WITH f AS (SELECT job_link, arg_min(rid, (last_processed_time, job_title IS NULL, job_title)) AS rid
               FROM (SELECT row_number() OVER () AS rid, * FROM postings) GROUP BY job_link)
    """
    per_row = duck(sf_dir, sql.replace("SELECT pt.job_link,", "SELECT pt.rid, pt.job_link,"))
    keep = {r[0] for r in duck(sf_dir, firsts + "SELECT rid FROM f")}
    want = {}
    for rid, _, name in per_row:
        if rid in keep:
            want[name] = want.get(name, 0) + 1
    assert {r["job_name"]: r["n"] for r in out.collect()} == want


@pytest.mark.parametrize("job,table,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_out_of_order_arrival(spark, sf_dir, job, table, sql):
    import numpy as np

    t = pq.read_table(os.path.join(sf_dir, f"{table}.parquet"))
    order = np.random.default_rng(8).permutation(t.num_rows)
    shuffled = t.take(order)
    stream_dir = tempfile.mkdtemp(prefix="mercato-stream-")
    work = tempfile.mkdtemp(prefix="mercato-work-")
    step = (t.num_rows + 4) // 5
    for i in range(5):
        pq.write_table(shuffled.slice(i * step, step), os.path.join(stream_dir, f"part-{i:03d}.parquet"))
    assert_same(job(spark, stream_dir, work, files_per_batch=2, glob=None), sf_dir, sql)


def test_results_refreshed_every_batch(spark, sf_dir):
    from mercato.streaming.jobs import latest_results

    paths, stream_dir = _staged(sf_dir, "purchases", parts=3)
    work = tempfile.mkdtemp(prefix="mercato-work-")
    _move_in(paths, stream_dir)
    out = S.purchase_count_by_country(spark, stream_dir, work, files_per_batch=1, glob=None,
                                      refresh_every_batch=True)
    runs = spark.read.parquet(f"{work}/table/results").select("run").distinct().count()
    assert runs == 4  # one per micro-batch, plus the final refresh
    assert sorted(map(tuple, latest_results(spark, f"{work}/table/results").collect())) == \
        sorted(map(tuple, out.collect()))
    assert_same(out, sf_dir, Q.PURCHASE_COUNT_BY_COUNTRY)
