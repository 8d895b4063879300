"""Repeated deliveries, compaction, and tables that are folders of several files."""

import pytest
from pyspark.sql import functions as F

from mercato.functions.columns import valid_price, year_of
from mercato.plans import postings, purchases
from mercato.streaming import jobs as streams


@pytest.mark.parametrize("plan, table, key", [(purchases, "purchases", "txn_id"), (postings, "postings", "job_link")])
def test_second_delivery_is_merged(spark, small_dir, tmp_out, plan, table, key):
    rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
    for k in range(2):
        rows.where(F.pmod(F.xxhash64(key, "*"), F.lit(2)) == k).write.parquet(f"{tmp_out}/{k}/{table}.parquet")
    for k in (0, 1, 1, 0):
        merged = plan.upsert(spark, f"{tmp_out}/{k}", f"{tmp_out}/current")
    assert sorted(map(str, merged.collect())) == sorted(map(str, plan.upsert(spark, small_dir).collect()))
    assert spark.read.parquet(f"{tmp_out}/current").count() == rows.count()


@pytest.mark.parametrize("job, table", [
    (streams.purchase_count_by_country, "purchases"), (streams.purchase_ingest, "purchases"),
    (streams.purchase_daily_totals, "purchases"), (streams.text_word_count, "text_lines")])
def test_streams_read_tables_that_are_folders(spark, small_dir, tmp_out, job, table):
    rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
    rows.coalesce(1).write.parquet(f"{tmp_out}/{table}.parquet")
    assert sorted(map(str, job(spark, tmp_out).collect())) == sorted(map(str, job(spark, small_dir).collect()))


def test_digits_end_where_the_text_ends(spark):
    row = spark.createDataFrame([("1200\n", "1999\n-01", "1200", "1999-01")], "a string, b string, c string, d string").select(
        valid_price("a"), year_of("b"), valid_price("c"), year_of("d")).first()
    assert tuple(row) == (None, None, 1200, 1999)
