"""Plan shape: no row goes through Python, no Cartesian product, scans read
only the columns a query needs, and additive results add up."""

import pytest
from pyspark.sql import functions as F

from mercato.plans import jobs as J
from mercato.plans import movies as M
from mercato.plans import postings as PO
from mercato.plans import purchases as P
from mercato.plans import text as T

LAZY = [P.count_by_country, P.total_by_country, P.top_payment_by_city, P.cities_above_mean,
        P.city_members_above_mean, P.price_quantiles_approx, P.distinct_customers_approx, P.purchases_profile,
        P.ingest, M.stats_by_status, M.popularity_quantiles, M.top_genre_by_country, M.top_title_by_year,
        M.genre_country_pairs, M.revenue_fit, M.status_kmeans_step, J.features, J.skill_quartiles,
        J.top_language_sql, J.knowledge_counts_sql, J.majority_baseline_metrics, PO.keyword_tags,
        PO.label_counts, PO.top_terms, PO.enrich, PO.summary_tokens, T.word_count]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", LAZY, ids=[q.__name__ + "_" + q.__module__.split(".")[-1] for q in LAZY])
def test_no_python_rows_or_cartesian(spark, sf_dir, query):
    plan = _plan(query(spark, sf_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(P.count_by_country(spark, sf_dir))
    assert "ReadSchema: struct<country:string>" in plan
    assert "PushedFilters: [IsNotNull(country)]" in plan
    plan = _plan(P.top_payment_by_city(spark, sf_dir))
    assert "ReadSchema: struct<payment_type:string,city:string,country:string>" in plan


def test_grouped_queries_aggregate_before_the_shuffle(spark, sf_dir):
    for query in (P.total_by_country, P.top_payment_by_city, M.genre_country_pairs, T.word_count):
        plan = _plan(query(spark, sf_dir))
        assert "partial_" in plan, query.__name__


def test_totals_add_up(spark, sf_dir):
    total = P.grand_totals(spark, sf_dir).first()["total"]
    by_country = P.total_by_country(spark, sf_dir).agg(F.sum("total")).first()[0]
    with_country = P.priced(P.purchases(spark, sf_dir)).where(F.col("country").isNotNull()) \
        .agg(F.sum("price")).first()[0]
    assert by_country == with_country <= total
    per_product = {r["product"]: r["total"] for r in P.total_by_product(spark, sf_dir).collect()}
    per_pair = P.total_by_product_payment(spark, sf_dir).groupBy("product").agg(F.sum("total").alias("t"))
    assert {r["product"]: r["t"] for r in per_pair.collect()} == per_product
    n = P.count_by_country(spark, sf_dir).agg(F.sum("n")).first()[0]
    assert n == P.purchases(spark, sf_dir).where(F.col("country").isNotNull()).count()
    lines = T.line_count(spark, sf_dir).agg(F.sum("n_lines")).first()[0]
    assert lines == spark.read.parquet(f"{sf_dir}/text_lines.parquet").count()


def test_results_survive_repartitioning(spark, sf_dir):
    from mercato.operators.aggregates import argmax_by

    df = P.count_by_city_payment(spark, sf_dir)
    a = sorted(map(tuple, argmax_by(df, ["country", "city"], "payment_type", "n").collect()))
    b = sorted(map(tuple, argmax_by(df.repartition(13), ["country", "city"], "payment_type", "n").collect()))
    assert a == b
