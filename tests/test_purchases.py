import pytest
from pyspark.sql import functions as F

from mercato.plans import purchases as P
from mercato.plans import purchases_sql as Q
from tests.compare import assert_same

CASES = [
    (P.count_by_country, Q.COUNT_BY_COUNTRY),
    (P.total_by_country, Q.TOTAL_BY_COUNTRY),
    (P.mean_price_by_country, Q.MEAN_PRICE_BY_COUNTRY),
    (P.total_by_product, Q.TOTAL_BY_PRODUCT),
    (P.total_by_product_payment, Q.TOTAL_BY_PRODUCT_PAYMENT),
    (P.grand_totals, Q.GRAND_TOTALS),
    (P.count_by_city_payment, Q.COUNT_BY_CITY_PAYMENT),
    (P.top_payment_by_city, Q.TOP_PAYMENT_BY_CITY),
    (P.cities_above_mean, Q.CITIES_ABOVE_MEAN),
    (P.city_members_above_mean, Q.CITY_MEMBERS_ABOVE_MEAN),
    (P.country_nearest_mean, Q.COUNTRY_NEAREST_MEAN),
    (P.purchases_profile, Q.PURCHASES_PROFILE),
    (P.ingest, Q.INGEST),
    (P.monthly_report, Q.MONTHLY_REPORT),
    (P.upsert, Q.UPSERT),
    (P.quarantine, Q.QUARANTINE),
    (P.history, Q.HISTORY),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_same(query(spark, odd), odd, sql)


def test_history_is_the_same_however_deliveries_arrive(spark, data_root, tmp_out):
    odd, columns = f"{data_root}/odd", ["txn_id", "loaded_at"]
    whole = P.history(spark, odd).collect()
    rows = spark.read.parquet(f"{odd}/purchases.parquet")
    parts = [rows.where(F.pmod(F.xxhash64(*columns), F.lit(3)) == i) for i in (2, 0, 1)] + [rows]
    for i, part in enumerate(parts):
        part.write.parquet(f"{tmp_out}/{i}/purchases.parquet")
        merged = P.history(spark, f"{tmp_out}/{i}", f"{tmp_out}/history")
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, whole))
    current = merged.where("valid_to IS NULL").select("txn_id", "price", "country", "city")
    assert sorted(map(repr, current.collect())) == sorted(map(repr, P.upsert(spark, odd).select(*current.columns).collect()))
