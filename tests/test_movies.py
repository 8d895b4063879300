import pytest

from mercato.plans import movies as M
from mercato.plans import movies_sql as Q
from tests.compare import assert_same

CASES = [
    (M.ingest, Q.INGEST),
    (M.top_rated, Q.TOP_RATED),
    (M.rating_stats, Q.RATING_STATS),
    (M.stats_by_status, Q.STATS_BY_STATUS),
    (M.popularity_quantiles, Q.POPULARITY_QUANTILES),
    (M.top_title_by_year, Q.TOP_TITLE_BY_YEAR),
    (M.top_genre_by_country, Q.TOP_GENRE_BY_COUNTRY),
    (M.top_genre_by_year, Q.TOP_GENRE_BY_YEAR),
    (M.with_genre, Q.WITH_GENRE),
    (M.company_peak, Q.COMPANY_PEAK),
    (M.genre_counts, Q.GENRE_COUNTS),
    (M.genre_country_pairs, Q.GENRE_COUNTRY_PAIRS),
    (M.revenue_fit, Q.REVENUE_FIT),
    (M.long_runtime_fit, Q.LONG_RUNTIME_FIT),
    (M.frequency_fit, Q.FREQUENCY_FIT),
    (M.studio_ranking, Q.STUDIO_RANKING),
    (M.status_kmeans_step, Q.STATUS_KMEANS_STEP),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), sf_dir, sql, digits=7)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_same(query(spark, odd), odd, sql, digits=7)
