"""Queries without an exact SQL statement: k-means against a brute-force
loop, approximate quantiles and distinct counts against their error bounds,
seeded centroids for repeatability."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.operators import kmeans as km
from mercato.plans import movies as M
from mercato.plans import purchases as P
from tests.compare import duck


def _brute_kmeans(points, centres, max_updates=20):
    """Per-group Lloyd iterations in plain NumPy (ties to the smallest id)."""
    out = {}
    for g, pts in points.items():
        cs = dict(centres.get(g, {}))
        if not cs:
            continue
        prev = None
        updates = 0
        counts = {}
        while True:
            ids = sorted(cs)
            arr = np.array([cs[i] for i in ids])
            d = ((pts[:, None, :] - arr[None, :, :]) ** 2).sum(axis=2)
            assign = np.array([ids[j] for j in d.argmin(axis=1)])
            if prev is not None and np.array_equal(assign, prev):
                break
            if updates == max_updates:
                break
            cs = {i: pts[assign == i].mean(axis=0) for i in sorted(set(assign))}
            counts = {i: int((assign == i).sum()) for i in cs}
            updates += 1
            prev = assign
        out[g] = (cs, counts, updates)
    return out


def test_kmeans_matches_brute_force(spark, sf_dir):
    got = M.status_kmeans(spark, sf_dir).collect()
    rows = duck(sf_dir, "SELECT status, runtime, popularity FROM movies WHERE status IS NOT NULL "
                        "AND runtime IS NOT NULL AND popularity IS NOT NULL")
    points = {}
    for s, r, p in rows:
        points.setdefault(s, []).append((r, p))
    points = {k: np.array(v) for k, v in points.items()}
    centres = {}
    for s, i, r, p in duck(sf_dir, "SELECT DISTINCT status, centroid_id, runtime, popularity FROM status_centroids"):
        centres.setdefault(s, {})[i] = np.array([r, p])
    want = _brute_kmeans(points, centres)
    assert {(r["status"], r["centroid_id"]) for r in got} == {(g, i) for g, (cs, _, _) in want.items() for i in cs}
    for r in got:
        cs, counts, updates = want[r["status"]]
        assert r["runtime"] == pytest.approx(cs[r["centroid_id"]][0])
        assert r["popularity"] == pytest.approx(cs[r["centroid_id"]][1])
        assert r["n_points"] == counts[r["centroid_id"]]
        assert r["iterations"] == updates


def test_kmeans_step_never_raises_squared_error(spark, sf_dir):
    pts = km.points_frame(M.movies(spark, sf_dir), "status", M.FEATURES)
    start = M._centroids(spark, sf_dir)
    step = km.kmeans_step(pts, start, "status", M.FEATURES).drop("n_points")

    def sse(centres):
        a = km.assign(pts, centres, "status", M.FEATURES)
        c = centres.select("status", "centroid_id", F.col("runtime").alias("cr"), F.col("popularity").alias("cp"))
        j = a.join(c, ["status", "centroid_id"])
        return j.select(F.sum((F.col("runtime") - F.col("cr")) ** 2 + (F.col("popularity") - F.col("cp")) ** 2)).first()[0]

    assert sse(step) <= sse(start) + 1e-6


def test_seed_centroids_repeatable_and_in_range(spark, sf_dir):
    a = sorted(M.status_seed_centroids(spark, sf_dir, seed=3).collect())
    b = sorted(M.status_seed_centroids(spark, sf_dir, seed=3).collect())
    c = sorted(M.status_seed_centroids(spark, sf_dir, seed=4).collect())
    assert a == b and a != c
    (lo_r, hi_r, lo_p, hi_p), = duck(sf_dir, "SELECT min(runtime), max(runtime), min(popularity), max(popularity) FROM movies")
    statuses = {r[0] for r in duck(sf_dir, "SELECT DISTINCT status FROM movies WHERE status IS NOT NULL")}
    assert {r["status"] for r in a} == statuses and len(a) == 6 * len(statuses)
    assert all(lo_r <= r["runtime"] <= hi_r and lo_p <= r["popularity"] <= hi_p for r in a)


def _rank_ok(values, v, p, tol=0.01):
    n = len(values)
    below = sum(x < v for x in values)
    at_or_below = sum(x <= v for x in values)
    return below <= p * n + tol * n and at_or_below >= p * n - tol * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_popularity_quantiles_rank_error(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    vals = {}
    for s, v in duck(d, "SELECT status, popularity FROM movies WHERE status IS NOT NULL AND popularity IS NOT NULL"):
        vals.setdefault(s, []).append(v)
    for r in M.popularity_quantiles_approx(spark, d).collect():
        xs = vals[r["status"]]
        assert r["p25"] <= r["p50"] <= r["p75"]
        for p, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert v in xs and _rank_ok(xs, v, p)


def test_approx_price_quantiles_rank_error(spark, sf_dir):
    vals = {}
    for prod, v in duck(sf_dir, "SELECT product, CAST(trim(price) AS BIGINT) FROM purchases "
                                "WHERE regexp_full_match(trim(price), '[0-9]+')"):
        vals.setdefault(prod, []).append(v)
    for r in P.price_quantiles_approx(spark, sf_dir).collect():
        xs = vals[r["product"]]
        for p, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert v in xs and _rank_ok(xs, v, p)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_within_bound(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    exact = dict(duck(d, "SELECT country, count(DISTINCT customer_name) FROM purchases "
                         "WHERE country IS NOT NULL AND customer_name IS NOT NULL GROUP BY country"))
    got = {r["country"]: r["n_customers"] for r in P.distinct_customers_approx(spark, d).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        if n <= 100:
            assert abs(got[c] - n) <= 2
        else:
            assert abs(got[c] - n) <= 0.1 * n


def _disc(xs, p):
    xs = sorted(xs)
    import math
    k = max(1, math.ceil(p * len(xs)))
    return xs[k - 1]


def _median(xs):
    xs = sorted(xs)
    n = len(xs)
    return (xs[(n - 1) // 2] + xs[n // 2]) / 2


@pytest.mark.parametrize("ranges", [1, 4, 64])
def test_exact_quantiles_match_python(spark, ranges):
    from mercato.operators import quantiles as qmod

    rng = np.random.default_rng(5)
    rows = [("hot", float(v)) for v in rng.integers(0, 300, 5000)]          # one large group, many ties
    rows += [("cold", float(v)) for v in rng.normal(0, 1, 7)]
    rows += [("one", 2.5), ("none", None), (None, 1.0), (None, 3.0)]          # single value, only null, null key
    df = spark.createDataFrame(rows, "g string, v double")
    old = qmod.RANGES
    qmod.RANGES = ranges
    try:
        got = {r["g"]: r for r in qmod.exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"]).collect()}
        med = {r["g"]: r["median"] for r in qmod.exact_median(df, "v", ["g"]).collect()}
    finally:
        qmod.RANGES = old
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups) == set(med)
    for g, xs in groups.items():
        assert (got[g]["p25"], got[g]["p50"], got[g]["p75"]) == (_disc(xs, .25), _disc(xs, .5), _disc(xs, .75))
        assert med[g] == pytest.approx(_median(xs))


def test_seeded_step_matches_brute_force(spark, sf_dir):
    seeds = {}
    for r in M.status_seed_centroids(spark, sf_dir, 6, 7).collect():
        seeds.setdefault(r["status"], {})[r["centroid_id"]] = np.array([r["runtime"], r["popularity"]])
    points = {}
    for s, rt, p in duck(sf_dir, "SELECT status, runtime, popularity FROM movies WHERE status IS NOT NULL "
                                 "AND runtime IS NOT NULL AND popularity IS NOT NULL"):
        points.setdefault(s, []).append((rt, p))
    want = {}
    for g, pts in points.items():
        pts = np.array(pts)
        ids = sorted(seeds[g])
        arr = np.array([seeds[g][i] for i in ids])
        assign = np.array([ids[j] for j in ((pts[:, None, :] - arr[None]) ** 2).sum(axis=2).argmin(axis=1)])
        for i in sorted(set(assign)):
            want[(g, i)] = (*pts[assign == i].mean(axis=0), int((assign == i).sum()))
    got = {(r["status"], r["centroid_id"]): (r["runtime"], r["popularity"], r["n_points"])
           for r in M.status_seeded_step(spark, sf_dir).collect()}
    assert set(got) == set(want)
    for key, (rt, p, n) in want.items():
        assert got[key][0] == pytest.approx(rt) and got[key][1] == pytest.approx(p) and got[key][2] == n


def test_kmeans_takes_any_number_of_centres(spark):
    n = 50_000
    centres = spark.range(n).selectExpr("cast(id div 10 as string) AS g", "cast(id % 10 as int) AS centroid_id", "cast(id % 10 as double) AS x")
    points = spark.range(2 * n).selectExpr("cast(id div 20 as string) AS g", "id % 20 div 2 + id % 2 * 0.25D AS x")
    row = km.kmeans(spark, points, centres, "g", ["x"]).selectExpr(
        "count(*)", "sum(n_points)", "max(iterations)", "max(abs(x - centroid_id - 0.125D))").first()
    assert tuple(row) == (n, 2 * n, 1, 0.0)
