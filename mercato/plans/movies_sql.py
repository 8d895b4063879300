"""DuckDB statements stating the results of the movie queries.

Each statement reads the raw ``movies`` table (and ``status_centroids``)
and states the result of the like-named function in
:mod:`mercato.plans.movies`; the tests run both and compare.
"""

# Trimmed, non-empty elements of comma-separated text.
_GENRES = "list_filter(list_transform(string_split(genres, ','), lambda x: trim(x)), lambda x: x <> '')"
_COUNTRIES = "list_filter(list_transform(string_split(countries, ','), lambda x: trim(x)), lambda x: x <> '')"
_YEAR = ("CASE WHEN regexp_full_match(split_part(release_date, '-', 1), '[0-9]{4}') "
         "THEN CAST(split_part(release_date, '-', 1) AS INTEGER) END")

INGEST = f"""
SELECT movie_id, title, {_YEAR} AS release_year, vote_average, vote_count, status, revenue, runtime,
       popularity, {_GENRES} AS genres, company, {_COUNTRIES} AS countries
FROM (SELECT DISTINCT * FROM movies)
"""

RATING_STATS = """
SELECT avg(vote_average) AS mean, median(vote_average) AS median, stddev_pop(vote_average) AS stddev,
       max(vote_average) AS max, min(vote_average) AS min FROM movies
"""

STATS_BY_STATUS = """
WITH long AS (
  SELECT status, 'runtime' AS measure, runtime AS value FROM movies WHERE status IS NOT NULL
  UNION ALL SELECT status, 'popularity', popularity FROM movies WHERE status IS NOT NULL)
SELECT status, measure, count(value) AS n, avg(value) AS mean, median(value)::DOUBLE AS median,
       stddev_pop(value) AS stddev, max(value) AS max, min(value) AS min
FROM long GROUP BY status, measure
"""

POPULARITY_QUANTILES = """
SELECT status, quantile_disc(popularity, 0.25) AS p25, quantile_disc(popularity, 0.5) AS p50,
       quantile_disc(popularity, 0.75) AS p75
FROM movies WHERE status IS NOT NULL AND popularity IS NOT NULL GROUP BY status
"""

TOP_TITLE_BY_YEAR = f"""
SELECT year, arg_min(title, (-popularity, title IS NULL, title)) AS title FROM (
  SELECT {_YEAR} AS year, title, popularity FROM movies) WHERE year IS NOT NULL AND popularity IS NOT NULL
GROUP BY year
"""

TOP_GENRE_BY_COUNTRY = f"""
WITH r AS (SELECT list_min({_GENRES}) AS genre, {_COUNTRIES} AS cs, popularity FROM movies),
     e AS (SELECT unnest(cs) AS country, genre, popularity FROM r WHERE genre IS NOT NULL AND popularity IS NOT NULL)
SELECT country, arg_min(genre, (-popularity, genre)) AS genre FROM e GROUP BY country
"""

TOP_GENRE_BY_YEAR = f"""
WITH r AS (SELECT {_YEAR} AS year, list_min({_GENRES}) AS genre, popularity FROM movies)
SELECT year, arg_min(genre, (-popularity, genre)) AS genre FROM r
WHERE year IS NOT NULL AND genre IS NOT NULL AND popularity IS NOT NULL GROUP BY year
"""

WITH_GENRE = f"""
SELECT movie_id, title || '(' || coalesce(split_part(release_date, '-', 1), '') || ')' AS label, genres
FROM movies WHERE list_contains({_GENRES}, 'Drama')
"""

COMPANY_PEAK = """
WITH c AS (SELECT company, vote_average, popularity, count(*) AS n FROM movies
           WHERE company IS NOT NULL AND vote_average IS NOT NULL AND popularity IS NOT NULL
           GROUP BY ALL)
SELECT company, vote_average, max(popularity) / arg_max(n, popularity) AS ratio FROM c GROUP BY ALL
"""

GENRE_COUNTS = f"""
SELECT genre, count(*) AS n FROM (SELECT unnest({_GENRES}) AS genre FROM movies) GROUP BY genre
"""

GENRE_COUNTRY_PAIRS = f"""
WITH r AS (SELECT {_GENRES} AS g, {_COUNTRIES} AS c FROM movies),
     e AS (SELECT unnest(g) AS genre, c FROM r)
SELECT genre, country, count(*) AS n FROM (SELECT genre, unnest(c) AS country FROM e) GROUP BY ALL
"""


def _fit(x: str, y: str, source: str) -> str:
    return f"""
WITH p AS (SELECT {x} AS x, {y} AS y FROM {source}),
     m AS (SELECT covar_pop(x, y) AS cxy, var_pop(x) AS vx, avg(x) AS mx, avg(y) AS my, count(*) AS n
           FROM p WHERE x IS NOT NULL AND y IS NOT NULL),
     s AS (SELECT *, CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope FROM m)
"""


REVENUE_FIT = _fit("vote_count / 1000.0", "revenue / 1000000.0", "movies") + """
SELECT my - slope * mx AS intercept, slope FROM s
"""

LONG_RUNTIME_FIT = _fit(
    "popularity", "CASE WHEN runtime IS NULL THEN NULL WHEN runtime >= 90 THEN 1.0 ELSE 0.0 END",
    "movies") + """
SELECT -(my - slope * mx) / nullif(slope, 0) AS u, 1.0 / nullif(slope, 0) AS s FROM s
"""

FREQUENCY_FIT = _fit("vote_average", "n", """(
  SELECT company, vote_average, popularity, count(*) AS n FROM movies
  WHERE company IS NOT NULL AND vote_average IS NOT NULL AND popularity IS NOT NULL GROUP BY ALL)""") + """
SELECT my - slope * mx AS intercept, slope FROM s
"""

STATUS_KMEANS_STEP = """
WITH c AS (SELECT DISTINCT status, centroid_id, runtime, popularity FROM status_centroids),
     p AS (SELECT row_number() OVER () AS pid, status, runtime, popularity FROM movies
           WHERE status IS NOT NULL AND runtime IS NOT NULL AND popularity IS NOT NULL),
     a AS (SELECT p.pid, p.status, p.runtime, p.popularity,
                  arg_min(c.centroid_id, ((p.runtime - c.runtime) * (p.runtime - c.runtime)
                          + (p.popularity - c.popularity) * (p.popularity - c.popularity), c.centroid_id)) AS cid
           FROM p JOIN c ON p.status = c.status GROUP BY p.pid, p.status, p.runtime, p.popularity)
SELECT status, cid AS centroid_id, avg(runtime) AS runtime, avg(popularity) AS popularity, count(*) AS n_points
FROM a GROUP BY status, cid
"""

TOP_RATED = """
WITH rated AS (SELECT movie_id, title, vote_average, vote_count FROM movies WHERE vote_count > 0
               QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY vote_count DESC, vote_average DESC NULLS LAST, title) = 1),
     s AS (SELECT avg(vote_average) AS c, quantile_disc(vote_count, 0.9) AS m FROM rated),
     w AS (SELECT rated.*, (vote_count * vote_average + m * c) / (vote_count + m) AS weighted_rating
           FROM rated, s WHERE vote_count >= m)
SELECT row_number() OVER (ORDER BY weighted_rating DESC, movie_id) AS position, movie_id, title, vote_average, vote_count,
       weighted_rating
FROM w WHERE weighted_rating IS NOT NULL ORDER BY position LIMIT 250
"""

STUDIO_RANKING = """
WITH listed AS (SELECT *, CAST(split_part(release_date, '-', 1) AS INT) AS year FROM movies
                WHERE revenue > 0 AND company IS NOT NULL AND regexp_full_match(split_part(release_date, '-', 1), '[0-9]{4}')),
     once AS (SELECT * FROM listed
              QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY revenue DESC, year DESC, company) = 1),
     sales AS (SELECT year, company, count(*) AS n_movies, sum(revenue) AS revenue FROM once GROUP BY ALL),
     ranked AS (SELECT *, revenue / sum(revenue) OVER (PARTITION BY year) AS share,
                       rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS position FROM sales)
SELECT r.*, b.position AS position_before FROM ranked r LEFT JOIN ranked b ON b.company = r.company AND b.year = r.year - 1
"""
