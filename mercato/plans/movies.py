"""Movie-catalogue analytics.

Input is the ``movies`` export, every row as delivered.  Genres and
production countries are comma-separated text, split into trimmed,
non-empty elements (``unnamed`` is an ordinary value); the release year is
the text before the first ``-`` of ``release_date`` when that is exactly
four ASCII digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import split_list, year_of, year_text
from mercato.operators import aggregates as agg
from mercato.operators import kmeans as km
from mercato.operators.quantiles import approx_quantiles, competition_rank, exact_median, exact_quantiles
from mercato.operators.regression import linear_fit, threshold_fit
from mercato.session import scratch_dir
from mercato.sources.tables import MOVIES, read_declared, read_table, table_path
from mercato.sources.text import read_key_values, write_key_values

TABLE = "movies"
FEATURES = ("runtime", "popularity")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


# --- ingest -----------------------------------------------------------------

def typed(raw: DataFrame) -> DataFrame:
    """Distinct rows with a year and list columns."""
    return raw.dropDuplicates().select(
        "movie_id", "title", year_of("release_date").alias("release_year"),
        "vote_average", "vote_count", "status", "revenue", "runtime", "popularity",
        split_list("genres").alias("genres"), "company",
        split_list("countries").alias("countries"))


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed movie table, exact repeated rows kept once."""
    return typed(read_declared(spark, table_path(data_dir, TABLE), MOVIES))


def run_ingest(spark: SparkSession, input_path: str, output_path: str) -> int:
    """Batch job: read the raw export with its declared schema and write the
    typed table as Parquet.  Returns the number of rows written."""
    typed(read_declared(spark, input_path, MOVIES)).write.parquet(output_path)
    return spark.read.parquet(output_path).count()


# --- summary statistics ---------------------------------------------------------

def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median, population deviation, max and min of the vote
    average, zeros included."""
    return agg.summary_stats(movies(spark, data_dir), "vote_average").select(
        "mean", "median", "stddev", "max", "min")


def stats_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of runtime and popularity per status."""
    df = movies(spark, data_dir).where(F.col("status").isNotNull())
    long = df.select("status", F.explode(F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in FEATURES]
    )).alias("m")).select("status", "m.measure", "m.value")
    moments = long.groupBy("status", "measure").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("stddev"), F.max("value").alias("max"), F.min("value").alias("min"))
    med = exact_median(long, "value", ["status", "measure"])
    return moments.join(med, ["status", "measure"], "left").select(
        "status", "measure", "n", "mean", "median", "stddev", "max", "min")


def popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact discrete quartiles of popularity per status."""
    df = movies(spark, data_dir).where(F.col("status").isNotNull())
    return exact_quantiles(df, "popularity", [0.25, 0.5, 0.75], ["status"])


def popularity_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of popularity per status (rank error <= 0.01%)."""
    df = movies(spark, data_dir).where(F.col("status").isNotNull())
    return approx_quantiles(df, "popularity", [0.25, 0.5, 0.75], ["status"])


# --- winners ------------------------------------------------------------------

def top_title_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title of the most popular movie per release year (ties: smallest title)."""
    df = movies(spark, data_dir).select(year_of("release_date").alias("year"), "title", "popularity") \
        .where(F.col("year").isNotNull())
    return agg.argmax_by(df, ["year"], "title", "popularity")


def _genre_winner(df: DataFrame, key: str) -> DataFrame:
    # The smallest genre of a row stands for the row: among tied top rows the
    # overall smallest genre is the smallest of their smallest genres.
    return agg.argmax_by(df, [key], "genre", "popularity")


def top_genre_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per production country, the smallest genre among that country's most
    popular movies (not a per-genre sum)."""
    df = movies(spark, data_dir).select(
        F.array_min(split_list("genres")).alias("genre"), split_list("countries").alias("countries"),
        "popularity").where(F.col("genre").isNotNull() & F.col("popularity").isNotNull())
    per_country = df.select(F.explode("countries").alias("country"), "genre", "popularity")
    return _genre_winner(per_country, "country")


def top_genre_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year, the smallest genre among that year's most popular movies."""
    df = movies(spark, data_dir).select(
        year_of("release_date").alias("year"), F.array_min(split_list("genres")).alias("genre"),
        "popularity").where(F.col("year").isNotNull() & F.col("genre").isNotNull())
    return _genre_winner(df, "year")


def with_genre(spark: SparkSession, data_dir: str, genre: str = "Drama") -> DataFrame:
    """Movies listing ``genre`` as a whole element, labelled ``title(year)``."""
    df = movies(spark, data_dir)
    return df.where(F.array_contains(split_list("genres"), genre)).select(
        "movie_id", F.concat(F.col("title"), F.lit("("), year_text("release_date"), F.lit(")")).alias("label"),
        "genres")


def company_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak popularity per (company, vote average) over the number of rows
    reaching it."""
    df = movies(spark, data_dir).where(F.col("company").isNotNull() & F.col("vote_average").isNotNull())
    return agg.peak_per_occurrence(df, ["company", "vote_average"], "popularity")


# --- list counts -----------------------------------------------------------------

def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.tag_frequency(movies(spark, data_dir), [split_list("genres")], "genre", "n")


def genre_country_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each (genre, country) pair over each movie's own lists."""
    df = movies(spark, data_dir).select(split_list("genres").alias("g"), split_list("countries").alias("c"))
    pairs = df.select(F.explode("g").alias("genre"), "c").select("genre", F.explode("c").alias("country"))
    return agg.count_by(pairs, ["genre", "country"])


# --- fits ---------------------------------------------------------------------

def revenue_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of revenue (millions) on vote count (thousands)."""
    df = movies(spark, data_dir)
    return linear_fit(df, F.col("vote_count") / 1000.0, F.col("revenue") / 1_000_000.0)


def long_runtime_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location and scale of the line fit of ``runtime >= 90`` on popularity."""
    return threshold_fit(movies(spark, data_dir), "popularity", "runtime", 90.0)


_COMBO_KEY = T.StructType([T.StructField("company", T.StringType()),
                           T.StructField("vote_average", T.DoubleType()),
                           T.StructField("popularity", T.DoubleType())])
_COMBO_VALUE = T.StructType([T.StructField("n", T.LongType())])


def frequency_fit(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Line fit of how often each (company, vote average, popularity)
    combination occurs, against the vote average.  Stage one's counts are
    handed to stage two as key/value text."""
    df = movies(spark, data_dir).where(
        F.col("company").isNotNull() & F.col("vote_average").isNotNull() & F.col("popularity").isNotNull())
    handover = work_dir or scratch_dir(spark, "movie-combo-counts")
    write_key_values(agg.count_by(df, ["company", "vote_average", "popularity"]),
                     ["company", "vote_average", "popularity"], ["n"], handover, sort=False)
    counts = read_key_values(spark, handover, _COMBO_KEY, _COMBO_VALUE)
    return linear_fit(counts, "vote_average", "n")


# --- clustering ----------------------------------------------------------------

def status_seed_centroids(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Seeded starting centres, ``k`` per status, within the data's ranges."""
    return km.seed_centroids(movies(spark, data_dir), "status", FEATURES, k, seed)


def _centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_centroids").dropDuplicates(["status", "centroid_id"])


def status_kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One k-means update per status from the given starting centres."""
    pts = km.points_frame(movies(spark, data_dir), "status", FEATURES)
    return km.kmeans_step(pts, _centroids(spark, data_dir), "status", FEATURES).select(
        "status", "centroid_id", "runtime", "popularity", "n_points")


def status_seeded_step(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 7) -> DataFrame:
    """The clustering flow as a whole: seeded random centres per status,
    then one k-means update of them on runtime and popularity."""
    pts = km.points_frame(movies(spark, data_dir), "status", FEATURES)
    seeds = status_seed_centroids(spark, data_dir, k, seed)
    return km.kmeans_step(pts, seeds, "status", FEATURES).select(
        "status", "centroid_id", "runtime", "popularity", "n_points")


def status_kmeans(spark: SparkSession, data_dir: str, max_updates: int = 20) -> DataFrame:
    """K-means per status from the given centres until assignments settle."""
    return km.kmeans(spark, movies(spark, data_dir), _centroids(spark, data_dir), "status",
                     FEATURES, max_updates)


# --- best rated -------------------------------------------------------------------

def top_rated(spark: SparkSession, data_dir: str, k: int = 250, share: float = 0.9) -> DataFrame:
    """The ``k`` best movies by a rating that weighs votes, so that one voter's perfect score does not lead.

    The fewer votes a movie has, the nearer its rating is drawn to the mean of all.
    Movies need at least as many votes as ``share`` of all movies have at most.
    Of a movie's rows the one with most votes counts.
    """
    best = F.max_by(F.struct("title", "vote_average", "vote_count"), F.struct("vote_count", "vote_average"))
    rated = movies(spark, data_dir).where("vote_count > 0")
    # Of equal votes and averages the smallest title stays.
    rated = rated.groupBy("movie_id", "vote_count", "vote_average").agg(F.min("title").alias("title")) \
        .groupBy("movie_id").agg(best.alias("m")).select("movie_id", "m.*")
    mean = rated.select(F.avg("vote_average")).scalar()
    least = exact_quantiles(rated, "vote_count", [share], names=["least"]).scalar()
    votes, average = F.col("vote_count"), F.col("vote_average")
    top = (rated.where(votes >= least).withColumn("weighted_rating", (votes * average + least * mean) / (votes + least))
           .where(F.col("weighted_rating").isNotNull()).orderBy(F.desc("weighted_rating"), "movie_id").limit(k))
    position = F.row_number().over(Window.orderBy(F.desc("weighted_rating"), "movie_id"))  # over k rows
    return top.select(position.alias("position"), "movie_id", "title", "vote_average", "vote_count", "weighted_rating")


# --- box office -------------------------------------------------------------------

def studio_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production companies by the revenue of each year: market share, position and position in the year before.

    A movie counts once however often it is listed: its greatest revenue, then latest year, then
    first company.  Equal revenues share a position.  Company names are exact text.
    """
    year = year_of("release_date")
    listed = movies(spark, data_dir).where((F.col("revenue") > 0) & F.col("company").isNotNull() & year.isNotNull())
    best = F.min(F.struct((-F.col("revenue")).alias("lost"), (-year).alias("ago"), "company"))
    sales = listed.groupBy("movie_id").agg(best.alias("m")).groupBy((-F.col("m.ago")).alias("year"), "m.company").agg(
        F.count("*").alias("n_movies"), F.sum(-F.col("m.lost")).alias("revenue"))
    market = sales.groupBy("year").agg(F.sum("revenue").alias("_market"))
    ranked = competition_rank(sales, "revenue", ["year"], "position").join(market, "year")
    # A company has one row for each year, so these windows stay small.
    own = Window.partitionBy("company").orderBy("year")
    before = F.when(F.lag("year").over(own) == F.col("year") - 1, F.lag("position").over(own))
    return ranked.select("year", "company", "n_movies", "revenue", (F.col("revenue") / F.col("_market")).alias("share"),
                         F.col("position").cast("int").alias("position"), before.cast("int").alias("position_before"))
