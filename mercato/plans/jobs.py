"""Questions over the tagged-jobs table.

``job_tags`` holds one row per job with its labels as ``-``-joined text
(``No found`` when there are none).  Each question exists twice: as
DataFrame code, and as one SQL statement over the table registered as a
view, using the SQL functions of :mod:`mercato.functions.sql`.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.columns import (JOB_LEVEL_CODES, JOB_TYPE_CODES, SEARCH_COUNTRY_CODES, code,
                                       has_value, tag_count, tag_list)
from mercato.functions.sql import register_functions
from mercato.operators import aggregates as agg
from mercato.operators.ml import metrics_by_label, split_column
from mercato.operators.quantiles import exact_quantiles
from mercato.sources.csv import write_csv
from mercato.sources.tables import read_table

TABLE = "job_tags"
TAG_COLUMNS = ["languages", "certifications", "soft_skills", "programming_languages",
               "technologies", "knowledge"]
COUNT_COLUMNS = [f"n_{c}" for c in TAG_COLUMNS] + ["n_academic_degrees"]
CODE_COLUMNS = ["num_job_level", "num_job_type", "num_search_country"]


def job_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def job_tags_view(spark: SparkSession, data_dir: str) -> None:
    """Register the table as view ``job_tags`` and the SQL functions."""
    job_tags(spark, data_dir).createOrReplaceTempView(TABLE)
    register_functions(spark)


# --- features ---------------------------------------------------------------

def feature_columns() -> list:
    counts = [tag_count(c).alias(f"n_{c}") for c in TAG_COLUMNS]
    counts.append(has_value("academic_degrees").cast("int").alias("n_academic_degrees"))
    codes = [code("job_level", JOB_LEVEL_CODES).alias("num_job_level"),
             code("job_type", JOB_TYPE_CODES).alias("num_job_type"),
             code("search_country", SEARCH_COUNTRY_CODES).alias("num_search_country")]
    return counts + codes


def with_features(df: DataFrame) -> DataFrame:
    """The stored columns followed by the seven tag counts and three codes."""
    return df.select("*", *feature_columns())


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag counts and coded categories per job."""
    return job_tags(spark, data_dir).select("job_id", *feature_columns())


def run_features(spark: SparkSession, data_dir: str, output_path: str) -> None:
    """Write the model input file: CSV with a header, stored columns first."""
    write_csv(with_features(job_tags(spark, data_dir)), output_path)


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model target, each code's row count and its index (most frequent
    first, ties to the smaller code)."""
    f = features(spark, data_dir)
    stacked = f.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).alias("code")) for t in CODE_COLUMNS])).alias("t")) \
        .select("t.target", "t.code")
    counts = agg.count_by(stacked, ["target", "code"])
    w = Window.partitionBy("target").orderBy(F.desc("n"), F.asc("code"))
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("int"))


def train_test_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 54321) -> DataFrame:
    """Repeatable split of jobs into 'train' and 'test' by a hash of the id."""
    return job_tags(spark, data_dir).select("job_id", split_column("job_id", test_share, seed).alias("split"))


def majority_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class metrics of predicting every job's type as the majority type."""
    labels = features(spark, data_dir).select(F.col("num_job_type").alias("label"))
    majority = agg.count_by(labels, ["label"]).orderBy(F.desc("n"), "label").limit(1) \
        .select(F.col("label").alias("prediction"))
    # One-row frame of the majority code, as a scalar subquery.
    preds = labels.withColumn("prediction", majority.scalar())
    return metrics_by_label(preds)


# --- filters ------------------------------------------------------------------

def skill_and_languages(spark: SparkSession, data_dir: str, exact: bool = False) -> DataFrame:
    """Jobs wanting Teamwork, Python and Java (substrings, case-sensitive,
    so JavaScript counts as Java).  With ``exact`` each must be a whole tag."""
    df = job_tags(spark, data_dir)
    if exact:
        soft, langs = tag_list("soft_skills"), tag_list("programming_languages")
        cond = (F.array_contains(soft, "Teamwork") & F.array_contains(langs, "Python")
                & F.array_contains(langs, "Java"))
    else:
        cond = (F.col("soft_skills").contains("Teamwork") & F.col("programming_languages").contains("Python")
                & F.col("programming_languages").contains("Java"))
    return df.where(cond).select("job_id", "job_name", "programming_languages", "soft_skills")


def skill_and_languages_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    job_tags_view(spark, data_dir)
    return spark.sql("""
        SELECT job_id, job_name, programming_languages, soft_skills FROM job_tags
        WHERE wants_teamwork_python_java(soft_skills, programming_languages)""")


def city_with_degree(spark: SparkSession, data_dir: str, city: str = "Cincinnati", k: int = 5) -> DataFrame:
    """Top ``k`` job names among jobs in ``city`` that ask for a degree."""
    df = job_tags(spark, data_dir).where((F.col("search_city") == city) & has_value("academic_degrees"))
    counts = agg.count_by(df, ["job_name"], "job_count")
    return counts.orderBy(F.desc("job_count"), F.asc("job_name")).limit(k)


def city_with_degree_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    job_tags_view(spark, data_dir)
    return spark.sql("""
        SELECT job_name, count(*) AS job_count FROM job_tags
        WHERE in_city_with_degree(search_city, academic_degrees, 'Cincinnati')
        GROUP BY job_name ORDER BY job_count DESC, job_name ASC LIMIT 5""")


def _contains_ci(col: str, needle: str):
    return F.coalesce(F.lower(F.col(col)).contains(needle.lower()), F.lit(False))


def knowledge_certified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs wanting web development with a 'certified' certification (any case)."""
    df = job_tags(spark, data_dir)
    return df.where(_contains_ci("knowledge", "web development") & _contains_ci("certifications", "certified")) \
        .select("job_id", "job_name", "knowledge", "certifications")


def knowledge_certified_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    job_tags_view(spark, data_dir)
    return spark.sql("""
        SELECT job_id, job_name, knowledge, certifications FROM job_tags
        WHERE contains_ci(knowledge, 'web development') AND contains_ci(certifications, 'certified')""")


def knowledge_and_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs with Agile knowledge (case-sensitive) and a Bachelors degree."""
    df = job_tags(spark, data_dir)
    return df.where(F.col("knowledge").contains("Agile") & (F.col("academic_degrees") == "Bachelors")) \
        .select("job_id", "job_name", "job_location", "search_city", "search_country")


def knowledge_and_degree_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL form; its contains function ignores case, so it may match more."""
    job_tags_view(spark, data_dir)
    return spark.sql("""
        SELECT job_id, job_name, job_location, search_city, search_country FROM job_tags
        WHERE contains_ci(knowledge, 'agile') AND academic_degrees = 'Bachelors'""")


# --- tag counts -----------------------------------------------------------------

def avg_skills_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean soft-skill count per job level, zeros included."""
    df = job_tags(spark, data_dir)
    return df.groupBy("job_level").agg(F.avg(tag_count("soft_skills")).alias("avg_skills"))


def avg_skills_by_level_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    job_tags_view(spark, data_dir)
    return spark.sql("SELECT job_level, avg(count_tags(soft_skills)) AS avg_skills FROM job_tags GROUP BY job_level")


def top_language(spark: SparkSession, data_dir: str, job_type: str = "Onsite") -> DataFrame:
    """The most requested programming language among ``job_type`` jobs."""
    df = job_tags(spark, data_dir).where(F.col("job_type") == job_type)
    counts = agg.tag_frequency(df, [tag_list("programming_languages")], "programming_language")
    return counts.orderBy(F.desc("count"), F.asc("programming_language")).limit(1)


def top_language_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    job_tags_view(spark, data_dir)
    return spark.sql("""
        SELECT programming_language, count(*) AS count FROM (
          SELECT explode(tags) AS programming_language FROM (
            SELECT split_tags(programming_languages) AS tags FROM job_tags WHERE job_type = 'Onsite'))
        GROUP BY programming_language ORDER BY count DESC, programming_language ASC LIMIT 1""")


def knowledge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each knowledge area, largest first."""
    counts = agg.tag_frequency(job_tags(spark, data_dir), [tag_list("knowledge")], "knowledge_area")
    return counts.orderBy(F.desc("count"), F.asc("knowledge_area"))


def knowledge_counts_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    job_tags_view(spark, data_dir)
    return spark.sql("""
        SELECT knowledge_area, count(*) AS count FROM (
          SELECT explode(tags) AS knowledge_area FROM (SELECT split_tags(knowledge) AS tags FROM job_tags))
        GROUP BY knowledge_area ORDER BY count DESC, knowledge_area ASC""")


def skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per technical skill, programming languages and technologies merged."""
    return agg.tag_frequency(job_tags(spark, data_dir),
                             [tag_list("programming_languages"), tag_list("technologies")], "skill")


BANDS = ["Q4", "Q3", "Q2"]  # bands up to the 25th, 50th and 75th percentile cut; above is "Q1"


def skill_quartile_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each skill with its request count and quartile band ("Q1" = most requested).

    Cuts are discrete quantiles of the per-skill counts; equal counts always
    share a band.
    """
    counts = skill_counts(spark, data_dir)
    cuts = exact_quantiles(counts, "count", [0.25, 0.5, 0.75], names=["q25", "q50", "q75"])
    band = (F.when(F.col("count") <= cuts.select("q25").scalar(), F.lit("Q4"))
            .when(F.col("count") <= cuts.select("q50").scalar(), F.lit("Q3"))
            .when(F.col("count") <= cuts.select("q75").scalar(), F.lit("Q2"))
            .otherwise(F.lit("Q1")))
    return counts.select("skill", "count", band.alias("skill_quartile"))


def skill_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills grouped by quartile band, each band's skills in ascending order."""
    members = skill_quartile_members(spark, data_dir)
    return members.groupBy("skill_quartile").agg(F.sort_array(F.collect_list("skill")).alias("skills"))


def skill_rules(spark: SparkSession, data_dir: str, min_support: float = 0.02, min_confidence: float = 0.3) -> DataFrame:
    """Technical skills that are asked for together: jobs that want ``antecedent`` often want ``consequent`` too.

    ``n`` jobs want all of them, at least ``min_support`` of all jobs; ``confidence`` is their
    share of the jobs that want the antecedent, and ``lift`` compares it with the share of all jobs.
    """
    jobs = job_tags(spark, data_dir).select(
        F.array_union(tag_list("programming_languages"), tag_list("technologies")).alias("skills"))
    total = jobs.count()
    # Shares right at a limit must not fall to rounding, so the search goes a little lower.
    model = FPGrowth(itemsCol="skills", minSupport=min_support * (1 - 1e-9), minConfidence=min_confidence * (1 - 1e-9)).fit(jobs)
    n = F.round(F.col("support") * total).cast("bigint")
    return model.associationRules.where((n / F.lit(total) >= min_support) & (F.col("confidence") >= min_confidence)).select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"), n.alias("n"),
        "confidence", "lift")
