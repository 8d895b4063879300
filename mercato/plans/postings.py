"""Enrichment of scraped job postings.

Postings carry free text: a title, a long summary and a skills list.  The
text is normalised (:func:`clean_columns`), the summary loses its stop words
and has words replaced by their lemmas (:func:`with_summary_tokens`), and
keyword dictionaries turn the text into labels: one job name per posting,
and per tag dictionary every label with a whole-word keyword hit.  The
dictionaries, stop words and lemmas are side tables read from the same data
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.columns import LETTERS, SKILL_CHARS, clean_text
from mercato.operators import aggregates as agg
from mercato.operators import text as tx
from mercato.operators.upsert import latest_per_key, merge_batch, read_current
from mercato.plans.jobs import with_features
from mercato.session import scratch_dir
from mercato.sources.csv import read_csv, write_csv
from mercato.sources.jdbc import write_jdbc, write_load_script
from mercato.sources.tables import POSTINGS, read_table, spread

TABLE = "postings"
# Dictionaries searched in the summary alone, and in the summary plus skills.
SUMMARY_DICTIONARIES = ["languages", "certifications", "soft_skills", "academic_degrees"]
COMBINED_DICTIONARIES = ["programming_languages", "technologies", "knowledge"]
TAG_DICTIONARIES = SUMMARY_DICTIONARIES + COMBINED_DICTIONARIES
# Degree labels from highest to lowest priority.
DEGREE_ORDER = ["PhD", "Masters", "Associate", "Bachelors", "Diploma", "Certificate"]
# Most frequent words kept per field before stop words are dropped.
TOP_K = {"title": 10, "summary": 40, "skills": 40}
MISSING = "No found"


def postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings for work on their texts, by all cores even where the table is one small file."""
    return spread(postings(spark, data_dir))


def profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count and null count per column of the raw postings."""
    return agg.profile(postings(spark, data_dir))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings without link and first-seen columns, complete in every other column."""
    return drop_incomplete(postings(spark, data_dir))


def drop_incomplete(df: DataFrame) -> DataFrame:
    return df.drop("job_link", "first_seen").dropna(how="any")


# --- cleaning and tokens -----------------------------------------------------------

def clean_columns(df: DataFrame) -> DataFrame:
    """Add ``title_clean``, ``summary_clean`` (ASCII letters kept) and
    ``skills_clean`` (letters, digits, ``#`` and ``+`` kept)."""
    return df.withColumns({
        "title_clean": clean_text("job_title", LETTERS),
        "summary_clean": clean_text("job_summary", LETTERS),
        "skills_clean": clean_text("job_skills", SKILL_CHARS),
    })


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_columns(postings(spark, data_dir)).select(
        "job_link", "title_clean", "summary_clean", "skills_clean")


def with_summary_tokens(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    """Add ``summary_tokens``: the cleaned summary without stop words and with
    lemmas, joined by single spaces ('' when nothing remains)."""
    return tx.remove_and_replace(df, "summary_clean", read_table(spark, data_dir, "stop_words"),
                                 read_table(spark, data_dir, "lemma_forms"), "summary_tokens")


def summary_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_summary_tokens(spark, data_dir, clean_columns(texts(spark, data_dir))).select("job_link", "summary_tokens")


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent words per field of complete postings; stop words are
    removed after the top is taken, so fewer than ``k`` may remain.

    One pass over the text counts (field, term) pairs; a per-field rank with
    a literal bound is planned as a partial top-k before the shuffle, so only
    a few rows per field and task move.
    """
    df = with_summary_tokens(spark, data_dir, clean_columns(drop_incomplete(texts(spark, data_dir))))
    fields = {"title": "title_clean", "summary": "summary_tokens", "skills": "skills_clean"}
    def labelled(field: str):
        return lambda t: F.struct(F.lit(field).alias("field"), t.alias("term"))

    tagged_terms = F.flatten(F.array(*[
        F.transform(F.coalesce(tx.tokens(col), F.array().cast("array<string>")), labelled(field))
        for field, col in fields.items()]))
    counts = (df.select(F.explode(tagged_terms).alias("x")).select("x.field", "x.term")
              .where(F.col("term") != "").groupBy("field", "term").agg(F.count(F.lit(1)).alias("n")))
    rank = F.row_number().over(Window.partitionBy("field").orderBy(F.desc("n"), F.asc("term")))
    limit = F.when(F.col("field") == "title", TOP_K["title"]).when(
        F.col("field") == "summary", TOP_K["summary"]).otherwise(TOP_K["skills"])
    top = counts.withColumn("_r", rank).where(F.col("_r") <= max(TOP_K.values())).where(F.col("_r") <= limit)
    stop_df = read_table(spark, data_dir, "stop_words").select(F.col("word").alias("term"))
    return top.join(stop_df, "term", "left_anti").select("field", "term", "n")


# --- dictionaries ------------------------------------------------------------------

def with_keyword_hits(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """Postings with their cleaned text and the array ``keywords`` of all dictionary keywords in it."""
    base = source if source is not None else texts(spark, data_dir)
    df = with_summary_tokens(spark, data_dir, clean_columns(base))
    return tx.with_keywords(df, {"title_clean": ["job_name"], "summary_tokens": SUMMARY_DICTIONARIES,
                                 ("summary_tokens", "skills_clean"): COMBINED_DICTIONARIES}, read_table(spark, data_dir, "keyword_lists"),
                            joined=lambda summary, skills: F.trim(F.concat(summary, F.lit(" "), skills)))


def tagged(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """Postings with ``job_name`` and one sorted label list per tag dictionary."""
    df = with_keyword_hits(spark, data_dir, source)
    return df.withColumns({"job_name": tx.best_label("job_name")} | {f"tags_{n}": tx.labels_of(n) for n in TAG_DICTIONARIES}) \
        .drop("keywords")


def with_job_name(df: DataFrame, keyword_lists: DataFrame) -> DataFrame:
    """Add ``job_name``: the label with most distinct keywords in ``title_clean``."""
    return tx.with_keywords(df, {"title_clean": ["job_name"]}, keyword_lists) \
        .withColumn("job_name", tx.best_label("job_name")).drop("keywords")


def job_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """One job name per posting: the title label with most distinct keyword hits."""
    titles = clean_columns(texts(spark, data_dir)).select("job_link", "title_clean")
    return with_job_name(titles, read_table(spark, data_dir, "keyword_lists")).select("job_link", "job_name")


def _long_tags(df: DataFrame, keep: list[str]) -> DataFrame:
    entries = [F.struct(F.lit(n).alias("dictionary"), F.col(f"tags_{n}").alias("labels")) for n in TAG_DICTIONARIES]
    return df.select(*keep, F.explode(F.array(*entries)).alias("t")).select(*keep, "t.dictionary", "t.labels")


def keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting and tag dictionary, the sorted labels with a whole-word hit."""
    return _long_tags(tagged(spark, data_dir), ["job_link"])


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per (search country, dictionary, label)."""
    long = _long_tags(tagged(spark, data_dir), ["search_country"])
    return agg.count_by(long.select("search_country", "dictionary", F.explode("labels").alias("label")),
                        ["search_country", "dictionary", "label"])


def top_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-priority academic degree found in each posting, or null."""
    df = tagged(spark, data_dir)
    return df.select("job_link", tx.first_present("tags_academic_degrees", DEGREE_ORDER).alias("academic_degree"))


def keyword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many postings hold each keyword in their raw text (``n_raw``) and in the cleaned text (``n_clean``).

    A keyword with raw hits and no clean ones is lost in cleaning, for instance to a stop
    word, a lemma or a removed sign, and so never tags a posting.
    """
    def plain(text) -> F.Column:
        return F.regexp_replace(F.lower(text), r"\p{IsWhite_Space}+", " ")

    def text_of(column: str) -> F.Column:
        return F.coalesce(column, F.lit(""))

    lists = read_table(spark, data_dir, "keyword_lists").select("dictionary", "label", "priority", "keyword")
    df = with_keyword_hits(spark, data_dir).select(
        F.col("keywords").alias("clean"), *[plain(text_of(f"job_{c}")).alias(c) for c in ("title", "summary", "skills")])
    df = tx.with_keywords(df, {"title": ["job_name"], "summary": SUMMARY_DICTIONARIES, ("summary", "skills"): COMBINED_DICTIONARIES},
                          lists.withColumn("keyword", plain("keyword")), "raw",
                          joined=lambda summary, skills: F.concat(F.rtrim(summary), F.lit(" "), F.ltrim(skills)))

    def hits(column: str) -> F.Column:
        return F.array_distinct(F.transform(column, lambda k: F.struct(F.lit(column).alias("text"), k["dictionary"].alias("dictionary"),
                                                                       k["keyword"].alias("hit"))))

    found = df.select(F.explode_outer(F.concat(hits("clean"), hits("raw"))).alias("h"))
    # One aggregate for both texts, so that Spark tags the postings once for the two joins.
    counts = found.groupBy("h.dictionary", "h.hit").agg(*[F.count_if(F.col("h.text") == t).alias(t) for t in ("raw", "clean")])

    def counted(text: str, name: str) -> DataFrame:
        return counts.select("dictionary", F.col("hit").alias(f"_{text}"), F.col(text).alias(name))

    return (lists.drop("priority").distinct().withColumns({"_raw": plain("keyword"), "_clean": F.lower("keyword")})
            .join(counted("raw", "n_raw"), ["dictionary", "_raw"], "left")
            .join(counted("clean", "n_clean"), ["dictionary", "_clean"], "left")
            .select("dictionary", "label", "keyword", F.coalesce("n_raw", F.lit(0)).alias("n_raw"),
                    F.coalesce("n_clean", F.lit(0)).alias("n_clean")))


def unlisted_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills that postings list but no tag dictionary knows, with the number of postings that list them.

    A skill is known if any keyword, those for job names aside, stands in it as a whole word or phrase.
    """
    skills = F.transform(F.split("job_skills", ","), lambda part: clean_text(part, SKILL_CHARS))
    listed = postings(spark, data_dir).select(F.explode(skills).alias("skill"), "job_link").where("skill <> ''")
    counts = listed.distinct().groupBy("skill").agg(F.count("*").alias("n"))
    tags = read_table(spark, data_dir, "keyword_lists").where("dictionary <> 'job_name'").withColumn("dictionary", F.lit("tags"))
    return tx.with_keywords(counts, {"skill": ["tags"]}, tags).where(F.size("keywords") == 0).drop("keywords")


# --- whole enrichment ----------------------------------------------------------------

def _joined(col: str) -> F.Column:
    return F.when(F.size(col) > 0, F.array_join(col, "-")).otherwise(F.lit(MISSING))


def enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw postings to the thirteen-column tagged jobs table.

    Steps: drop link and first-seen, drop incomplete rows, clean the text,
    remove stop words and apply lemmas to the summary, tag with every
    dictionary, keep the best degree, drop the raw text, and render lists as
    ``-``-joined text (``No found`` when empty), locations with commas
    turned into ``-`` and quotes removed.
    """
    return tagged(spark, data_dir, drop_incomplete(texts(spark, data_dir))).select(*enriched_columns())


def enriched_columns() -> list[F.Column]:
    """The thirteen columns of the tagged jobs table, from :func:`tagged` postings."""
    degree = tx.first_present("tags_academic_degrees", DEGREE_ORDER)
    return [
        F.translate("job_location", ',"', "-").alias("job_location"),
        "search_city", "search_country", "job_level", "job_type", "job_name",
        _joined("tags_languages").alias("languages"),
        _joined("tags_certifications").alias("certifications"),
        _joined("tags_soft_skills").alias("soft_skills"),
        _joined("tags_programming_languages").alias("programming_languages"),
        _joined("tags_technologies").alias("technologies"),
        F.coalesce(degree, F.lit(MISSING)).alias("academic_degrees"),
        _joined("tags_knowledge").alias("knowledge")]


def latest_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivery of each posting that is complete in every column."""
    return latest_per_key(postings(spark, data_dir).dropna(how="any"), ["job_link"], version_order())


def enrich_rows(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """The tagged jobs table with one row per ``job_link``, written as CSV with a header and read back.

    Only postings complete in every column count, and of a link's deliveries the latest.
    ``csv_path`` must not exist yet; by default it is a new folder of the cluster's scratch space.
    """
    rows = tagged(spark, data_dir, latest_complete(spark, data_dir)).select("job_link", *enriched_columns())
    path = csv_path or scratch_dir(spark, "postings-enriched")
    write_csv(rows, path)
    return read_csv(spark, path, schema=rows.schema)


def load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`enrich_rows` as a database wants them: with a key, and with tag counts and codes as numbers.

    ``job_id`` is a hash of ``job_link`` alone, so a posting keeps it from load to load.  Should two
    links ever share one, the job fails before anything is loaded.
    """
    rows = with_features(enrich_rows(spark, data_dir)).select(F.xxhash64("job_link").alias("job_id"), "*")
    shared = rows.groupBy("job_id").count().where("count > 1").first()
    if shared:
        raise ValueError(f"several job links have the job_id {shared.job_id}")
    return rows


def load_jobs(spark: SparkSession, data_dir: str, jdbc_url: str | None = None, table: str = "jobs", user: str | None = None,
              password: str | None = None, script_path: str | None = None) -> DataFrame:
    """Replace a database table with the enriched postings, and return the rows that it then holds.

    Without ``jdbc_url``, the same load is written as a SQL script to the new folder ``script_path``
    (by default one in the cluster's scratch space), for a database that Spark can't reach.
    """
    rows = load_rows(spark, data_dir)
    if jdbc_url:
        write_jdbc(rows, jdbc_url, table, user, password)
    else:
        write_load_script(rows, table, script_path or scratch_dir(spark, "postings-load"))
    return rows


def run_enrich(spark: SparkSession, data_dir: str, csv_path: str, jdbc_url: str | None = None,
               table: str = "job_tags", user: str | None = None, password: str | None = None) -> None:
    """Write the enriched table as CSV and, when a database URL is given,
    replace the database table with it (credentials from the caller)."""
    out = enrich(spark, data_dir).withColumn("job_id", F.monotonically_increasing_id())
    write_csv(out, csv_path)
    if jdbc_url:
        write_jdbc(read_csv(spark, csv_path, schema=out.schema), jdbc_url, table, user, password)


# --- current postings -------------------------------------------------------------------

def version_order() -> list:
    """Latest processing wins; the remaining columns only make ties repeatable."""
    return [F.col("last_processed_time")] + [F.col(c) for c in POSTINGS.fieldNames()
                                             if c not in ("job_link", "last_processed_time")]


def upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None, batch_id: int | None = None) -> DataFrame:
    """Merge the scraped postings into a current table keyed by job link."""
    target = table_dir or scratch_dir(spark, "postings-current")
    merge_batch(postings(spark, data_dir), target, 0 if table_dir is None else batch_id)
    return read_current(spark, target, ["job_link"], version_order())


def run_upsert_csv(spark: SparkSession, csv_path: str, table_dir: str, batch_id: int | None = None) -> DataFrame:
    """Merge one scraped CSV batch (multi-line quoted text) into the current
    table; re-running the same batch id changes nothing."""
    batch = read_csv(spark, csv_path, schema=POSTINGS, multi_line=True)
    merge_batch(batch, table_dir, batch_id)
    return read_current(spark, table_dir, ["job_link"], version_order())
