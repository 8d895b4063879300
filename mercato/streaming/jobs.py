"""Streaming jobs over arriving purchases, postings and text lines.

Each job takes the folder its input files arrive in and an optional work
folder (checkpoint and state tables; a fresh folder under the cluster's
checkpoint folder by default), runs the stream until the available input is
processed, and returns its result table.  Running it again with the same
work folder resumes: only new files are read, and results equal those of a
single run over all the input, whatever the micro-batch split.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import LETTERS, clean_text, valid_price
from mercato.operators import aggregates as agg
from mercato.operators.text import word_count
from mercato.plans.postings import with_job_name
from mercato.plans.purchases import validate
from mercato.sources.tables import POSTINGS, PURCHASES, TEXT_LINES, read_table
from mercato.streaming.common import (latest_batch_rows, locations, read_stream, resolve, run_to_end,
                                      write_batch)


def _glob(table: str) -> str:
    return f"{table}.parquet"


# --- purchases: distinct transactions per country ------------------------------------

def purchase_count_by_country(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                              files_per_batch: int | None = None, glob: str | None = _glob("purchases"),
                              refresh_every_batch: bool = False) -> DataFrame:
    """Distinct transactions per country, each under the country of its
    earliest-loaded row (ties: smallest country).

    Each micro-batch stores, per txn_id, its best candidate within the batch
    (work proportional to the batch).  After the available input is
    processed, the per-country counts are rebuilt from the stored candidates
    and written to the results table, so a transaction whose earlier row
    arrives late moves to the right country.  ``refresh_every_batch`` also
    rewrites the results after each micro-batch (for streams that never
    stop), at the cost of one pass over the stored candidates per batch.
    """
    checkpoint, table = locations(spark, "purchase-stream-count", work_dir)
    stream = read_stream(spark, data_dir, PURCHASES, glob, files_per_batch).select("txn_id", "loaded_at", "country")

    def handle(batch: DataFrame, batch_id: int) -> None:
        best = batch.groupBy("txn_id").agg(
            F.min(F.struct("loaded_at", F.col("country").isNull().alias("z"), "country")).alias("w"))
        write_batch(best.select("txn_id", "w.loaded_at", "w.country"), f"{table}/candidates", batch_id)
        if refresh_every_batch:
            _refresh(spark, _country_counts(spark, f"{table}/candidates"), f"{table}/results")

    run_to_end(stream, handle, checkpoint)
    return _refresh(spark, _country_counts(spark, f"{table}/candidates"), f"{table}/results")


def _refresh(spark: SparkSession, result: DataFrame, path: str) -> DataFrame:
    """Write a job's current result as a new run folder and read it back.

    Earlier runs stay readable (a DataFrame handed out before keeps
    working); :func:`latest_results` reads the newest run.
    """
    run = f"{path}/run={time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    result.write.parquet(run)
    return spark.read.parquet(run)


def latest_results(spark: SparkSession, path: str) -> DataFrame:
    """The newest result run written by a streaming job under ``path``."""
    runs = spark.read.parquet(path).select(F.max("run")).first()[0]
    return spark.read.parquet(f"{path}/run={runs}")


def _country_counts(spark: SparkSession, candidates: str) -> DataFrame:
    winners = resolve(spark, candidates, ["txn_id"],
                      [F.col("loaded_at"), F.col("country").isNull(), F.col("country")], smallest=True)
    return agg.count_by(winners.where(F.col("country").isNotNull()), ["country"])


# --- purchases: validated current state ------------------------------------------------

def _version_order() -> list:
    return [F.col("loaded_at"), F.col("price")] + [F.col(c) for c in PURCHASES.fieldNames()
                                                   if c not in ("txn_id", "loaded_at", "price")]


def purchase_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                    files_per_batch: int | None = None, glob: str | None = _glob("purchases")
                    ) -> DataFrame:
    """Keyed current state of purchases (latest loaded_at wins, then the
    greatest price text), split into a clean table and a quarantine of
    invalid current versions, both written under the work folder
    (``table/clean`` and ``table/quarantine``).  Returns the clean table."""
    checkpoint, table = locations(spark, "purchase-stream-ingest", work_dir)
    stream = read_stream(spark, data_dir, PURCHASES, glob, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{table}/versions", batch_id)

    run_to_end(stream, handle, checkpoint)
    clean, quarantine = current_purchase_tables(spark, table)
    _refresh(spark, quarantine, f"{table}/quarantine")
    return _refresh(spark, clean, f"{table}/clean")


def current_purchase_tables(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    """Clean and quarantine tables of the current purchase versions."""
    current = resolve(spark, f"{table}/versions", ["txn_id"], _version_order())
    return validate(current.select(*PURCHASES.fieldNames()))


# --- purchases: on-time daily totals ---------------------------------------------------

LATE_AFTER_HOURS = 48


def purchase_daily_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          files_per_batch: int | None = None, glob: str | None = _glob("purchases")
                          ) -> DataFrame:
    """Per day and country: on-time rows, their valid total, and late rows.

    A streaming aggregation: Spark keeps the running sums in its state store
    (restored from the checkpoint on restart); every micro-batch emits the
    groups it changed, stored as a keyed table whose newest row per key is
    the current one.
    """
    checkpoint, table = locations(spark, "purchase-daily-totals", work_dir)
    stream = read_stream(spark, data_dir, PURCHASES, glob, files_per_batch)
    late = F.col("loaded_at") > F.col("transaction_date") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    rows = stream.where(F.col("country").isNotNull()).select(
        F.to_date("transaction_date").alias("day"), "country", late.alias("late"),
        valid_price("price").alias("price"))
    totals = rows.groupBy("day", "country").agg(
        F.count_if(~F.col("late")).alias("on_time_n"),
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("price"))), F.lit(0)).cast("bigint").alias("on_time_total"),
        F.count_if(F.col("late")).alias("late_n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    run_to_end(totals, handle, checkpoint, output_mode="update")
    return latest_batch_rows(spark, table, ["day", "country"])


# --- text lines: running word counts ------------------------------------------------------

def text_word_count(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                    files_per_batch: int | None = None, glob: str | None = _glob("text_lines")
                    ) -> DataFrame:
    """Running word counts (same words as the batch word count).

    A complete-output streaming aggregation: Spark keeps the counts in its
    state store, and every micro-batch stores the whole current table under
    its batch id; the newest stored batch is the result.
    """
    checkpoint, table = locations(spark, "text-word-count", work_dir)
    counts = word_count(read_stream(spark, data_dir, TEXT_LINES, glob, files_per_batch), "line")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    run_to_end(counts, handle, checkpoint, output_mode="complete")
    newest = spark.read.parquet(table).select(F.max("batch_id")).first()[0]
    # A batch completed by a second attempt may hold identical rows twice.
    return spark.read.parquet(f"{table}/batch_id={newest}").dropDuplicates(["word"])


# --- postings: distinct links per job name --------------------------------------------------

def postings_job_name_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             files_per_batch: int | None = None, glob: str | None = _glob("postings"),
                             dictionary_dir: str | None = None) -> DataFrame:
    """Distinct posting links per job name, each link named from its
    earliest processed row (ties: smallest title, nulls last)."""
    checkpoint, table = locations(spark, "postings-job-names", work_dir)
    stream = read_stream(spark, data_dir, POSTINGS, glob, files_per_batch).select(
        "job_link", "last_processed_time", "job_title")
    order = [F.col("last_processed_time"), F.col("job_title").isNull(), F.col("job_title")]

    def handle(batch: DataFrame, batch_id: int) -> None:
        best = batch.groupBy("job_link").agg(F.min(F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)],
                                                             F.col("job_title").alias("t"))).alias("w"))
        write_batch(best.select("job_link", F.col("w.o0").alias("last_processed_time"),
                                F.col("w.t").alias("job_title")), f"{table}/firsts", batch_id)

    run_to_end(stream, handle, checkpoint)
    firsts = resolve(spark, f"{table}/firsts", ["job_link"], order, smallest=True)
    titles = firsts.select(clean_text("job_title", LETTERS).alias("title_clean"))
    named = with_job_name(titles, read_table(spark, dictionary_dir or data_dir, "keyword_lists")).select("job_name")
    return _refresh(spark, agg.count_by(named, ["job_name"]), f"{table}/results")
