"""Card-purchase analytics.

Input is the raw ``purchases`` feed: every row as delivered, with prices as
raw text.  A price is valid when its text, without leading and trailing
spaces, is one or more ASCII digits; cities are compared without their
padding.  Each function takes ``(spark, data_dir)`` and returns a lazy
DataFrame; the ``run_*`` functions are the batch jobs that also write their
results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import valid_price
from mercato.operators import aggregates as agg
from mercato.operators.joins import closest_to_mean, member_totals_vs_mean, members_above_mean
from mercato.operators.quantiles import approx_quantiles
from mercato.operators.upsert import latest_per_key, merge_batch, read_current
from mercato.session import scratch_dir
from mercato.sources.csv import write_csv
from mercato.sources.tables import PURCHASES, read_declared, read_table, table_path
from mercato.sources.text import read_key_values, write_key_values

TABLE = "purchases"


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def priced(df: DataFrame) -> DataFrame:
    """Rows with a valid price, the price replaced by its whole-number value."""
    return df.withColumn("price", valid_price("price")).where(F.col("price").isNotNull())


def with_trimmed_city(df: DataFrame) -> DataFrame:
    return df.withColumn("city", F.trim("city"))


# --- counts and totals -------------------------------------------------------

def count_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-null country, exact text."""
    df = purchases(spark, data_dir).where(F.col("country").isNotNull())
    return agg.count_by(df, ["country"])


def total_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of valid prices per non-null country."""
    df = priced(purchases(spark, data_dir)).where(F.col("country").isNotNull())
    return agg.sum_by(df, ["country"], "price")


def mean_price_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid price and number of valid prices per country."""
    df = priced(purchases(spark, data_dir)).where(F.col("country").isNotNull())
    return df.groupBy("country").agg(
        (F.sum("price") / F.count("price")).cast("double").alias("mean"),
        F.count("price").alias("n"))


def total_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of valid prices per product; a null product is its own group."""
    return agg.sum_by(priced(purchases(spark, data_dir)), ["product"], "price")


def total_by_product_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of valid prices per (product, payment type); nulls are groups too."""
    return agg.sum_by(priced(purchases(spark, data_dir)), ["product", "payment_type"], "price")


def grand_totals(spark: SparkSession, data_dir: str, product: str = "Premium") -> DataFrame:
    """One row: total of all valid prices and the total for one product."""
    df = priced(purchases(spark, data_dir))
    return df.agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(F.col("product") == product, F.col("price"))), F.lit(0))
        .cast("bigint").alias("product_total"))


def count_by_city_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (country, trimmed city, payment type), nulls skipped."""
    df = with_trimmed_city(purchases(spark, data_dir)).where(
        F.col("country").isNotNull() & F.col("city").isNotNull() & F.col("payment_type").isNotNull())
    return agg.count_by(df, ["country", "city", "payment_type"])


def top_payment_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most used payment type per (country, city); ties to the smallest."""
    return top_payment_from_counts(count_by_city_payment(spark, data_dir))


def top_payment_from_counts(counts: DataFrame) -> DataFrame:
    return agg.argmax_by(counts, ["country", "city"], "payment_type", "n")


# --- cities against the country mean -----------------------------------------

def _city_input(spark: SparkSession, data_dir: str) -> DataFrame:
    df = priced(with_trimmed_city(purchases(spark, data_dir)))
    return df.where(F.col("country").isNotNull()).select("country", "city", "price")


def cities_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: mean valid price per row, and the sorted list of cities
    whose summed valid prices reach it.  A sum is compared with a per-row
    mean on purpose: it flags the cities that carry the country's volume."""
    return members_above_mean(_city_input(spark, data_dir), "country", "city", "price", "cities")


def city_members_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member city of :func:`cities_above_mean`, with both figures."""
    per = member_totals_vs_mean(_city_input(spark, data_dir), "country", "city", "price")
    return per.where("is_member").select("country", "city", F.col("member_total").alias("city_total"), "mean")


# --- nearest country to the mean total (two stages) --------------------------

_TOTAL_KEY = T.StructType([T.StructField("country", T.StringType())])
_TOTAL_VALUE = T.StructType([T.StructField("total", T.LongType())])


def country_nearest_mean(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Mean and median of the per-country totals, and the country nearest
    the mean.  Stage one writes the totals as key/value text; stage two
    reads them back typed, as a separate job would."""
    handover = work_dir or scratch_dir(spark, "country-totals")
    write_key_values(total_by_country(spark, data_dir), ["country"], ["total"], handover)
    totals = read_key_values(spark, handover, _TOTAL_KEY, _TOTAL_VALUE)
    return closest_to_mean(totals, "country", "total")


# --- data quality ------------------------------------------------------------

def purchases_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.profile(purchases(spark, data_dir))


def distinct_customers_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customer names per country (HyperLogLog++).

    ``rsd`` 0.01 keeps the relative error near 1% with 16k registers per
    country, a fixed few kilobytes of state whatever the data size.
    """
    df = purchases(spark, data_dir).where(F.col("country").isNotNull() & F.col("customer_name").isNotNull())
    return df.groupBy("country").agg(
        F.approx_count_distinct("customer_name", rsd).cast("double").alias("n_customers"))


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of valid prices per product (rank error <= 0.01%)."""
    return approx_quantiles(priced(purchases(spark, data_dir)), "price", [0.25, 0.5, 0.75], ["product"])


# --- ingest and current state -------------------------------------------------

CLEAN_COLUMNS = ["txn_id", "transaction_date", "product", "price", "payment_type",
                 "customer_name", "city", "state", "country", "loaded_at"]


def validate(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw purchases into clean rows and quarantined rows.

    Clean rows carry the whole-number price and a trimmed city.  Quarantined
    rows keep their original values plus a reason: ``bad_price`` first,
    else ``no_country``.  Both come from one scan when the caller caches or
    writes them in one job.
    """
    value = valid_price("price")
    reason = (F.when(value.isNull(), F.lit("bad_price"))
              .when(F.col("country").isNull(), F.lit("no_country")))
    tagged = raw.withColumn("_reason", reason)
    clean = (tagged.where(F.col("_reason").isNull())
             .withColumn("price", value).withColumn("city", F.trim("city"))
             .select(*CLEAN_COLUMNS))
    quarantine = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return clean, quarantine


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, typed purchases (the rows that pass validation)."""
    return validate(read_declared(spark, table_path(data_dir, TABLE), PURCHASES))[0]


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchases that fail validation, unchanged, with the reason."""
    return validate(read_declared(spark, table_path(data_dir, TABLE), PURCHASES))[1]


def run_ingest(spark: SparkSession, input_path: str, output_dir: str) -> dict[str, int]:
    """Batch job: validate the feed at ``input_path`` and write
    ``<output_dir>/clean`` and ``<output_dir>/quarantine`` as Parquet.

    Fails before reading any row when the feed's schema has drifted, and
    when either output already exists (nothing is replaced).
    """
    raw = read_declared(spark, input_path, PURCHASES)
    clean, quarantine = validate(raw)
    clean.write.parquet(f"{output_dir}/clean")
    quarantine.write.parquet(f"{output_dir}/quarantine")
    written = spark.read.parquet(f"{output_dir}/clean").count()
    held = spark.read.parquet(f"{output_dir}/quarantine").count()
    return {"clean": written, "quarantine": held}


def version_order() -> list:
    """Latest delivery wins: greatest loaded_at, then greatest price text."""
    return [F.col("loaded_at"), F.col("price")] + [F.col(c) for c in PURCHASES.fieldNames()
                                                   if c not in ("txn_id", "loaded_at", "price")]


def current_state(df: DataFrame) -> DataFrame:
    """One row per txn_id: its latest delivered version, values unchanged."""
    return latest_per_key(df, ["txn_id"], version_order())


def upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None, batch_id: int | None = None) -> DataFrame:
    """Merge the delivered purchases into a keyed current-state table and
    return its current rows.  Re-merging the same batch changes nothing."""
    target = table_dir or scratch_dir(spark, "purchases-current")
    merge_batch(purchases(spark, data_dir), target, 0 if table_dir is None else batch_id)
    return read_current(spark, target, ["txn_id"], version_order())


# --- history ---------------------------------------------------------------------

def versions(deliveries: DataFrame) -> DataFrame:
    """Every version of each transaction that was ever current, from when to when, and what changed.

    A version starts when the latest delivered row differs from the one before in anything but
    ``loaded_at``.  ``valid_to`` is null for the version that still holds.  Order of arrival and
    repeated deliveries change nothing.
    """
    states = latest_per_key(deliveries, ["txn_id", "loaded_at"], version_order()[1:])
    in_time = Window.partitionBy("txn_id").orderBy("loaded_at")
    values = [c for c in PURCHASES.fieldNames() if c not in ("txn_id", "loaded_at")]
    before = F.lag(F.struct(*values)).over(in_time)
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in values]))
    first = F.col("_before").isNull()
    return states.withColumn("_before", before) \
        .withColumn("changed", F.when(first, F.array().cast("array<string>")).otherwise(differing)) \
        .where(first | (F.size("changed") > 0)) \
        .select("txn_id", F.row_number().over(in_time).alias("version"), F.col("loaded_at").alias("valid_from"),
                F.lead("loaded_at").over(in_time).alias("valid_to"), "changed", *values)


def history(spark: SparkSession, data_dir: str, table_dir: str | None = None, batch_id: int | None = None) -> DataFrame:
    """Merge the delivered purchases into a history table and return all its versions.

    The table keeps every delivery, so a late one also corrects versions of the past.  It must be a
    folder of its own, as compacting a current-state table drops what is no longer current.
    """
    target = table_dir or scratch_dir(spark, "purchases-history")
    merge_batch(purchases(spark, data_dir), target, 0 if table_dir is None else batch_id)
    return versions(spark.read.parquet(target).drop("batch_id"))


# --- monthly report -------------------------------------------------------------

def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per country and month, beside the total known when the month closed.

    ``n`` and ``total`` count the latest version of each transaction.  ``closing_total``
    counts the version that was latest when the month ended, so the two differ by what
    was corrected, moved or delivered afterwards.  Repeated deliveries change nothing.
    """
    loaded, month = F.trunc("loaded_at", "month"), F.trunc("transaction_date", "month")
    # Months close at month ends, so only the last version loaded in each month can matter.
    versions = latest_per_key(purchases(spark, data_dir).withColumn("_loaded", loaded), ["txn_id", "_loaded"], version_order())
    following = F.lead("_loaded").over(Window.partitionBy("txn_id").orderBy("_loaded"))
    versions = versions.withColumns({"month": month, "price": valid_price("price"), "_next": following}) \
        .where(F.col("price").isNotNull() & F.col("country").isNotNull())
    latest = F.col("_next").isNull()
    at_close = F.coalesce((F.col("_loaded") <= F.col("month")) & (latest | (F.col("_next") > F.col("month"))), F.lit(False))
    return versions.where(latest | at_close).groupBy("country", "month").agg(
        F.count_if(latest).alias("n"),
        F.coalesce(F.sum(F.when(latest, F.col("price"))), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(at_close, F.col("price"))), F.lit(0)).alias("closing_total"))


def run_monthly_report(spark: SparkSession, data_dir: str, output_path: str) -> None:
    """Write the monthly report as Parquet to a new folder."""
    monthly_report(spark, data_dir).write.parquet(output_path)


# --- jobs that write text or CSV ---------------------------------------------

def run_count_by_country(spark: SparkSession, data_dir: str, output_path: str) -> None:
    """Write ``country<TAB>n`` lines sorted by country."""
    write_key_values(count_by_country(spark, data_dir), ["country"], ["n"], output_path)


def run_count_by_city_payment(spark: SparkSession, data_dir: str, output_path: str) -> None:
    """Write ``country,city,payment_type<TAB>n`` lines sorted by the key."""
    write_key_values(count_by_city_payment(spark, data_dir), ["country", "city", "payment_type"], ["n"],
                     output_path)


def run_top_payment_by_city(spark: SparkSession, data_dir: str, output_path: str,
                            work_dir: str | None = None) -> DataFrame:
    """Two-stage job: counts per (country, city, payment type) are written as
    key/value text, then read back to pick each city's winner, written as
    ``country,city<TAB>payment_type`` lines ordered by country and city."""
    stage1 = work_dir or scratch_dir(spark, "city-payment-counts")
    write_key_values(count_by_city_payment(spark, data_dir), ["country", "city", "payment_type"], ["n"], stage1)
    counts = read_key_values(
        spark, stage1,
        T.StructType([T.StructField(c, T.StringType()) for c in ("country", "city", "payment_type")]),
        T.StructType([T.StructField("n", T.LongType())]))
    winners = top_payment_from_counts(counts)
    write_key_values(winners, ["country", "city"], ["payment_type"], output_path)
    return winners


def run_cities_above_mean(spark: SparkSession, data_dir: str, output_path: str) -> None:
    """Write the per-country member lists as CSV with a header."""
    write_csv(cities_above_mean(spark, data_dir), output_path, list_sep="|")
