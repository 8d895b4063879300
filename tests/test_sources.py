"""Sinks and sources: exact round trips, declared schemas, job outputs."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.plans import jobs as J
from mercato.plans import movies as M
from mercato.plans import purchases as P
from mercato.sources.tables import PURCHASES, SchemaMismatch, read_declared
from mercato.sources.text import read_key_values, write_key_values


def test_key_values_round_trip_with_awkward_keys(spark, tmp_out):
    # Made-up keys holding commas, quotes, tabs in values are not allowed;
    # empty strings and nulls must survive.
    rows = [("Acme, Inc.", 1.5, 3), ('Say "hi"', None, 0), ("", 2.0, None), (None, -1.0, 7)]
    df = spark.createDataFrame(rows, "company string, score double, n bigint")
    write_key_values(df, ["company", "score"], ["n"], f"{tmp_out}/kv")
    back = read_key_values(spark, f"{tmp_out}/kv",
                           T.StructType([T.StructField("company", T.StringType()),
                                         T.StructField("score", T.DoubleType())]),
                           T.StructType([T.StructField("n", T.LongType())]))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_key_values_are_sorted_by_key(spark, sf_dir, tmp_out):
    P.run_count_by_country(spark, sf_dir, f"{tmp_out}/c")
    files = sorted(f for f in os.listdir(f"{tmp_out}/c") if f.startswith("part-"))
    lines = [line.rstrip("\n") for f in files for line in open(os.path.join(tmp_out, "c", f))]
    keys = [line.split("\t")[0].strip('"') for line in lines]
    assert keys == sorted(keys)
    assert sum(int(line.split("\t")[1]) for line in lines) == P.count_by_country(spark, sf_dir).groupBy().sum("n").first()[0]


def test_top_payment_job_writes_city_lines(spark, sf_dir, tmp_out):
    winners = P.run_top_payment_by_city(spark, sf_dir, f"{tmp_out}/top")
    lines = [r.value for r in spark.read.text(f"{tmp_out}/top").collect()]
    assert len(lines) == winners.count() == P.top_payment_by_city(spark, sf_dir).count()
    assert all(len(x.split("\t")) == 2 for x in lines)


def test_features_file_has_stored_columns_then_counts(spark, sf_dir, tmp_out):
    J.run_features(spark, sf_dir, f"{tmp_out}/f")
    header = spark.read.option("header", True).csv(f"{tmp_out}/f").columns
    assert header[:14] == [f.name for f in J.job_tags(spark, sf_dir).schema.fields]
    assert header[14:] == J.COUNT_COLUMNS + J.CODE_COLUMNS


def test_ingest_splits_every_row(spark, data_root, tmp_out):
    odd = f"{data_root}/odd"
    counts = P.run_ingest(spark, f"{odd}/purchases.parquet", f"{tmp_out}/ing")
    total = spark.read.parquet(f"{odd}/purchases.parquet").count()
    assert counts["clean"] + counts["quarantine"] == total
    reasons = {r["reason"] for r in spark.read.parquet(f"{tmp_out}/ing/quarantine").collect()}
    assert reasons <= {"bad_price", "no_country"}


def test_declared_schema_rejects_drift(spark, tmp_out):
    path = os.path.join(tmp_out, "drift.parquet")
    # Made-up feed whose price arrives as a number instead of text.
    pq.write_table(pa.table({"txn_id": [1], "price": [5]}), path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, PURCHASES)


@pytest.mark.parametrize("drifted", ["id AS txn_id", "more", "price"])
def test_one_drifted_file_is_found(spark, tmp_out, drifted):
    path = os.path.join(tmp_out, "with space.parquet")
    empty = spark.createDataFrame([], PURCHASES)
    empty.repartition(1).write.parquet(path)
    assert read_declared(spark, path, PURCHASES).count() == 0
    other = spark.range(1).selectExpr(drifted) if drifted.startswith("id") else empty.withColumn(drifted, F.lit(1.5))
    other.repartition(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, PURCHASES)


def test_movies_ingest_job(spark, sf_dir, tmp_out):
    n = M.run_ingest(spark, f"{sf_dir}/movies.parquet", f"{tmp_out}/movies")
    assert n == M.ingest(spark, sf_dir).count()


def test_stop_words_go_and_lemmas_replace(spark):
    from mercato.operators.text import remove_and_replace

    docs = spark.createDataFrame([(1, "the analysts like the data"), (2, ""), (3, None), (4, "a a data")], "id int, t string")
    stops = spark.createDataFrame([("the",), ("a",)], "word string")
    lemmas = spark.createDataFrame([("analysts", "analyst"), ("data", "datum"), ("a", "an")], "form string, lemma string")
    out = remove_and_replace(docs, "t", stops, lemmas, "out").select("id", "out")
    assert dict(map(tuple, out.collect())) == {1: "analyst like datum", 2: "", 3: None, 4: "datum"}


def test_command_line_job_writes_its_output(sf_dir, tmp_out):
    import json
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = f"{tmp_out}/cli_counts"
    proc = subprocess.run([sys.executable, "-m", "mercato", "purchase-count-by-city-payment", "--input", sf_dir,
                           "--output", out, "--master", "local[2]"], cwd=root, capture_output=True, text=True,
                          timeout=600, env={**os.environ, "PYTHONPATH": root})
    assert proc.returncode == 0, proc.stderr[-2000:]
    assert json.loads(proc.stdout.strip().splitlines()[-1])["job"] == "purchase-count-by-city-payment"
    lines = [line for f in sorted(os.listdir(out)) if f.startswith("part-") for line in open(os.path.join(out, f))]
    assert lines and all("\t" in line for line in lines)


def test_key_values_keep_all_characters(spark, tmp_out):
    from pyspark.sql import types as T

    from mercato.sources.text import read_key_values, write_key_values

    # Made-up keys with everything that lines and fields are cut at.
    keys = ["Gre\nece", "a\tb", "back\\slash", "\\n", "\\N", "\\s", ' "quoted", ', "", "cr\r\n", "a\x85b", "a\u2028b\u2029", "\x0b\x0c", None]
    rows = [(k, v, i) for i, (k, v) in enumerate(zip(keys, reversed(keys)))]
    write_key_values(spark.createDataFrame(rows, "k string, v string, n int"), ["k"], ["v", "n"], f"{tmp_out}/kv")
    got = read_key_values(spark, f"{tmp_out}/kv", T.StructType().add("k", "string"),
                          T.StructType().add("v", "string").add("n", "integer"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == rows
