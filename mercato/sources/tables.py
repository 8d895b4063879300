"""Typed access to the input tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  The
declared schemas are the agreed shape of the raw feeds; jobs that must reject a
drifted feed call :func:`read_declared`, which compares the schema of every file
with the declared one before any data is read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PURCHASES = _schema(
    ("txn_id", L), ("transaction_date", TS), ("product", S), ("price", S),
    ("payment_type", S), ("customer_name", S), ("city", S), ("state", S),
    ("country", S), ("account_created", TS), ("last_login", TS),
    ("latitude", D), ("longitude", D), ("loaded_at", TS),
)

MOVIES = _schema(
    ("movie_id", L), ("title", S), ("vote_average", D), ("vote_count", D),
    ("status", S), ("release_date", S), ("revenue", D), ("runtime", D),
    ("original_language", S), ("popularity", D), ("genres", S),
    ("company", S), ("countries", S),
)

POSTINGS = _schema(
    ("job_link", S), ("last_processed_time", TS), ("job_title", S),
    ("company", S), ("job_location", S), ("first_seen", T.DateType()),
    ("search_city", S), ("search_country", S), ("search_position", S),
    ("job_level", S), ("job_type", S), ("job_summary", S), ("job_skills", S),
)

JOB_TAGS = _schema(
    ("job_id", L), ("job_location", S), ("search_city", S),
    ("search_country", S), ("job_level", S), ("job_type", S),
    ("job_name", S), ("languages", S), ("certifications", S),
    ("soft_skills", S), ("programming_languages", S), ("technologies", S),
    ("academic_degrees", S), ("knowledge", S),
)

TEXT_LINES = _schema(("line_id", L), ("file_name", S), ("line_no", I), ("line", S))
KEYWORD_LISTS = _schema(("dictionary", S), ("label", S), ("priority", I), ("keyword", S))
STOP_WORDS = _schema(("word", S))
LEMMA_FORMS = _schema(("form", S), ("lemma", S))
STATUS_CENTROIDS = _schema(("status", S), ("centroid_id", I), ("runtime", D), ("popularity", D))

SCHEMAS: dict[str, T.StructType] = {
    "purchases": PURCHASES,
    "movies": MOVIES,
    "postings": POSTINGS,
    "job_tags": JOB_TAGS,
    "text_lines": TEXT_LINES,
    "keyword_lists": KEYWORD_LISTS,
    "stop_words": STOP_WORDS,
    "lemma_forms": LEMMA_FORMS,
    "status_centroids": STATUS_CENTROIDS,
}


class SchemaMismatch(ValueError):
    """The stored data does not have the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


FEW_SPLITS = 8  # about 1 GB


def spread(table: DataFrame) -> DataFrame:
    """A stored table of a few input splits, dealt to all cores; one of ``FEW_SPLITS`` or more stays where it is.

    For heavy work on the rows of a small file, which one task would otherwise do alone.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    return table.repartition(cores) if table.rdd.getNumPartitions() < min(cores, FEW_SPLITS) else table


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema, failing before any row is read if one of its files has another.

    Only the file footers are read, several at a time.
    """
    def found(file: str) -> list[tuple[str, str]]:
        return _shape(spark.read.parquet(file).schema)

    files = [unquote(file) for file in spark.read.parquet(path).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        for file, shape in zip(files, pool.map(found, files)):
            if shape != _shape(schema):
                raise SchemaMismatch(f"{file}: expected {_shape(schema)}, found {shape}")
    return spark.read.schema(schema).parquet(path)
