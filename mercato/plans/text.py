"""Loose text files, one row per line in ``text_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import aggregates as agg
from mercato.operators.text import word_count as count_words
from mercato.session import scratch_dir
from mercato.sources.tables import read_table
from mercato.sources.text import write_tuples

TABLE = "text_lines"


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per file, empty lines included."""
    return agg.count_by(read_table(spark, data_dir, TABLE), ["file_name"], "n_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies: split at every single space, keep only ASCII
    letters and digits of each token; the empty word counts too."""
    return count_words(read_table(spark, data_dir, TABLE), "line")


def run_word_count(spark: SparkSession, data_dir: str, output_path: str) -> None:
    """Write one ``(word,n)`` line per word."""
    write_tuples(word_count(spark, data_dir), "word", "n", output_path)


# --- search index -------------------------------------------------------------------

def index_words(lines: DataFrame) -> DataFrame:
    """One row for each word and file that holds it: how often, in which lines, and its weight for the file.

    Words are runs of letters, accents and digits of any script, in lower case.  The weight is the
    number of occurrences times the logarithm of all files per file with the word, so a word that is
    everywhere weighs nothing.
    """
    words = F.regexp_extract_all("line", F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    held = lines.select(F.explode(words).alias("word"), "file_name", "line_no").groupBy(F.lower("word").alias("word"), "file_name").agg(
        F.count("*").alias("n"), F.array_sort(F.collect_set("line_no")).alias("lines"))
    files = lines.agg(F.count_distinct("file_name")).scalar()
    spread = held.groupBy("word").agg(F.log(files / F.count("*")).alias("_rarity"))
    return held.join(spread, "word").select("word", "file_name", "n", "lines", (F.col("n") * F.col("_rarity")).alias("weight"))


def search_index(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """Write the index of all text files to a new folder, in order of words, and return it.

    Each stored file covers a short stretch of the alphabet, so that a search reads only what can hold its word.
    """
    path = index_path or scratch_dir(spark, "text-index")
    index_words(read_table(spark, data_dir, TABLE)).repartitionByRange("word", "file_name") \
        .sortWithinPartitions("word", "file_name").write.parquet(path)
    return spark.read.parquet(path)


def search(spark: SparkSession, index_path: str, word: str) -> DataFrame:
    """Files of a written index that hold ``word``, in any case, the most telling first."""
    return spark.read.parquet(index_path).where(F.col("word") == word.lower()).orderBy(F.desc("weight"), "file_name")
