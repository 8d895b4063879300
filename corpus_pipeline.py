"""Training corpus from raw documents, in stages.

Each stage takes the documents that the stage before it kept, and its result
is written and read again, so that no stage repeats the work of another.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.exact_dedup import exact_duplicates
from mercato.llm.language_id import with_known_language
from mercato.llm.packing import pack
from mercato.llm.pii import without_personal_data
from mercato.llm.shared import staged
from mercato.llm.simhash import near_duplicates
from mercato.llm.tokens import tokenizer_file
from mercato.sources.tables import read_table


SMALL = 2_000_000  # row keys that every task may receive


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a key for each row as the last column, and its name; ids can repeat or be null.

    A stored row is known by its file and its place there, so documents needn't be copied to number them.
    """
    key = "_".join([*docs.columns, "row"])
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:  # not straight from files
        docs = staged(docs, "documents")
    files = docs.select("_metadata.file_path").distinct().coalesce(1).select("file_path", F.monotonically_increasing_id().alias("file"))
    files = staged(files, "document-files")
    numbered = docs.select("*", F.col("_metadata.file_path").alias(f"{key}_path"), F.col("_metadata.row_index").alias(f"{key}_place"))
    number = F.shiftleft("file", 40) + F.col(f"{key}_place")  # a file holds fewer than 2**40 rows
    return numbered.join(F.broadcast(files), F.col(f"{key}_path") == files["file_path"]).select(*docs.columns, number.alias(key)), key


def first_of_each(docs: DataFrame, key: str, groups: DataFrame) -> DataFrame:
    """One row of each group in ``groups(row, group)``: that with the smallest ``doc_id``, then the smallest key.

    The keys of the others are written first.  Their number is then known, and as long as it is small, texts stay where they are.
    """
    ids = docs.select(F.col(key).alias("row"), "doc_id")
    members = staged(groups.join(ids, "row"), "group-members")
    first = members.groupBy("group").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")).alias("first"))
    dropped = staged(members.select("row").join(first.select("first.row"), "row", "left_anti"), "dropped-rows")
    if dropped.count() <= SMALL:
        dropped = F.broadcast(dropped)
    return docs.join(dropped, docs[key] == dropped["row"], "left_anti").drop(key)


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return with_known_language(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    docs, key = with_row_key(docs)
    groups = exact_duplicates(docs.select(F.col(key).alias("doc_id"), "text"))
    return first_of_each(docs, key, groups.select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group")))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts: three-word shingles, two bits apart."""
    docs, key = with_row_key(docs)
    groups = near_duplicates(docs.select(F.col(key).alias("doc_id"), "text"), words=3, radius=2)
    return first_of_each(docs, key, groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked."""
    return without_personal_data(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, that fill sequences of 2,048 tokens."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("personal data", personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in a row, from ``documents`` to packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
