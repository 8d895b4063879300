"""Exact duplicates by recipes of content-defined chunks.

A text is cut where its own content says so (at the first sentence end after
a least length), so equal passages give equal chunks wherever they stand.
Each distinct chunk is moved once, to verify that its hash names one text
only; after that a document is the short list of its chunks' identifiers, and
equal documents are those with equal lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.shared import staged
from mercato.sources.tables import read_table

#: 1,024 to 8,192 characters up to a sentence end; without one, as many as there are.
CHUNK = r"(?s).{1024,8192}?[.!?] |.{1,8192}"


def normalised(text: Column) -> Column:
    """Text with every run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def recipes(docs: DataFrame) -> DataFrame:
    """``(doc_id, recipe, text_sha256)``: ordered chunk identifiers of every document."""
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    shared_hash = (texts.select(F.explode(chunks).alias("chunk"))
                   .groupBy(F.xxhash64("chunk").alias("hash"))
                   .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
                   .where(F.col("low") != F.col("high")))
    # Among n chunks, n * n / 2**65 hashes name two texts: a few dozen in a hundred terabytes.
    ambiguous = shared_hash.agg(F.collect_list("hash")).scalar()
    named = F.transform(chunks, lambda c: F.when(
        F.array_contains(F.col("ambiguous"), F.xxhash64(c)), F.sha2(c, 256)).otherwise(F.hex(F.xxhash64(c))))
    return (texts.withColumn("ambiguous", ambiguous)
            .select("doc_id", named.alias("recipe"), F.sha2("text", 256).alias("text_sha256")))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of equal texts: ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    Texts are equal if they are identical once runs of ASCII white space are
    one space; null counts as empty.  The smallest ``doc_id`` of a group stays.
    Rows that repeat that ``doc_id`` all stay; a row with a null ``doc_id`` counts
    in its group and is not kept, unless the group has no other id.
    """
    listed = staged(recipes(docs.select("doc_id", "text")), "recipes")
    groups = listed.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return listed.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts that each row of ``documents`` belongs to."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
