"""Shared pieces of the streaming jobs.

Sources are Parquet folders read with a declared schema; new files are new
rows.  Sinks are keyed tables written from ``foreachBatch``: every
micro-batch writes its rows into its own ``batch_id=<n>`` folder, and a
batch id already committed is skipped.  Together with the stream's
checkpoint (which fixes the files of each batch id), a restart after a
failure re-runs an unfinished batch with the same rows and id, so nothing is
lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mercato.operators.upsert import latest_per_key, merge_batch
from mercato.session import is_folder, scratch_dir


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder``, at most ``files_per_batch`` new files per micro-batch.

    With ``glob``, only matching files are read; if that names a folder, its
    files are the table and are read instead.
    """
    if glob and is_folder(spark, f"{folder}/{glob}"):
        folder, glob = f"{folder}/{glob}", None
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Store one micro-batch's rows; idempotent per batch id (see
    :func:`mercato.operators.upsert.merge_batch`)."""
    merge_batch(df, table_dir, batch_id)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append") -> None:
    """Process everything available now through ``handler``, then stop.

    The same call with the same checkpoint resumes where the last run
    stopped; new input files are picked up, processed ones are not re-read.
    """
    query: StreamingQuery = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
                             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def latest_batch_rows(spark: SparkSession, table_dir: str, key: Sequence[str]) -> DataFrame:
    """Rows of a table fed by update-mode batches: per key, the row of the
    newest batch that touched it."""
    stored = spark.read.parquet(table_dir)
    return latest_per_key(stored, key, [F.col("batch_id")]).drop("batch_id")


def resolve(spark: SparkSession, table_dir: str, key: Sequence[str], order: Sequence[Column],
            smallest: bool = False) -> DataFrame:
    """Per key, the stored row with the greatest (or smallest) ``order``."""
    stored = spark.read.parquet(table_dir).drop("batch_id")
    if smallest:
        cols = [c for c in stored.columns if c not in key]
        row = F.struct(*[F.col(f"`{c}`") for c in cols])
        sort_key = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
        return stored.groupBy(*key).agg(F.min_by(row, sort_key).alias("_r")).select(*key, "_r.*")
    return latest_per_key(stored, key, order)


def locations(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    """Checkpoint and table folders of a streaming job."""
    base = work_dir or scratch_dir(spark, name)
    return f"{base}/checkpoint", f"{base}/table"
