"""Shared pieces of the streaming jobs: file-stream sources and batch-idempotent sinks.

Sinks written from ``foreachBatch`` put every micro-batch under its own
``batch_id=N`` folder and overwrite it, so a batch retried after a failure
rewrites exactly the same output. Deduplication against earlier output only
looks at batch ids below the current one for the same reason.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplens.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in a folder of tables, with its declared schema.

    A table is one Parquet file or a folder of part files, as Spark writes it.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Written as a pattern (that only this name fits), because a plain stream path must be a folder.
    return reader.parquet(f"{folder}/{name}.parque[t]")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Overwrite this micro-batch's own folder under ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


def earlier_batches(spark: SparkSession, path: str, batch_id: int, columns: StructType | None = None) -> DataFrame | None:
    """Output of batches before ``batch_id`` (None when there is none yet).

    A partitioned write of no rows leaves no file to tell its ``columns``, so
    they are given where that may happen.
    """
    if not path_exists(spark, path):
        return None
    reader = spark.read if columns is None else spark.read.schema(StructType([*columns, StructField("batch_id", LongType())]))
    df = reader.parquet(path)
    return df.where(F.col("batch_id") < batch_id)


def run_available(stream: DataFrame, name: str, checkpoint: str,
                  batch_fn: Callable[[DataFrame, int], None] | None = None,
                  output_mode: str = "append", sink_path: str | None = None) -> None:
    """Run a stream over everything available now, then stop (progress kept in ``checkpoint``)."""
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
