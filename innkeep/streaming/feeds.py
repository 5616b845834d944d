"""Request feeds read as streams, and small helpers for restartable sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.schema import feed_schema
from innkeep.sources.tables import table_path


def read_feed_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A request feed read as a stream with its declared schema.

    The feed may be one Parquet file or a folder of files; new files that
    appear are picked up by later micro-batches.  The path is given as a
    one-name glob so the file source accepts a single file too.
    """
    path = table_path(folder, name)
    glob = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(feed_schema(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(glob)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def earlier_batches(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """Rows written by micro-batches before ``batch_id`` under ``root/batch=N``."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema + ", batch bigint").parquet(root)
    return df.where(df.batch < batch_id).drop("batch")


def unseen(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """The batch without requests whose seq an earlier batch wrote under ``root``.

    Only earlier rows inside the batch's seq range can match, so the lookup
    filters on that range (two numbers read from the batch), which lets
    Parquet statistics skip the files of unrelated batches.
    """
    lo, hi = batch.agg(F.min("seq"), F.max("seq")).first()
    if lo is None:
        return batch
    seen = earlier_batches(batch.sparkSession, root, batch_id, "seq bigint").where(F.col("seq").between(lo, hi))
    return batch.join(seen, "seq", "left_anti")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``root/batch=<id>``, replacing any
    earlier attempt of the same batch, so replays are idempotent."""
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def all_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch bigint").parquet(root).drop("batch")
