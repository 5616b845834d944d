"""Writers: new table versions, outcome tables and JSON exports.

Parquet tables here have no in-place UPDATE or DELETE, so every mutating job
writes a new version of the tables it changes to a fresh folder and leaves
its inputs untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.schema import TABLE_DDL
from innkeep.sources.tables import conform, table_path


def write_parquet(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as ``<folder>/<name>.parquet`` and return it read back."""
    path = table_path(folder, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a stored table in its canonical schema; return it read back."""
    return write_parquet(conform(df, TABLE_DDL[name]), folder, name)


def append_rows(stored: DataFrame, new_rows: DataFrame, name: str) -> DataFrame:
    """The stored table plus new rows, by column name; missing columns are NULL."""
    return conform(stored, TABLE_DDL[name]).unionByName(conform(new_rows, TABLE_DDL[name]))


def write_json_lines(
    df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str = "none"
) -> None:
    """JSON lines with NULL fields written as null, arrays as JSON arrays and
    dates as YYYY-MM-DD.  Field names and repeated values make up most of the
    text, so ``compression="gzip"`` shrinks large exports many times over."""
    w = df.write.mode("errorifexists").option("ignoreNullFields", "false").option("dateFormat", "yyyy-MM-dd")
    w = w.option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)


def counts_by(df: DataFrame, *cols: str) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
