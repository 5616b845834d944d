"""Reading the stored tables from the relational database the booking
service runs on, over JDBC, in parallel ranges of each table's key.

Spark splits ``[lower, upper]`` of the partition column into
``partitions`` strides and issues one range query per task; the bounds are
read first with one small aggregate query per table.  The JDBC driver of the
database must be on the cluster's class path.  Rows come back conformed to
the canonical schemas, so the rest of the package treats them like the
Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep.schema import PRIMARY_KEYS, TABLE_DDL, TABLES
from innkeep.sources.tables import Lodging, conform


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    lo, hi = row[0], row[1]
    return int(lo or 0), int(hi or 0)


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, partitions: int = 64, properties: dict | None = None,
    schema: str | None = None,
) -> DataFrame:
    """One stored table read in ``partitions`` parallel key ranges."""
    props = dict(properties or {})
    qualified = f"{schema}.{table}" if schema else table
    column = PRIMARY_KEYS[table][0]
    lo, hi = key_bounds(spark, url, qualified, column, props)
    df = spark.read.jdbc(
        url, qualified, column=column, lowerBound=lo, upperBound=hi + 1,
        numPartitions=max(1, partitions), properties=props,
    )
    lowered = df.toDF(*[c.lower() for c in df.columns])
    return conform(lowered, TABLE_DDL[table])


def read_jdbc_tables(spark: SparkSession, url: str, partitions: int = 64, properties: dict | None = None,
                     schema: str | None = None) -> Lodging:
    """All seven tables from one database, as a :class:`Lodging` bundle."""
    tables = {t: read_jdbc_table(spark, url, t, partitions, properties, schema) for t in TABLES}
    return Lodging(spark, None, **tables)
