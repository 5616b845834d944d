"""Typed scans of the stored tables and request feeds.

Tables are Parquet datasets named ``<folder>/<table>.parquet``.  A scan
conforms either of the two historical schema spellings to the canonical one:
room columns ``view_type``/``damages`` become ``view``/``problems``, integer
phones become text and columns an older layout lacks (room ``area``, employee
phone and e-mail) are added as NULL.  Only ``select``/``cast`` are used, so
column pruning and filter pushdown still reach the Parquet reader.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.schema import FEED_DDL, TABLE_DDL, TABLES, feed_schema, table_schema

# Older column spellings accepted on read, mapped to canonical names.
COLUMN_ALIASES = {"view_type": "view", "damages": "problems"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Rename, cast and complete ``df`` to the columns of ``ddl``."""
    target = df.sparkSession.createDataFrame([], ddl).schema
    present = {}
    for c in df.columns:
        present[COLUMN_ALIASES.get(c, c)] = c
    cols = []
    for field in target.fields:
        if field.name in present:
            src = F.col(f"`{present[field.name]}`")
            cols.append(src.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table with its canonical schema."""
    if name not in TABLE_DDL:
        raise ValueError(f"unknown table {name!r}; expected one of {TABLES}")
    return conform(spark.read.parquet(table_path(folder, name)), TABLE_DDL[name])


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one request feed, read with its declared schema."""
    return spark.read.schema(feed_schema(name)).parquet(table_path(folder, name))


class Lodging:
    """The seven stored tables, scanned lazily from one folder.

    A table is listed and scanned only when a job first touches it.  Mutating
    jobs return a new bundle through :meth:`replace`; nothing is written in
    place.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, **tables: DataFrame):
        self.spark = spark
        self.folder = folder
        self._given = dict(tables)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def _load(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if self.folder is None:
            return self.spark.createDataFrame([], table_schema(name))
        return read_table(self.spark, self.folder, name)

    @cached_property
    def hotelchains(self) -> DataFrame:
        return self._load("hotelchains")

    @cached_property
    def hotels(self) -> DataFrame:
        return self._load("hotels")

    @cached_property
    def rooms(self) -> DataFrame:
        return self._load("rooms")

    @cached_property
    def customers(self) -> DataFrame:
        return self._load("customers")

    @cached_property
    def employees(self) -> DataFrame:
        return self._load("employees")

    @cached_property
    def bookings(self) -> DataFrame:
        return self._load("bookings")

    @cached_property
    def rentings(self) -> DataFrame:
        return self._load("rentings")

    def replace(self, **tables: DataFrame) -> "Lodging":
        """A new bundle with some tables swapped for new DataFrames."""
        merged = dict(self._given)
        merged.update(tables)
        return Lodging(self.spark, self.folder, **merged)

    def feed(self, name: str) -> DataFrame:
        if name not in FEED_DDL:
            raise ValueError(f"unknown feed {name!r}")
        if self.folder is None:
            return self.spark.createDataFrame([], feed_schema(name))
        return read_feed(self.spark, self.folder, name)
