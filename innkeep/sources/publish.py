"""Persisting the stored tables laid out for their access paths.

Parquet keeps min/max statistics per row group, so sorting a table on the
columns its queries filter on lets the reader skip row groups:

* rooms by (hotelid, roomid): lookups of a hotel's rooms and room joins;
* bookings by (startdate, enddate): the availability search's date filter;
* employees by hotelid: staff of a hotel.

Range partitioning spreads the sort over all tasks (no single-task sort),
and each task writes sorted files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.schema import TABLES
from innkeep.sources.sinks import write_table
from innkeep.sources.tables import Lodging

CLUSTERING = {
    "rooms": ["hotelid", "roomid"],
    "bookings": ["startdate", "enddate"],
    "employees": ["hotelid"],
}


def clustered(df: DataFrame, cols: list[str]) -> DataFrame:
    n = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return df.repartitionByRange(int(n), *cols).sortWithinPartitions(*cols)


def publish_clustered_tables(db: Lodging, out_folder: str) -> DataFrame:
    """Write the seven tables to ``out_folder``; one row per table with the
    number of rows written (read back from the written files)."""
    spark = db.spark
    counts = []
    for name in TABLES:
        df = db.table(name)
        if name in CLUSTERING:
            df = clustered(df, CLUSTERING[name])
        written = write_table(df, out_folder, name)
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out if counts else spark.createDataFrame([], "table_name string, row_count bigint")


# Row counts the published tables must have: those of the inputs.
PUBLISH_CLUSTERED_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in TABLES
)
