"""Grouped reports over the inventory and stays.

Every report aggregates the large side first (partial aggregation before the
shuffle) and only then joins the small dimension tables, so the shuffle
carries one row per group rather than one per room or stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.operators.search import distinct_rooms
from innkeep.schema import CANCELLED
from innkeep.sources.tables import Lodging


def order_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """Ascending by ``keys`` with NULLs last, ties broken by ``hotelid``."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys], F.col("hotelid").asc())


def room_capacity_report(db: Lodging, ordered: bool = True) -> DataFrame:
    """Per hotel with rooms: total rooms and rooms of capacity 1, 2, 3 and 4+.

    Grouped by hotel but labelled by address only, so two hotels at one
    address give two rows.  A NULL or non-positive capacity counts only in
    the total.
    """
    cap = F.col("capacity")
    per_hotel = distinct_rooms(db.rooms).groupBy("hotelid").agg(
        F.count(F.lit(1)).alias("total_rooms"),
        F.count_if(cap == 1).alias("single_rooms"),
        F.count_if(cap == 2).alias("double_rooms"),
        F.count_if(cap == 3).alias("triple_rooms"),
        F.count_if(cap >= 4).alias("other_rooms"),
    )
    out = per_hotel.join(db.hotels.select("hotelid", "haddress"), "hotelid").select(
        "hotelid",
        F.col("haddress").alias("hotel_address"),
        "total_rooms", "single_rooms", "double_rooms", "triple_rooms", "other_rooms",
    )
    if ordered:
        out = order_report(out, ["hotel_address"])
    return out.drop("hotelid")


def room_area_report(db: Lodging, ordered: bool = True) -> DataFrame:
    """Per hotel and room area: room count and min, max, average price.

    ``area`` is taken as stored (case and spaces matter; NULL is a group).
    Statistics cover non-NULL prices only; the average is the exact sum over
    the count of prices, as double.
    """
    per_area = distinct_rooms(db.rooms).groupBy("hotelid", "area").agg(
        F.count(F.lit(1)).alias("room_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (F.sum("price").cast("double") / F.count("price")).alias("avg_price"),
    )
    out = per_area.join(db.hotels.select("hotelid", "haddress"), "hotelid").select(
        "hotelid",
        F.col("haddress").alias("hotel_address"),
        "area", "room_count", "min_price", "max_price", "avg_price",
    )
    if ordered:
        out = order_report(out, ["hotel_address", "area"])
    return out.drop("hotelid")


def manager_conflicts(db: Lodging) -> DataFrame:
    """Employees named manager of more than one hotel."""
    return (
        db.hotels.where(F.col("managerid").isNotNull())
        .groupBy("managerid")
        .agg(F.count(F.lit(1)).alias("hotels"))
        .where(F.col("hotels") > 1)
    )


def hotel_cancellation_rates(db: Lodging) -> DataFrame:
    """Per booking hotel: bookings, cancelled (status exactly 'Cancelled'), rate."""
    b = db.bookings.select("bookingid", "hotelid", "status").distinct()
    return (
        b.groupBy("hotelid")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.count_if(F.col("status") == CANCELLED).alias("cancelled"),
        )
        .withColumn("rate", F.col("cancelled") / F.col("bookings"))
    )


def declared_count_mismatches(db: Lodging) -> DataFrame:
    """Hotels whose declared room count, and chains whose declared hotel
    count, is NULL or differs from the rows stored."""
    rooms_per_hotel = db.rooms.groupBy("hotelid").agg(F.count_distinct("roomid").alias("actual"))
    hotels = (
        db.hotels.select(F.col("hotelid").alias("id"), F.col("num_of_rooms").alias("declared"))
        .join(rooms_per_hotel.withColumnRenamed("hotelid", "id"), "id", "left")
        .select(F.lit("hotel").alias("kind"), "id", "declared", F.coalesce("actual", F.lit(0)).alias("actual"))
    )
    hotels_per_chain = db.hotels.groupBy("chainid").agg(F.count_distinct("hotelid").alias("actual"))
    chains = (
        db.hotelchains.select(F.col("chainid").alias("id"), F.col("num_of_hotels").alias("declared"))
        .join(hotels_per_chain.withColumnRenamed("chainid", "id"), "id", "left")
        .select(F.lit("chain").alias("kind"), "id", "declared", F.coalesce("actual", F.lit(0)).alias("actual"))
    )
    both = hotels.unionByName(chains)
    return both.where(F.col("declared").isNull() | (F.col("declared") != F.col("actual")))


def amenity_inventory(db: Lodging) -> DataFrame:
    """Per hotel and amenity, rooms offering it.

    Amenity spellings that differ only in case or surrounding white space are
    one amenity; empty and NULL elements are ignored.
    """
    key = F.lower(F.regexp_replace(F.col("a"), r"(?U)^\s+|\s+$", ""))
    return (
        db.rooms.select("hotelid", "roomid", F.explode("amenities").alias("a"))
        .select("hotelid", "roomid", key.alias("amenity"))
        .where(F.col("amenity").isNotNull() & (F.col("amenity") != ""))
        .groupBy("hotelid", "amenity")
        .agg(F.count_distinct("roomid").alias("rooms"))
    )


ROOM_CAPACITY_REPORT_SQL = """
SELECT h.haddress AS hotel_address, CAST(count(*) AS BIGINT) AS total_rooms,
       CAST(count(*) FILTER (WHERE r.capacity = 1) AS BIGINT) AS single_rooms,
       CAST(count(*) FILTER (WHERE r.capacity = 2) AS BIGINT) AS double_rooms,
       CAST(count(*) FILTER (WHERE r.capacity = 3) AS BIGINT) AS triple_rooms,
       CAST(count(*) FILTER (WHERE r.capacity >= 4) AS BIGINT) AS other_rooms
FROM (SELECT DISTINCT * FROM rooms) r JOIN hotels h ON r.hotelid = h.hotelid
GROUP BY h.hotelid, h.haddress
ORDER BY h.haddress ASC NULLS LAST, h.hotelid
"""

ROOM_AREA_REPORT_SQL = """
SELECT h.haddress AS hotel_address, r.area, CAST(count(*) AS BIGINT) AS room_count,
       min(r.price) AS min_price, max(r.price) AS max_price,
       CAST(sum(r.price) AS DOUBLE) / count(r.price) AS avg_price
FROM (SELECT DISTINCT * FROM rooms) r JOIN hotels h ON r.hotelid = h.hotelid
GROUP BY h.hotelid, h.haddress, r.area
ORDER BY h.haddress ASC NULLS LAST, r.area ASC NULLS LAST, h.hotelid
"""

MANAGER_CONFLICTS_SQL = """
SELECT managerid, CAST(count(*) AS BIGINT) AS hotels FROM hotels
WHERE managerid IS NOT NULL GROUP BY managerid HAVING count(*) > 1
"""

HOTEL_CANCELLATION_RATES_SQL = """
SELECT hotelid, CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(*) FILTER (WHERE status = 'Cancelled') AS BIGINT) AS cancelled,
       count(*) FILTER (WHERE status = 'Cancelled') / count(*) AS rate
FROM (SELECT DISTINCT * FROM bookings) GROUP BY hotelid
"""

DECLARED_COUNT_MISMATCHES_SQL = """
WITH h AS (
  SELECT 'hotel' AS kind, h.hotelid AS id, h.num_of_rooms AS declared,
         CAST((SELECT count(DISTINCT r.roomid) FROM rooms r WHERE r.hotelid = h.hotelid) AS BIGINT) AS actual
  FROM hotels h
), c AS (
  SELECT 'chain' AS kind, c.chainid AS id, c.num_of_hotels AS declared,
         CAST((SELECT count(DISTINCT x.hotelid) FROM hotels x WHERE x.chainid = c.chainid) AS BIGINT) AS actual
  FROM hotelchains c
)
SELECT * FROM (SELECT * FROM h UNION ALL SELECT * FROM c)
WHERE declared IS NULL OR declared <> actual
"""

AMENITY_INVENTORY_SQL = """
WITH a AS (
  SELECT hotelid, roomid, lower(regexp_replace(unnest(amenities), '^\\s+|\\s+$', '', 'g')) AS amenity
  FROM rooms
)
SELECT hotelid, amenity, CAST(count(DISTINCT roomid) AS BIGINT) AS rooms
FROM a WHERE amenity IS NOT NULL AND amenity <> ''
GROUP BY hotelid, amenity
"""
