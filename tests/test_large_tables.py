"""Tables of many short keys are dealt over tasks by rows, with the same results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from innkeep import session
from innkeep.operators import integrity, models, stays
from innkeep.sources.tables import Lodging

TODAY = dt.date(2026, 7, 1)


def _bookings(spark, n: int):
    """``n`` bookings of today's night, each on a room and a hotel of its own."""
    own = F.col("id")
    return spark.range(n).select(
        own.alias("bookingid"), own.alias("roomid"), own.alias("hotelid"), F.lit(None).cast("long").alias("customerid"),
        F.lit(TODAY).alias("startdate"), F.lit(TODAY).alias("enddate"), F.lit("Booked").alias("status"),
    )


def test_audit_deals_keys_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 250)
    bookings = _bookings(spark, 4000)
    rooms = bookings.where("roomid >= 20").select("roomid", "hotelid")
    db = Lodging(spark, bookings=bookings.unionByName(bookings.where("bookingid = 7")), rooms=rooms)
    repeated = integrity.check_keys(db)
    assert [tuple(r) for r in repeated.collect()] == [("bookings", "duplicate_key", "7", 2)]
    orphans = integrity.check_foreign_keys(db).where("table_name = 'bookings'")
    assert {r.row_key for r in orphans.collect()} == {str(i) for i in range(20)}
    for audit in (repeated, orphans):
        assert "RepartitionByExpression" in audit._jdf.queryExecution().optimizedPlan().toString()


def test_occupied_rooms_are_dealt_by_nights(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000)
    ids = spark.range(200).select(F.col("id").alias("roomid"), F.col("id").alias("hotelid"))
    held = ids.select("roomid", F.lit(TODAY).alias("s"), F.lit(TODAY + dt.timedelta(99)).alias("e"))
    occupied = stays.occupied_rooms(held.unionByName(held), ids)
    per_task = [r["count"] for r in occupied.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 200 * 100 and max(per_task) <= 3000


def test_forecast_of_dealt_stays(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    past = _bookings(spark, 400).withColumn("startdate", F.lit(TODAY - dt.timedelta(7)))
    bookings = past.withColumn("enddate", F.col("startdate")).unionByName(_bookings(spark, 300))
    db = Lodging(spark, bookings=bookings, rooms=past.select("roomid", "hotelid"))
    got = {(r.hotelid, r.day): (r.on_the_books, r.baseline) for r in models.daily_demand_forecast(db, TODAY, 2).collect()}
    tomorrow = TODAY + dt.timedelta(1)
    assert got == {(i, TODAY): (int(i < 300), 1.0) for i in range(400)} | {(i, tomorrow): (0, 0.0) for i in range(400)}
