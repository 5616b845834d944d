"""Daily lifecycle rules run as table-wide jobs for a given day.

* Bookings with status ``Booked`` starting on the day become checked-in
  rentings with the same id (once: an id already used by a renting is
  reported as ``duplicate_id`` and skipped, so a rerun adds nothing).
* Rentings that ended strictly before the day are checked out.

Both are single-pass projections plus, for the conversion, one existence
join on the renting id and one lookup of the room's hotel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.operators.requests import room_hotels
from innkeep.schema import BOOKED, CHECKED_IN, CHECKED_OUT
from innkeep.sources.tables import Lodging

RENTING_COLUMNS = ["rentingid", "roomid", "hotelid", "customerid", "employeeid", "startdate", "enddate", "status"]


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def convert_due_bookings(db: Lodging, as_of) -> DataFrame:
    """Rentings made from the ``Booked`` bookings starting on ``as_of``.

    ``outcome`` is 'added', or 'duplicate_id' when the id is already a renting.
    """
    day = _day(as_of)
    due = (
        db.bookings.where((F.col("status") == BOOKED) & (F.col("startdate") == F.lit(day)))
        .distinct()
    )
    known = db.rentings.select(F.col("rentingid").alias("bookingid")).distinct().withColumn("_dup", F.lit(True))
    hotels = room_hotels(db.rooms)
    return (
        due.join(hotels, "roomid", "left")
        .join(known, "bookingid", "left")
        .select(
            F.col("bookingid").alias("rentingid"),
            "roomid",
            F.col("room_hotelid").alias("hotelid"),
            "customerid",
            F.lit(None).cast("bigint").alias("employeeid"),
            "startdate",
            "enddate",
            F.lit(CHECKED_IN).alias("status"),
            F.when(F.col("_dup"), F.lit("duplicate_id")).otherwise(F.lit("added")).alias("outcome"),
        )
    )


def checkout_status(as_of) -> F.Column:
    day = _day(as_of)
    return F.when(F.col("enddate") < F.lit(day), F.lit(CHECKED_OUT)).otherwise(F.col("status"))


def auto_checkout(rentings: DataFrame, as_of) -> DataFrame:
    """Rentings with status 'CheckedOut' where ``enddate < as_of``; idempotent."""
    return rentings.select(*[checkout_status(as_of).alias(c) if c == "status" else c for c in RENTING_COLUMNS])


def nightly_lifecycle(db: Lodging, as_of):
    """Convert due bookings, then check out ended rentings.

    Returns ``(rentings, report)``: the new rentings table and a one-row
    report with the number of converted bookings and of rentings whose
    status changed to checked out.
    """
    converted = convert_due_bookings(db, as_of)
    added = converted.where(F.col("outcome") == "added").select(*RENTING_COLUMNS)
    combined = db.rentings.select(*RENTING_COLUMNS).unionByName(added)
    day = _day(as_of)
    ends = F.col("enddate") < F.lit(day)
    changed = ends & (F.col("status").isNull() | (F.col("status") != CHECKED_OUT))
    out = combined.withColumn("_changed", changed).withColumn("status", checkout_status(day))
    converted_count = added.agg(F.count(F.lit(1)).alias("n")).scalar()
    report = out.agg(F.count_if(F.col("_changed")).alias("checked_out")).select(
        converted_count.alias("converted"), "checked_out"
    )
    return out.select(*RENTING_COLUMNS), report


CONVERT_DUE_BOOKINGS_SQL = """
WITH due AS (SELECT DISTINCT * FROM bookings WHERE status = 'Booked' AND startdate = DATE '2026-07-01')
SELECT d.bookingid AS rentingid, d.roomid,
       (SELECT min(r.hotelid) FROM rooms r WHERE r.roomid = d.roomid) AS hotelid,
       d.customerid, CAST(NULL AS BIGINT) AS employeeid, d.startdate, d.enddate,
       'CheckedIn' AS status,
       CASE WHEN EXISTS (SELECT 1 FROM rentings x WHERE x.rentingid = d.bookingid)
            THEN 'duplicate_id' ELSE 'added' END AS outcome
FROM due d
"""

AUTO_CHECKOUT_SQL = """
SELECT rentingid, roomid, hotelid, customerid, employeeid, startdate, enddate,
       CASE WHEN enddate < DATE '2026-07-01' THEN 'CheckedOut' ELSE status END AS status
FROM rentings
"""

NIGHTLY_LIFECYCLE_SQL = """
WITH due AS (SELECT DISTINCT * FROM bookings WHERE status = 'Booked' AND startdate = DATE '2026-07-01'),
added AS (
  SELECT d.bookingid AS rentingid, d.roomid,
         (SELECT min(r.hotelid) FROM rooms r WHERE r.roomid = d.roomid) AS hotelid,
         d.customerid, CAST(NULL AS BIGINT) AS employeeid, d.startdate, d.enddate, 'CheckedIn' AS status
  FROM due d WHERE NOT EXISTS (SELECT 1 FROM rentings x WHERE x.rentingid = d.bookingid)
),
allr AS (SELECT * FROM rentings UNION ALL SELECT * FROM added)
SELECT rentingid, roomid, hotelid, customerid, employeeid, startdate, enddate,
       CASE WHEN enddate < DATE '2026-07-01' THEN 'CheckedOut' ELSE status END AS status
FROM allr
"""
