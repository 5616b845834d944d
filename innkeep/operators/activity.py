"""Activity flags: whether a customer, room, hotel or employee was ever used.

"Active" means any booking or renting was ever recorded, whatever its status
or dates; the guards of the mutating jobs use these flags.  Each flag is an
existence test planned as a left join to the distinct keys of the stays
(a semi-join shape), so it shuffles one row per key, never one per stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.sources.tables import Lodging


def stay_keys(db: Lodging, col: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` over bookings and rentings."""
    keys = db.bookings.select(col).unionByName(db.rentings.select(col))
    return keys.where(F.col(col).isNotNull()).distinct()


def flag_exists(left: DataFrame, key: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``left.key`` occurs among ``keys``."""
    marked = keys.select(F.col(keys.columns[0]).alias(key), F.lit(True).alias(flag))
    return left.join(marked, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def customer_activity(db: Lodging) -> DataFrame:
    base = db.customers.select("customerid").distinct()
    return flag_exists(base, "customerid", stay_keys(db, "customerid"), "has_active")


def room_activity(db: Lodging) -> DataFrame:
    base = db.rooms.select("roomid").distinct()
    return flag_exists(base, "roomid", stay_keys(db, "roomid"), "has_active")


def active_hotels(db: Lodging) -> DataFrame:
    """Hotels having a room (by rooms.hotelid) whose roomid was ever stayed in."""
    used = db.rooms.select("roomid", "hotelid").join(stay_keys(db, "roomid"), "roomid", "left_semi")
    return used.select("hotelid").distinct()


def hotel_activity(db: Lodging) -> DataFrame:
    base = db.hotels.select("hotelid").distinct()
    return flag_exists(base, "hotelid", active_hotels(db), "has_active")


def manager_ids(db: Lodging) -> DataFrame:
    return db.hotels.where(F.col("managerid").isNotNull()).select("managerid").distinct()


def renting_staff(db: Lodging) -> DataFrame:
    return db.rentings.where(F.col("employeeid").isNotNull()).select("employeeid").distinct()


def employee_activity(db: Lodging) -> DataFrame:
    base = db.employees.select("employeeid").distinct()
    with_mgr = flag_exists(base, "employeeid", manager_ids(db), "is_manager")
    return flag_exists(with_mgr, "employeeid", renting_staff(db), "has_active")


CUSTOMER_ACTIVITY_SQL = """
SELECT c.customerid,
       EXISTS (SELECT 1 FROM bookings b WHERE b.customerid = c.customerid)
       OR EXISTS (SELECT 1 FROM rentings r WHERE r.customerid = c.customerid) AS has_active
FROM (SELECT DISTINCT customerid FROM customers) c
"""

ROOM_ACTIVITY_SQL = """
SELECT x.roomid,
       EXISTS (SELECT 1 FROM bookings b WHERE b.roomid = x.roomid)
       OR EXISTS (SELECT 1 FROM rentings r WHERE r.roomid = x.roomid) AS has_active
FROM (SELECT DISTINCT roomid FROM rooms) x
"""

HOTEL_ACTIVITY_SQL = """
SELECT h.hotelid,
       EXISTS (SELECT 1 FROM rooms r WHERE r.hotelid = h.hotelid AND (
           EXISTS (SELECT 1 FROM bookings b WHERE b.roomid = r.roomid)
           OR EXISTS (SELECT 1 FROM rentings x WHERE x.roomid = r.roomid))) AS has_active
FROM hotels h
"""

EMPLOYEE_ACTIVITY_SQL = """
SELECT e.employeeid,
       EXISTS (SELECT 1 FROM hotels h WHERE h.managerid = e.employeeid) AS is_manager,
       EXISTS (SELECT 1 FROM rentings r WHERE r.employeeid = e.employeeid) AS has_active
FROM employees e
"""
