"""Guest histories: bookings and rentings with room, hotel and guest details.

Stays are joined to rooms on ``roomid`` alone (the room row with the smallest
``hotelid`` when a room id is reused), to hotels on the stay's own
``hotelid`` and to customers on ``customerid``, all inner joins.  The
newest stay comes first.  Joins are equi-joins that Spark plans as broadcast
or sort-merge by measured size; a guest with very many stays (a corporate
account) is a skewed key that adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions import display_price, full_name, staff_name
from innkeep.sources.tables import Lodging


def room_by_id(rooms: DataFrame) -> DataFrame:
    """One row per roomid: the room row with the smallest hotelid."""
    picked = F.min_by(F.struct("hotelid", "price", "view", "capacity"), "hotelid")
    return rooms.groupBy("roomid").agg(picked.alias("r")).select(
        "roomid",
        F.col("r.hotelid").alias("room_hotelid"),
        F.col("r.price").alias("price"),
        F.col("r.view").alias("view"),
        F.col("r.capacity").alias("capacity"),
    )


def customer_names(customers: DataFrame) -> DataFrame:
    """One row per customerid with the display name."""
    return customers.select("customerid", full_name("firstname", "lastname").alias("customer_name")).distinct()


def order_history(df: DataFrame, id_col: str) -> DataFrame:
    """Latest start first (NULL start first), ties by id."""
    return df.orderBy(F.col("startdate").desc_nulls_first(), F.col(id_col).asc())


def booking_history(db: Lodging, customer_id=None, ordered: bool = True) -> DataFrame:
    """Bookings of any status with room, hotel and guest name."""
    b = db.bookings.distinct()
    if customer_id is not None:
        b = b.where(F.col("customerid") == F.lit(customer_id))
    hotels = db.hotels.select("hotelid", "haddress", "num_of_rooms")
    out = (
        b.join(room_by_id(db.rooms), "roomid")
        .join(hotels, "hotelid")
        .join(customer_names(db.customers), "customerid")
        .select(
            "bookingid", "roomid", "hotelid", "customerid", "startdate", "enddate",
            display_price("price").alias("price"),
            "view",
            "capacity",
            F.col("haddress").alias("hotel_address"),
            F.col("num_of_rooms").alias("hotel_category"),
            "customer_name",
        )
    )
    return order_history(out, "bookingid") if ordered else out


def renting_history(db: Lodging, customer_id=None, ordered: bool = True) -> DataFrame:
    """Rentings with room, hotel, guest and the employee who handled them."""
    r = db.rentings
    if customer_id is not None:
        r = r.where(F.col("customerid") == F.lit(customer_id))
    hotels = db.hotels.select("hotelid", "haddress", "num_of_rooms")
    staff = db.employees.select(
        F.col("employeeid").alias("staff_id"), staff_name("efirstname", "elastname").alias("employee_name")
    )
    out = (
        r.join(room_by_id(db.rooms), "roomid")
        .join(hotels, "hotelid")
        .join(customer_names(db.customers), "customerid")
        .join(staff, F.col("employeeid") == F.col("staff_id"), "left")
        .select(
            "rentingid", "roomid", "hotelid", "customerid", "employeeid", "startdate", "enddate",
            display_price("price").alias("price"),
            "view",
            "capacity",
            F.col("haddress").alias("hotel_address"),
            F.col("num_of_rooms").alias("hotel_category"),
            "employee_name",
            "customer_name",
        )
    )
    return order_history(out, "rentingid") if ordered else out


_ROOM_BY_ID_SQL = """
room1 AS (
  SELECT roomid, arg_min(price, hotelid) AS price, arg_min("view", hotelid) AS "view",
         arg_min(capacity, hotelid) AS capacity
  FROM rooms GROUP BY roomid
),
cust AS (
  SELECT customerid, any_value(concat_ws(' ', firstname, lastname)) AS customer_name
  FROM customers GROUP BY customerid
)"""

BOOKING_HISTORY_SQL = "WITH " + _ROOM_BY_ID_SQL + """
SELECT b.bookingid, b.roomid, b.hotelid, b.customerid, b.startdate, b.enddate,
       CASE WHEN r.price <> 0 THEN CAST(r.price AS DOUBLE) END AS price,
       r."view", r.capacity, h.haddress AS hotel_address, h.num_of_rooms AS hotel_category,
       c.customer_name
FROM (SELECT DISTINCT * FROM bookings) b
JOIN room1 r ON b.roomid = r.roomid
JOIN hotels h ON b.hotelid = h.hotelid
JOIN cust c ON b.customerid = c.customerid
ORDER BY b.startdate DESC NULLS FIRST, b.bookingid
"""

RENTING_HISTORY_SQL = "WITH " + _ROOM_BY_ID_SQL + """
SELECT x.rentingid, x.roomid, x.hotelid, x.customerid, x.employeeid, x.startdate, x.enddate,
       CASE WHEN r.price <> 0 THEN CAST(r.price AS DOUBLE) END AS price,
       r."view", r.capacity, h.haddress AS hotel_address, h.num_of_rooms AS hotel_category,
       CASE WHEN e.efirstname IS NOT NULL AND e.efirstname <> ''
            THEN concat_ws(' ', e.efirstname, e.elastname) END AS employee_name,
       c.customer_name
FROM rentings x
JOIN room1 r ON x.roomid = r.roomid
JOIN hotels h ON x.hotelid = h.hotelid
JOIN cust c ON x.customerid = c.customerid
LEFT JOIN employees e ON x.employeeid = e.employeeid
ORDER BY x.startdate DESC NULLS FIRST, x.rentingid
"""


def customer_histories(db: Lodging) -> DataFrame:
    """Bookings and rentings of every customer in one table, tagged by kind."""
    b = booking_history(db, ordered=False).select(
        F.lit("booking").alias("kind"), F.col("bookingid").alias("stay_id"), "customerid", "roomid", "hotelid",
        "startdate", "enddate", "price", "customer_name", F.lit(None).cast("string").alias("employee_name"),
    )
    r = renting_history(db, ordered=False).select(
        F.lit("renting").alias("kind"), F.col("rentingid").alias("stay_id"), "customerid", "roomid", "hotelid",
        "startdate", "enddate", "price", "customer_name", "employee_name",
    )
    return b.unionByName(r)


def grouped_by_customer(histories: DataFrame, partitions: int) -> DataFrame:
    """Rows in the order of customers, each customer's newest stay first (NULL
    start first), then by stay id.  The order runs on from one partition to the
    next, so a customer with very many stays spans several."""
    order = [F.col("customerid").asc(), F.col("startdate").desc_nulls_first(), F.col("stay_id").asc()]
    return histories.repartitionByRange(partitions, *order).sortWithinPartitions(*order)


CUSTOMER_HISTORIES_SQL = (
    "SELECT 'booking' AS kind, bookingid AS stay_id, customerid, roomid, hotelid, startdate, enddate, price, "
    "customer_name, CAST(NULL AS VARCHAR) AS employee_name FROM (" + BOOKING_HISTORY_SQL + ") "
    "UNION ALL SELECT 'renting', rentingid, customerid, roomid, hotelid, startdate, enddate, price, "
    "customer_name, employee_name FROM (" + RENTING_HISTORY_SQL + ")"
)
