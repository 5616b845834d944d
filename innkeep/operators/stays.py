"""Analytics over stays: occupancy, revenue, guest summaries, overlaps, sessions.

Skew: one room, hotel or guest may hold a large share of all stays.  Jobs
here therefore

* aggregate per key with partial (map-side) aggregation before shuffling;
* find overlapping pairs without comparing every pair of a room: each stay is
  spread over its (room, day) cells and joined to the stays *starting* on
  that cell.  Two closed ranges overlap exactly when the later-starting one
  starts inside the other, so every overlapping pair is produced once and the
  work grows with the number of overlapping pairs, not with a room's size;
* number sessions on per-guest start days, whose count is bounded by the
  calendar rather than by the number of stays;
* take per-hotel top rooms in two stages over salted sub-groups.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions import month_start, monday_of, parse_day, positive_nights, utc_day
from innkeep.operators.requests import distinct_requests
from innkeep.schema import BOOKED, CANCELLED, CHECKED_IN
from innkeep.operators.search import distinct_rooms
from innkeep.session import spread
from innkeep.sources.tables import Lodging


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def day_cells(df: DataFrame, start: str, end: str, keep: list[str]) -> DataFrame:
    """One row per day of each row's closed range ``[start, end]``.

    Rows with a NULL date or a reversed range cover no day.
    """
    s, e = F.col(start), F.col(end)
    days = F.when(s.isNotNull() & e.isNotNull() & (s <= e), F.sequence(s, e))
    return df.select(*keep, F.explode(days).alias("day"))


def _nights(stays: DataFrame) -> int:
    """Days in all closed ranges ``s`` to ``e`` together."""
    return stays.agg(F.sum(F.greatest(F.datediff("e", "s") + 1, F.lit(0)))).first()[0] or 0


def occupied_rooms(stays: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per ``hotelid`` and ``day``, how many ``rooms`` are ``occupied`` by a stay.

    ``stays``: ``roomid`` and a closed range ``s`` to ``e``.  Hotels are dealt over
    tasks by the nights of all stays before these turn into days, so days are
    never shuffled and a task's memory does not grow with the stays.
    """
    nights = _nights(stays)
    held = spread(stays, nights, "roomid").join(spread(rooms, nights, "roomid"), "roomid")
    busy = day_cells(spread(held, nights, "hotelid"), "s", "e", ["hotelid", "roomid"]).distinct()
    return busy.groupBy("hotelid", "day").agg(F.count(F.lit(1)).alias("occupied"))


def overlapping_pairs(left: DataFrame, right: DataFrame, same_table: bool) -> DataFrame:
    """Pairs ``(l_id, r_id)`` on one room with ``l.start <= r.end`` and
    ``l.end >= r.start``.

    ``left``/``right``: ``id, roomid, startdate, enddate``.  For ordinary
    ranges each pair is found through the range of the stay that starts
    first, joined to the start day of the other.  The rare reversed ranges
    (end before start) are matched by the literal condition in a separate
    join keyed on the room.  With ``same_table`` the two inputs are the same
    stays and each unordered pair of distinct ids is returned once as
    (smaller, larger).
    """
    ok_l = left.where(F.col("startdate") <= F.col("enddate"))
    ok_r = right.where(F.col("startdate") <= F.col("enddate"))
    l_cells = day_cells(ok_l, "startdate", "enddate", ["id", "roomid"]).select(
        F.col("id").alias("l_id"), "roomid", "day"
    )
    r_starts = ok_r.select(F.col("id").alias("r_id"), "roomid", F.col("startdate").alias("day"))
    parts = [l_cells.join(r_starts, ["roomid", "day"]).select("roomid", "l_id", "r_id")]
    if not same_table:
        r_cells = day_cells(ok_r, "startdate", "enddate", ["id", "roomid"]).select(
            F.col("id").alias("r_id"), "roomid", "day"
        )
        l_starts = ok_l.select(F.col("id").alias("l_id"), "roomid", F.col("startdate").alias("day"))
        parts.append(r_cells.join(l_starts, ["roomid", "day"]).select("roomid", "l_id", "r_id"))

    def side(df, p):
        return df.select(
            F.col("id").alias(f"{p}_id"), F.col("roomid").alias(f"{p}_room"),
            F.col("startdate").alias(f"{p}_s"), F.col("enddate").alias(f"{p}_e"),
        )

    literal = (F.col("l_room") == F.col("r_room")) & (F.col("l_s") <= F.col("r_e")) & (F.col("l_e") >= F.col("r_s"))
    rev_l = side(left.where(F.col("startdate") > F.col("enddate")), "l")
    rev_r = side(right.where(F.col("startdate") > F.col("enddate")), "r")
    for a, b in ((rev_l, side(right, "r")), (side(left, "l"), rev_r)):
        parts.append(a.join(b, literal).select(F.col("l_room").alias("roomid"), "l_id", "r_id"))
    pairs = functools.reduce(DataFrame.unionByName, parts)
    if same_table:
        pairs = pairs.where(F.col("l_id") != F.col("r_id")).select(
            "roomid", F.least("l_id", "r_id").alias("l_id"), F.greatest("l_id", "r_id").alias("r_id")
        )
    return pairs.distinct()


def double_bookings_overlap(db: Lodging) -> DataFrame:
    """Pairs of ``Booked`` bookings on one room whose closed ranges overlap."""
    b = db.bookings.where(F.col("status") == BOOKED)
    stays = b.select(F.col("bookingid").alias("id"), "roomid", "startdate", "enddate").distinct()
    pairs = overlapping_pairs(stays, stays, same_table=True)
    return pairs.select("roomid", F.col("l_id").alias("first_id"), F.col("r_id").alias("second_id"))


def double_bookings_endpoint(db: Lodging) -> DataFrame:
    """Pairs where the newer booking (higher id) starts or ends inside the
    older one, any status.  A newer stay strictly containing the older one is
    not reported; a NULL date fails its test."""
    b = db.bookings.select("bookingid", "roomid", "startdate", "enddate").distinct()
    older = day_cells(b, "startdate", "enddate", ["bookingid", "roomid"]).select(
        F.col("bookingid").alias("older_id"), "roomid", "day"
    )
    ends = b.select(F.col("bookingid").alias("newer_id"), "roomid", F.col("startdate").alias("day")).unionByName(
        b.select(F.col("bookingid").alias("newer_id"), "roomid", F.col("enddate").alias("day"))
    ).where(F.col("day").isNotNull())
    pairs = older.join(ends, ["roomid", "day"]).where(F.col("newer_id") > F.col("older_id"))
    return pairs.select("roomid", "older_id", "newer_id").distinct()


def renting_overlaps(db: Lodging) -> DataFrame:
    """Pairs of rentings on one room sharing a day, with the shared day count."""
    stays = db.rentings.select(F.col("rentingid").alias("id"), "roomid", "startdate", "enddate")
    pairs = overlapping_pairs(stays, stays, same_table=True)
    a = stays.select(F.col("id").alias("l_id"), F.col("startdate").alias("s1"), F.col("enddate").alias("e1"))
    b = stays.select(F.col("id").alias("r_id"), F.col("startdate").alias("s2"), F.col("enddate").alias("e2"))
    shared = F.datediff(F.least("e1", "e2"), F.greatest("s1", "s2")) + 1
    return pairs.join(a, "l_id").join(b, "r_id").select(
        "roomid", F.col("l_id").alias("first_id"), F.col("r_id").alias("second_id"), shared.alias("overlap_days")
    )


def booking_renting_clashes(db: Lodging) -> DataFrame:
    """Rooms held by a ``Booked`` booking while rented to a different guest."""
    b = db.bookings.where(F.col("status") == BOOKED).select("bookingid", "roomid", "customerid", "startdate", "enddate").distinct()
    r = db.rentings.select("rentingid", "roomid", "customerid", "startdate", "enddate")
    pairs = overlapping_pairs(
        b.select(F.col("bookingid").alias("id"), "roomid", "startdate", "enddate"),
        r.select(F.col("rentingid").alias("id"), "roomid", "startdate", "enddate"),
        same_table=False,
    ).where(F.col("l_id") != F.col("r_id"))
    bc = b.select(F.col("bookingid").alias("l_id"), F.col("customerid").alias("b_cust"))
    rc = r.select(F.col("rentingid").alias("r_id"), F.col("customerid").alias("r_cust"))
    j = pairs.join(bc, "l_id").join(rc, "r_id")
    differ = F.col("b_cust").isNull() | F.col("r_cust").isNull() | (F.col("b_cust") != F.col("r_cust"))
    return j.where(differ).select("roomid", F.col("l_id").alias("bookingid"), F.col("r_id").alias("rentingid")).distinct()


def occupying_stays(db: Lodging) -> DataFrame:
    """Stays that occupy rooms: rentings of any status and bookings that are
    ``Booked`` or ``CheckedIn``; a NULL end occupies the start day only."""
    b = db.bookings.where(F.col("status").isin(BOOKED, CHECKED_IN)).select("roomid", "startdate", "enddate")
    r = db.rentings.select("roomid", "startdate", "enddate")
    return b.unionByName(r).withColumn("enddate", F.coalesce("enddate", "startdate"))


def may_touch(first_day, last_day):
    """Whether a stay can reach into ``[first_day, last_day]``, judged on the
    stored columns alone so that the scan skips other stays; a missing date
    leaves it open."""
    start, end = F.col("startdate"), F.col("enddate")
    return (start.isNull() | (start <= F.lit(last_day))) & (end.isNull() | (end >= F.lit(first_day)))


def hotel_daily_occupancy(db: Lodging, first_day, last_day) -> DataFrame:
    """Per hotel with rooms and day of ``[first_day, last_day]``: rooms,
    occupied rooms and the occupied share."""
    lo, hi = _day(first_day), _day(last_day)
    near = db.replace(bookings=db.bookings.where(may_touch(lo, hi)), rentings=db.rentings.where(may_touch(lo, hi)))
    stays = occupying_stays(near).where((F.col("startdate") <= F.lit(hi)) & (F.col("enddate") >= F.lit(lo)))
    clipped = stays.select(
        "roomid", F.greatest("startdate", F.lit(lo)).alias("s"), F.least("enddate", F.lit(hi)).alias("e")
    )
    rooms = db.rooms.select("roomid", "hotelid").distinct()
    occupied = occupied_rooms(clipped, rooms)
    sizes = rooms.groupBy("hotelid").agg(F.count(F.lit(1)).alias("rooms"))
    grid = sizes.select("hotelid", "rooms", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"))
    out = grid.join(occupied, ["hotelid", "day"], "left").withColumn(
        "occupied", F.coalesce("occupied", F.lit(0)).cast("bigint")
    )
    return out.select("hotelid", "day", "rooms", "occupied", (F.col("occupied") / F.col("rooms")).alias("occupancy"))


def room_free_periods(db: Lodging, first_day, last_day) -> DataFrame:
    """Per room, the longest runs of days of ``[first_day, last_day]`` on which no
    ``Booked`` booking takes it.

    A booking takes its room from start to end, both included, or on its first
    day alone if the end is missing or earlier.  A room's taken days are at most the
    calendar's, however many bookings it has; a free period lies between two
    neighbouring ones, with the days around the calendar counted as taken.
    """
    lo, hi = _day(first_day), _day(last_day)
    end = F.greatest("startdate", F.coalesce("enddate", "startdate"))
    booked = db.bookings.where((F.col("status") == BOOKED) & (F.col("startdate") <= F.lit(hi)) & (end >= F.lit(lo)))
    clipped = booked.select("roomid", F.greatest("startdate", F.lit(lo)).alias("s"), F.least(end, F.lit(hi)).alias("e"))
    rooms = db.rooms.select("roomid").distinct()
    clipped = spread(clipped, _nights(clipped), "roomid")
    taken = day_cells(clipped, "s", "e", ["roomid"]).distinct().join(rooms, "roomid", "left_semi")
    outside = F.array(F.lit(lo - dt.timedelta(1)), F.lit(hi + dt.timedelta(1)))
    days = taken.unionByName(rooms.select("roomid", F.explode(outside).alias("day")))
    before = F.lag("day").over(Window.partitionBy("roomid").orderBy("day"))
    gaps = days.withColumn("_before", before).where(F.datediff("day", "_before") > 1)
    return gaps.select(
        "roomid", F.date_add("_before", 1).alias("free_from"), F.date_sub("day", 1).alias("free_to"),
        (F.datediff("day", "_before") - 1).alias("days"),
    )


def chain_monthly_revenue(db: Lodging) -> DataFrame:
    """Per chain and month of the start: stays, nights and revenue at current
    room prices (rentings matched to rooms on (roomid, hotelid))."""
    rooms = distinct_rooms(db.rooms).select("roomid", "hotelid", "price")
    hotels = db.hotels.select("hotelid", "chainid").join(db.hotelchains.select("chainid"), "chainid")
    nights = positive_nights("startdate", "enddate")
    r = db.rentings.join(rooms, ["roomid", "hotelid"]).join(hotels, "hotelid")
    gain = F.when(F.col("price") > 0, F.col("price") * nights).otherwise(F.lit(0))
    return r.groupBy("chainid", month_start("startdate").alias("month")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum(nights).cast("bigint").alias("nights"),
        F.sum(gain).cast("decimal(20,2)").alias("revenue"),
    )


def customer_stay_summary(db: Lodging) -> DataFrame:
    """Per customer: bookings, cancellations, rentings, nights, first and last stay."""
    once = db.bookings.where(F.col("customerid").isNotNull()).groupBy("customerid", "bookingid").agg(
        F.bool_or(F.col("status") == CANCELLED).alias("off"),
        F.min("startdate").alias("first"),
        F.max("startdate").alias("last"),
    )
    b = once.groupBy("customerid").agg(
        F.count("bookingid").alias("bookings"),
        F.count(F.when(F.col("off"), F.col("bookingid"))).alias("cancelled"),
        F.min("first").alias("b_first"),
        F.max("last").alias("b_last"),
    )
    r = db.rentings.where(F.col("customerid").isNotNull()).groupBy("customerid").agg(
        F.count(F.lit(1)).alias("rentings"),
        F.sum(positive_nights("startdate", "enddate")).alias("nights"),
        F.min("startdate").alias("r_first"),
        F.max("startdate").alias("r_last"),
    )
    c = db.customers.select("customerid").distinct()
    j = c.join(b, "customerid", "left").join(r, "customerid", "left")
    z = F.lit(0).cast("bigint")
    return j.select(
        "customerid",
        F.coalesce("bookings", z).alias("bookings"),
        F.coalesce("cancelled", z).alias("cancelled"),
        F.coalesce("rentings", z).alias("rentings"),
        F.coalesce(F.col("nights").cast("bigint"), z).alias("nights"),
        F.least("b_first", "r_first").alias("first_stay"),
        F.greatest("b_last", "r_last").alias("last_stay"),
    )


def employee_renting_counts(db: Lodging) -> DataFrame:
    """Per employee and month of the start: rentings handled and nights."""
    staff = db.employees.select("employeeid").distinct().withColumn("known", F.lit(True))
    counts = (
        db.rentings.where(F.col("employeeid").isNotNull())
        .groupBy("employeeid", month_start("startdate").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rentings"),
            F.sum(positive_nights("startdate", "enddate")).cast("bigint").alias("nights"),
        )
    )
    return counts.join(staff, "employeeid", "left").select(
        "employeeid", "month", "rentings", "nights", F.coalesce("known", F.lit(False)).alias("known")
    )


def no_show_bookings(db: Lodging, as_of) -> DataFrame:
    """``Booked`` bookings whose start has passed with no renting for them:
    none with the booking's id, and none by the same guest on the same room
    starting within the booking's dates."""
    day = _day(as_of)
    b = db.bookings.where((F.col("status") == BOOKED) & (F.col("startdate") < F.lit(day))).select(
        "bookingid", "roomid", "customerid", "startdate", "enddate"
    ).distinct()
    by_id = db.rentings.select(F.col("rentingid").alias("bookingid"))
    r = db.rentings.select(
        F.col("roomid").alias("r_room"), F.col("customerid").alias("r_cust"), F.col("startdate").alias("r_start")
    )
    cond = (
        (F.col("roomid") == F.col("r_room"))
        & (F.col("customerid") == F.col("r_cust"))
        & (F.col("r_start") >= F.col("startdate"))
        & (F.col("r_start") <= F.col("enddate"))
    )
    left = b.join(by_id, "bookingid", "left_anti").join(r, cond, "left_anti")
    return left.select(
        "bookingid", "roomid", "customerid", "startdate",
        F.datediff(F.lit(day), F.col("startdate")).alias("days_overdue"),
    )


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, salt_of: str, salts: int = 32) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with ``rank``.

    A first pass keeps the top ``k`` of each (group, salt) sub-group, so a huge
    group is ranked by many tasks; the second pass ranks at most
    ``k * salts`` survivors per group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_of)), F.lit(salts)))
    w1 = Window.partitionBy(group, "_salt").orderBy(*order)
    first = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(group).orderBy(*order)
    return first.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)


def top_rooms_by_booked_nights(db: Lodging, year: int = 2026, k: int = 5) -> DataFrame:
    """Per hotel, the ``k`` rooms with most booked nights falling in ``year``."""
    lo, hi = dt.date(year, 1, 1), dt.date(year, 12, 31)
    b = db.bookings.where(F.col("status").isin(BOOKED, CHECKED_IN) & may_touch(lo, hi)).select(
        "bookingid", "roomid", "startdate", "enddate"
    ).distinct()
    end = F.coalesce("enddate", "startdate")
    n = F.datediff(F.least(end, F.lit(hi)), F.greatest("startdate", F.lit(lo))) + 1
    nights = b.groupBy("roomid").agg(F.sum(F.greatest(n, F.lit(0))).cast("bigint").alias("nights"))
    rooms = db.rooms.select("hotelid", "roomid").distinct()
    scored = rooms.join(nights, "roomid", "left").withColumn("nights", F.coalesce("nights", F.lit(0).cast("bigint")))
    top = top_k_per_group(scored, "hotelid", [F.col("nights").desc(), F.col("roomid").asc()], k, "roomid")
    return top.select("hotelid", F.col("rank").cast("int").alias("room_rank"), "roomid", "nights")


def customer_stay_sessions(db: Lodging) -> DataFrame:
    """Merge each guest's back-to-back or overlapping rentings into sessions.

    A renting joins the open session when it starts at most one day after the
    latest end seen so far.  Work is done on one row per (guest, start day):
    a start day opens a session when every earlier start day's latest end is
    more than one day before it.
    """
    r = db.rentings.where(F.col("customerid").isNotNull())
    days = r.groupBy("customerid", "startdate").agg(
        F.max("enddate").alias("day_end"), F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("customerid").orderBy("startdate")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("_prev_end", F.max("day_end").over(before))
    opens = F.col("_prev_end").isNull() | (F.col("startdate") > F.date_add(F.col("_prev_end"), 1))
    days = days.withColumn("_open", F.when(opens, F.col("startdate")))
    days = days.withColumn("session_start", F.max("_open").over(upto))
    return days.groupBy("customerid", "session_start").agg(
        F.max("day_end").alias("session_end"), F.sum("n").cast("bigint").alias("rentings")
    )


def request_lead_times(requests: DataFrame) -> DataFrame:
    """Per UTC week of the request, the spread of days from request to start."""
    r = distinct_requests(requests, "start_date", "ts").select(
        parse_day("start_date").alias("start"), utc_day("ts").alias("asked")
    )
    r = r.where(F.col("start").isNotNull())
    lead = F.datediff("start", "asked")
    bucket = (
        F.when(lead < 0, "past").when(lead <= 6, "0-6").when(lead <= 29, "7-29").when(lead <= 89, "30-89").otherwise("90+")
    )
    return r.groupBy(monday_of("asked").alias("week"), bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("requests"))


def hotel_revpar_by_month(db: Lodging) -> DataFrame:
    """Per hotel and month with sold nights: available and sold room-nights,
    revenue at current room prices, average daily rate (revenue per sold
    night), revenue per available room-night and occupancy.

    A renting sells the nights from its start day up to the day before its
    end day; each night counts in its own month.  Rentings are matched to
    rooms on (roomid, hotelid); a non-positive price earns nothing.  Nights
    are spread into cells, so the work follows the number of nights sold.  A
    room rented twice for a night sells it twice but is occupied once.
    """
    rooms = distinct_rooms(db.rooms).select("roomid", "hotelid", "price")
    sold = db.rentings.select("rentingid", "roomid", "hotelid", "startdate", "enddate")
    sold = sold.join(rooms, ["roomid", "hotelid"]).where(F.col("enddate") > F.col("startdate"))
    nights = sold.select(
        "hotelid", "roomid", "price", F.explode(F.sequence("startdate", F.date_sub("enddate", 1))).alias("night")
    )
    gain = F.when(F.col("price") > 0, F.col("price")).otherwise(F.lit(0))
    per_night = nights.groupBy("hotelid", "roomid", "night").agg(F.count(F.lit(1)).alias("sold"), F.sum(gain).alias("gain"))
    per_month = per_night.groupBy("hotelid", month_start("night").alias("month")).agg(
        F.sum("sold").alias("sold_nights"), F.sum("gain").cast("decimal(20,2)").alias("revenue"),
        F.count(F.lit(1)).alias("occupied"),
    )
    sizes = db.rooms.select("roomid", "hotelid").distinct().groupBy("hotelid").agg(F.count(F.lit(1)).alias("rooms"))
    j = per_month.join(sizes, "hotelid")
    available = F.col("rooms") * F.dayofmonth(F.last_day("month"))
    j = j.withColumn("available_nights", available.cast("bigint"))
    rev = F.col("revenue").cast("double")
    return j.select(
        "hotelid", "month", "rooms", "available_nights", "sold_nights", "revenue",
        (rev / F.col("sold_nights")).alias("adr"),
        (rev / F.col("available_nights")).alias("revpar"),
        (F.col("occupied") / F.col("available_nights")).alias("occupancy"),
    )


DOUBLE_BOOKINGS_OVERLAP_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings WHERE status = 'Booked')
SELECT x.roomid, x.bookingid AS first_id, y.bookingid AS second_id
FROM b x JOIN b y ON x.roomid = y.roomid AND x.bookingid < y.bookingid
WHERE x.startdate <= y.enddate AND x.enddate >= y.startdate
"""

DOUBLE_BOOKINGS_ENDPOINT_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT DISTINCT o.roomid, o.bookingid AS older_id, n.bookingid AS newer_id
FROM b o JOIN b n ON o.roomid = n.roomid AND n.bookingid > o.bookingid
WHERE n.startdate BETWEEN o.startdate AND o.enddate OR n.enddate BETWEEN o.startdate AND o.enddate
"""

RENTING_OVERLAPS_SQL = """
SELECT x.roomid, x.rentingid AS first_id, y.rentingid AS second_id,
       CAST(least(x.enddate, y.enddate) - greatest(x.startdate, y.startdate) + 1 AS INTEGER) AS overlap_days
FROM rentings x JOIN rentings y ON x.roomid = y.roomid AND x.rentingid < y.rentingid
WHERE x.startdate <= y.enddate AND x.enddate >= y.startdate
"""

BOOKING_RENTING_CLASHES_SQL = """
SELECT DISTINCT b.roomid, b.bookingid, r.rentingid
FROM (SELECT DISTINCT * FROM bookings WHERE status = 'Booked') b
JOIN rentings r ON b.roomid = r.roomid
WHERE b.startdate <= r.enddate AND b.enddate >= r.startdate
  AND r.rentingid <> b.bookingid
  AND (b.customerid IS NULL OR r.customerid IS NULL OR b.customerid <> r.customerid)
"""

HOTEL_DAILY_OCCUPANCY_SQL = """
WITH rm AS (SELECT DISTINCT roomid, hotelid FROM rooms),
sizes AS (SELECT hotelid, count(*) AS rooms FROM rm GROUP BY hotelid),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-07-01', DATE '2026-08-01', INTERVAL 1 DAY) t(d)),
st AS (
  SELECT roomid, startdate, coalesce(enddate, startdate) AS enddate FROM bookings WHERE status IN ('Booked', 'CheckedIn')
  UNION ALL SELECT roomid, startdate, coalesce(enddate, startdate) FROM rentings
),
busy AS (SELECT DISTINCT st.roomid, days.day FROM st JOIN days ON days.day BETWEEN st.startdate AND st.enddate),
occ AS (SELECT rm.hotelid, busy.day, count(*) AS occupied FROM busy JOIN rm ON busy.roomid = rm.roomid GROUP BY ALL)
SELECT s.hotelid, d.day, CAST(s.rooms AS BIGINT) AS rooms, CAST(coalesce(o.occupied, 0) AS BIGINT) AS occupied,
       coalesce(o.occupied, 0) / s.rooms AS occupancy
FROM sizes s CROSS JOIN days d LEFT JOIN occ o ON o.hotelid = s.hotelid AND o.day = d.day
"""

CHAIN_MONTHLY_REVENUE_SQL = """
SELECT h.chainid, CAST(date_trunc('month', r.startdate) AS DATE) AS month, CAST(count(*) AS BIGINT) AS stays,
       CAST(sum(greatest(r.enddate - r.startdate, 0)) AS BIGINT) AS nights,
       CAST(sum(CASE WHEN m.price > 0 THEN m.price * greatest(r.enddate - r.startdate, 0) ELSE 0 END) AS DECIMAL(20,2)) AS revenue
FROM rentings r
JOIN (SELECT DISTINCT roomid, hotelid, price FROM rooms) m ON r.roomid = m.roomid AND r.hotelid = m.hotelid
JOIN hotels h ON r.hotelid = h.hotelid
JOIN hotelchains c ON h.chainid = c.chainid
GROUP BY ALL
"""

CUSTOMER_STAY_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT customerid FROM customers),
b AS (SELECT customerid, count(DISTINCT bookingid) AS n, count(DISTINCT bookingid) FILTER (WHERE status = 'Cancelled') AS cx,
             min(startdate) AS f, max(startdate) AS l FROM bookings GROUP BY customerid),
r AS (SELECT customerid, count(DISTINCT rentingid) AS n, sum(greatest(enddate - startdate, 0)) AS nights,
             min(startdate) AS f, max(startdate) AS l FROM rentings GROUP BY customerid)
SELECT c.customerid, CAST(coalesce(b.n, 0) AS BIGINT) AS bookings, CAST(coalesce(b.cx, 0) AS BIGINT) AS cancelled,
       CAST(coalesce(r.n, 0) AS BIGINT) AS rentings, CAST(coalesce(r.nights, 0) AS BIGINT) AS nights,
       least(b.f, r.f) AS first_stay, greatest(b.l, r.l) AS last_stay
FROM c LEFT JOIN b ON b.customerid = c.customerid LEFT JOIN r ON r.customerid = c.customerid
"""

EMPLOYEE_RENTING_COUNTS_SQL = """
SELECT r.employeeid, CAST(date_trunc('month', r.startdate) AS DATE) AS month, CAST(count(*) AS BIGINT) AS rentings,
       CAST(sum(greatest(r.enddate - r.startdate, 0)) AS BIGINT) AS nights,
       EXISTS (SELECT 1 FROM employees e WHERE e.employeeid = r.employeeid) AS known
FROM rentings r WHERE r.employeeid IS NOT NULL
GROUP BY ALL
"""

NO_SHOW_BOOKINGS_SQL = """
SELECT DISTINCT b.bookingid, b.roomid, b.customerid, b.startdate,
       CAST(DATE '2026-07-01' - b.startdate AS INTEGER) AS days_overdue
FROM bookings b
WHERE b.status = 'Booked' AND b.startdate < DATE '2026-07-01'
  AND NOT EXISTS (SELECT 1 FROM rentings r WHERE r.rentingid = b.bookingid)
  AND NOT EXISTS (SELECT 1 FROM rentings r WHERE r.roomid = b.roomid AND r.customerid = b.customerid
                  AND r.startdate BETWEEN b.startdate AND b.enddate)
"""

TOP_ROOMS_BY_BOOKED_NIGHTS_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings WHERE status IN ('Booked', 'CheckedIn')),
n AS (SELECT roomid, sum(greatest(least(coalesce(enddate, startdate), DATE '2026-12-31')
                                   - greatest(startdate, DATE '2026-01-01') + 1, 0)) AS nights
      FROM b GROUP BY roomid),
s AS (SELECT r.hotelid, r.roomid, CAST(coalesce(n.nights, 0) AS BIGINT) AS nights
      FROM (SELECT DISTINCT hotelid, roomid FROM rooms) r LEFT JOIN n ON n.roomid = r.roomid),
k AS (SELECT *, row_number() OVER (PARTITION BY hotelid ORDER BY nights DESC, roomid) AS room_rank FROM s)
SELECT hotelid, CAST(room_rank AS INTEGER) AS room_rank, roomid, nights FROM k WHERE room_rank <= 5
"""

CUSTOMER_STAY_SESSIONS_SQL = """
WITH d AS (SELECT customerid, startdate, max(enddate) AS day_end, count(*) AS n
           FROM rentings WHERE customerid IS NOT NULL GROUP BY customerid, startdate),
p AS (SELECT *, max(day_end) OVER (PARTITION BY customerid ORDER BY startdate ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM d),
o AS (SELECT *, CASE WHEN prev_end IS NULL OR startdate > prev_end + 1 THEN startdate END AS opened FROM p),
s AS (SELECT *, max(opened) OVER (PARTITION BY customerid ORDER BY startdate ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start FROM o)
SELECT customerid, session_start, max(day_end) AS session_end, CAST(sum(n) AS BIGINT) AS rentings
FROM s GROUP BY customerid, session_start
"""

REQUEST_LEAD_TIMES_SQL = """
WITH r AS (
  SELECT DISTINCT seq,
    CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN TRY_CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
    CAST(timezone('UTC', ts) AS DATE) AS asked
  FROM booking_requests
)
SELECT CAST(date_trunc('week', asked) AS DATE) AS week,
       CASE WHEN s - asked < 0 THEN 'past' WHEN s - asked <= 6 THEN '0-6' WHEN s - asked <= 29 THEN '7-29'
            WHEN s - asked <= 89 THEN '30-89' ELSE '90+' END AS bucket,
       CAST(count(*) AS BIGINT) AS requests
FROM r WHERE s IS NOT NULL GROUP BY ALL
"""

HOTEL_REVPAR_BY_MONTH_SQL = """
WITH rm AS (SELECT DISTINCT roomid, hotelid, price FROM rooms),
sizes AS (SELECT hotelid, count(DISTINCT roomid) AS rooms FROM rooms GROUP BY hotelid),
sold AS (
  SELECT r.hotelid, r.roomid, m.price, unnest(range(r.startdate, r.enddate, INTERVAL 1 DAY)) AS night
  FROM (SELECT DISTINCT rentingid, roomid, hotelid, startdate, enddate FROM rentings) r
  JOIN rm m ON r.roomid = m.roomid AND r.hotelid = m.hotelid
  WHERE r.enddate > r.startdate
),
pm AS (
  SELECT hotelid, CAST(date_trunc('month', night) AS DATE) AS month, count(*) AS sold_nights,
         count(DISTINCT (roomid, night)) AS occupied,
         CAST(sum(CASE WHEN price > 0 THEN price ELSE 0 END) AS DECIMAL(20,2)) AS revenue
  FROM sold GROUP BY ALL
)
SELECT pm.hotelid, pm.month, CAST(s.rooms AS BIGINT) AS rooms,
       CAST(s.rooms * day(last_day(pm.month)) AS BIGINT) AS available_nights,
       CAST(pm.sold_nights AS BIGINT) AS sold_nights, pm.revenue,
       CAST(pm.revenue AS DOUBLE) / pm.sold_nights AS adr,
       CAST(pm.revenue AS DOUBLE) / (s.rooms * day(last_day(pm.month))) AS revpar,
       pm.occupied / (s.rooms * day(last_day(pm.month))) AS occupancy
FROM pm JOIN sizes s ON pm.hotelid = s.hotelid
"""

ROOM_FREE_PERIODS_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2026-07-01', DATE '2027-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
taken AS (SELECT DISTINCT roomid, startdate AS s, greatest(startdate, coalesce(enddate, startdate)) AS e FROM bookings
          WHERE status = 'Booked' AND greatest(startdate, coalesce(enddate, startdate)) >= DATE '2026-07-01'),
free AS (SELECT r.roomid, d.day FROM (SELECT DISTINCT roomid FROM rooms) r CROSS JOIN days d
         WHERE NOT EXISTS (SELECT 1 FROM taken t WHERE t.roomid = r.roomid AND d.day BETWEEN t.s AND t.e)),
runs AS (SELECT roomid, day, day - CAST(row_number() OVER (PARTITION BY roomid ORDER BY day) AS INTEGER) AS run FROM free)
SELECT roomid, min(day) AS free_from, max(day) AS free_to, CAST(count(*) AS INTEGER) AS days FROM runs GROUP BY roomid, run
"""
