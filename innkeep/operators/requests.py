"""Checks on incoming requests: date validation, stored conflicts, references.

Feeds may deliver a request twice (same ``seq``, identical row).  Checks
whose result is a count or an existence test tolerate the copies and
deduplicate inside the final aggregation instead of paying a separate
shuffle for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions import parse_day
from innkeep.operators.time_bins import BIN, near_in_time
from innkeep.schema import BOOKED
from innkeep.session import cut_lineage
from innkeep.sources.tables import Lodging

BAD_DATE = "bad_date"
BAD_RANGE = "bad_range"
PAST_DATE = "past_date"


def distinct_requests(requests: DataFrame, *cols: str) -> DataFrame:
    """One row per ``seq`` with the named columns (all when none are named).

    A feed may deliver a request twice as an identical row, so a plain
    ``distinct`` over the projected columns keeps one copy; it runs as a hash
    aggregate with map-side combining, cheaper than picking a first row per
    seq.  Filters that callers apply afterwards are pushed below it.
    """
    return (requests.select("seq", *cols) if cols else requests).distinct()


def with_days(requests: DataFrame) -> DataFrame:
    return requests.withColumn("start_day", parse_day("start_date")).withColumn(
        "end_day", parse_day("end_date")
    )


def stay_reason() -> F.Column:
    """'bad_date' when a date is missing or invalid, else 'bad_range' when the
    stay does not end after it starts, else NULL."""
    s, e = F.col("start_day"), F.col("end_day")
    return F.when(s.isNull() | e.isNull(), F.lit(BAD_DATE)).when(e <= s, F.lit(BAD_RANGE))


def validate_stay_requests(requests: DataFrame) -> DataFrame:
    """Tag each request with the first failing date rule; past dates pass."""
    return with_days(distinct_requests(requests, "start_date", "end_date")).select(
        "seq", "start_day", "end_day", stay_reason().alias("reason")
    )


def validate_search_requests(searches: DataFrame, as_of) -> DataFrame:
    """As :func:`validate_stay_requests`, with 'past_date' (a date before
    ``as_of``) checked before the range."""
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    s, e = F.col("start_day"), F.col("end_day")
    reason = (
        F.when(s.isNull() | e.isNull(), F.lit(BAD_DATE))
        .when((s < F.lit(as_of)) | (e < F.lit(as_of)), F.lit(PAST_DATE))
        .when(e <= s, F.lit(BAD_RANGE))
    )
    return with_days(distinct_requests(searches, "start_date", "end_date")).select("seq", "start_day", "end_day", reason.alias("reason"))


def clash(start: F.Column, end: F.Column, s: F.Column, e: F.Column) -> F.Column:
    """A stored stay [start, end] clashes with a requested [s, e].

    Overlap of closed ranges, or a stored start inside the request; the second
    test only matters for a stored stay with a NULL or reversed end.
    """
    return ((start <= e) & (end >= s)) | ((start >= s) & (start <= e))


def join_clashing(requests: DataFrame, stays: DataFrame, how: str) -> DataFrame:
    """Join requests (``room_id, start_day, end_day``) to the stays (``room_id,
    startdate, enddate``) they clash with.

    A request can appear twice with the same stay; see :func:`near_in_time`.
    """
    asked, stored = near_in_time(requests, stays)
    keys = ["room_id", *BIN]
    stored = stored.select(*(F.col(c).alias(f"_{c}" if c in keys else c) for c in stored.columns))
    same = [F.col(c) == F.col(f"_{c}") for c in keys]
    return asked.join(stored, [*same, clash(F.col("startdate"), F.col("enddate"), F.col("start_day"), F.col("end_day"))], how)


def _conflicts(requests: DataFrame, stays: DataFrame, id_col: str) -> DataFrame:
    req = with_days(requests).where(F.col("start_day").isNotNull() & F.col("end_day").isNotNull())
    # Materialised so the dates are parsed once per request rather than once
    # per candidate stay inside the join's range condition.
    req = cut_lineage(req.select("seq", "room_id", "start_day", "end_day"))
    st = stays.select(F.col("roomid").alias("room_id"), F.col(id_col).alias("stay_id"), "startdate", "enddate")
    return join_clashing(req, st, "left").groupBy("seq").agg(F.count_distinct("stay_id").alias("conflicts"))


def booking_conflicts(db: Lodging, requests: DataFrame) -> DataFrame:
    """Per request with valid dates: stored ``Booked`` bookings of its room that clash."""
    return _conflicts(requests, db.bookings.where(F.col("status") == BOOKED), "bookingid")


def renting_conflicts(db: Lodging, requests: DataFrame) -> DataFrame:
    """Per request with valid dates: stored rentings of any status on its room that clash."""
    return _conflicts(requests, db.rentings, "rentingid")


def room_hotels(rooms: DataFrame) -> DataFrame:
    """The hotel of each room id: the smallest hotelid it is stored under."""
    return rooms.groupBy("roomid").agg(F.min("hotelid").alias("room_hotelid"))


def resolve_request_references(db: Lodging, requests: DataFrame) -> DataFrame:
    """Whether each request's customer and room exist, and the room's hotel."""
    req = distinct_requests(requests, "room_id", "customer_id")
    custs = db.customers.select(F.col("customerid").alias("customer_id")).distinct()
    custs = custs.withColumn("customer_found", F.lit(True))
    rooms = room_hotels(db.rooms).withColumnRenamed("roomid", "room_id")
    out = req.join(custs, "customer_id", "left").join(rooms, "room_id", "left")
    return out.select(
        "seq",
        F.coalesce("customer_found", F.lit(False)).alias("customer_found"),
        F.col("room_hotelid").isNotNull().alias("room_found"),
        F.col("room_hotelid").alias("hotelid"),
    )


# DuckDB statements used by the tests as an independent statement of results.
def _day_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN TRY_CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
    )


VALIDATE_STAY_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT seq, {_day_sql('start_date')} AS start_day, {_day_sql('end_date')} AS end_day
           FROM booking_requests)
SELECT seq, start_day, end_day,
       CASE WHEN start_day IS NULL OR end_day IS NULL THEN 'bad_date'
            WHEN end_day <= start_day THEN 'bad_range' END AS reason
FROM r
"""

VALIDATE_SEARCH_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT seq, {_day_sql('start_date')} AS start_day, {_day_sql('end_date')} AS end_day
           FROM search_requests)
SELECT seq, start_day, end_day,
       CASE WHEN start_day IS NULL OR end_day IS NULL THEN 'bad_date'
            WHEN start_day < DATE '2026-07-01' OR end_day < DATE '2026-07-01' THEN 'past_date'
            WHEN end_day <= start_day THEN 'bad_range' END AS reason
FROM r
"""

BOOKING_CONFLICTS_SQL = f"""
WITH r AS (SELECT DISTINCT seq, room_id, {_day_sql('start_date')} AS s, {_day_sql('end_date')} AS e
           FROM booking_requests)
SELECT r.seq, CAST(count(DISTINCT b.bookingid) AS BIGINT) AS conflicts
FROM r LEFT JOIN (SELECT * FROM bookings WHERE status = 'Booked') b
  ON b.roomid = r.room_id
 AND ((b.startdate <= r.e AND b.enddate >= r.s) OR (b.startdate BETWEEN r.s AND r.e))
WHERE r.s IS NOT NULL AND r.e IS NOT NULL
GROUP BY r.seq
"""

RENTING_CONFLICTS_SQL = f"""
WITH r AS (SELECT DISTINCT seq, room_id, {_day_sql('start_date')} AS s, {_day_sql('end_date')} AS e
           FROM renting_requests)
SELECT r.seq, CAST(count(DISTINCT x.rentingid) AS BIGINT) AS conflicts
FROM r LEFT JOIN rentings x
  ON x.roomid = r.room_id
 AND ((x.startdate <= r.e AND x.enddate >= r.s) OR (x.startdate BETWEEN r.s AND r.e))
WHERE r.s IS NOT NULL AND r.e IS NOT NULL
GROUP BY r.seq
"""

RESOLVE_REQUEST_REFERENCES_SQL = """
WITH r AS (SELECT DISTINCT seq, room_id, customer_id FROM booking_requests)
SELECT r.seq,
       EXISTS (SELECT 1 FROM customers c WHERE c.customerid = r.customer_id) AS customer_found,
       EXISTS (SELECT 1 FROM rooms x WHERE x.roomid = r.room_id) AS room_found,
       (SELECT min(x.hotelid) FROM rooms x WHERE x.roomid = r.room_id) AS hotelid
FROM r
"""
