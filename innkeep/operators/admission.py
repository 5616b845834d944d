"""Deciding booking and renting requests in arrival order without double-booking.

A request is accepted only if its closed date range overlaps no stored stay on
its room and no *earlier accepted* request of the same batch.  Only accepted
requests block later ones, so the answer is order dependent: if A overlaps B
and B overlaps C while A and C are disjoint, A and C are both accepted.  A
self-join or ``lag`` cannot express that; a per-room fold over a collected
list can, but puts a whole room's requests into one task, and a single room
may draw a large share of all requests.

:func:`first_come` first reduces a room's candidates to their different date
ranges: of all that ask for one range, only the earliest can be accepted.  However
many requests a popular room draws, its ranges are bounded by the calendar.  A room
with at most ``FOLD_LIMIT`` of them is decided by one fold over its seq-ordered list
(a single shuffle, bounded work per task).  Rooms with more are decided in
parallel rounds: each range is spread over the (room, day) cells it
covers, and in every round a range *wins* when it holds the smallest
``seq`` in each of its cells among the undecided ones -- every earlier
range that overlapped it has already been rejected, so sequential
processing would accept it too.  Every undecided range sharing a cell with
a winner came later and overlaps an accepted stay, so it loses.  At least the
earliest undecided range of each room wins per round, and real feeds
settle in a handful of rounds.  Round shuffles are keyed by (room, day) or by
seq, so a popular room spreads over its days instead of landing in one task;
state between rounds is checkpointed to the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions import utc_day
from innkeep.operators.ordering import assign_running_ids, number_in_order
from innkeep.operators.requests import distinct_requests, join_clashing, room_hotels, stay_reason, with_days
from innkeep.schema import BOOKED, CHECKED_IN
from innkeep.session import cut_lineage
from innkeep.sources.tables import Lodging

MISSING_FIELD = "missing_field"
CUSTOMER_NOT_FOUND = "customer_not_found"
ROOM_NOT_FOUND = "room_not_found"
EMPLOYEE_NOT_FOUND = "employee_not_found"
ROOM_UNAVAILABLE = "room_unavailable"
CUSTOMER_NOT_CREATED = "customer_not_created"


def _cells(df: DataFrame) -> DataFrame:
    """One row per (seq, unit, day) covered by a candidate's closed range."""
    return df.select("seq", "unit", F.explode(F.sequence("s", "e")).alias("day"))


# Rooms with at most this many different date ranges are decided by one ordered
# fold; busier rooms go through the parallel rounds.  The fold keeps a room's
# ranges in one task, so this bounds a task's memory.
FOLD_LIMIT = 16384


def _fold_small(ranges: DataFrame) -> DataFrame:
    """Decide each room's ranges with one fold over their seq-ordered list.

    The fold carries only the accepted stays (pairwise disjoint, so at most
    one per two calendar days); a second pass over the list looks up the
    accepted stay that first overlaps each range.  Work per room is ranges x
    accepted stays.  Only called for rooms with a bounded number of ranges.
    Returns ``unit, s, e, taken_from``.
    """
    lists = ranges.groupBy("unit").agg(F.array_sort(F.collect_list(F.struct("seq", "s", "e"))).alias("xs"))
    empty = F.array().cast("array<struct<seq:bigint,s:date,e:date>>")

    def step(kept, x):
        free = ~F.exists(kept, lambda a: (a["s"] <= x["e"]) & (a["e"] >= x["s"]))
        return F.when(x["seq"].isNotNull() & free, F.concat(kept, F.array(x))).otherwise(kept)

    kept = F.aggregate("xs", empty, step)

    def decide(x):
        # Accepted stays are in the order of their seqs.
        over = F.filter("kept", lambda a: (a["s"] <= x["e"]) & (a["e"] >= x["s"]))
        return F.struct(x["s"].alias("s"), x["e"].alias("e"), F.get(over, F.lit(0))["seq"].alias("taken_from"))

    folded = lists.select("unit", "xs", kept.alias("kept")).select("unit", F.explode(F.transform("xs", decide)).alias("d"))
    return folded.select("unit", "d.s", "d.e", "d.taken_from")


def _rounds(ranges: DataFrame) -> DataFrame:
    """Decide ranges of busy rooms in parallel rounds keyed by (room, day).

    Returns ``unit, s, e, taken_from`` like :func:`_fold_small`.
    """
    remaining = ranges.where("seq is not null").select("seq", "unit", "s", "e")
    winners = []
    while not remaining.isEmpty():
        cells = _cells(remaining)
        low = cells.groupBy("unit", "day").agg(F.min("seq").alias("low"))
        per = cells.join(low, ["unit", "day"]).groupBy("seq").agg(F.min("low").alias("low"))
        win = per.where(F.col("low") == F.col("seq")).select("seq")
        win_cells = cells.join(win, "seq", "left_semi").select("unit", "day")
        lose = cells.join(win_cells, ["unit", "day"], "left_semi").select("seq").distinct()
        decided = remaining.join(lose, "seq", "left_semi").join(
            win.withColumn("won", F.lit(True)), "seq", "left"
        )
        decided = cut_lineage(decided)
        winners.append(decided.where(F.col("won").isNotNull()).select("seq", "unit", "s", "e"))
        remaining = cut_lineage(remaining.join(decided.select("seq"), "seq", "left_anti"))

    if winners:
        admitted = functools.reduce(DataFrame.unionByName, winners)
    else:
        admitted = remaining
    cells = ranges.select("unit", "s", "e", F.explode(F.sequence("s", "e")).alias("day"))
    held = _cells(admitted)
    return cells.join(held, ["unit", "day"], "left").groupBy("unit", "s", "e").agg(F.min("seq").alias("taken_from"))


def first_come(cands: DataFrame, fold_limit: int = FOLD_LIMIT) -> DataFrame:
    """Decide candidates in ``seq`` order.

    ``cands``: ``seq`` (unique), ``unit`` (the contended resource, a room),
    ``s``/``e`` (a closed date range with s <= e) and ``eligible`` (False for
    a candidate that is judged for availability but can never be accepted).
    Returns ``seq, admitted, taken``: ``admitted`` when accepted; ``taken``
    when an earlier admitted candidate overlaps it.

    Only the earliest eligible candidate of a room's date range can be accepted:
    what stands in its way, or the stay itself, stands in the way of all later ones.
    So each range is decided once, and its candidates compare their ``seq`` with
    that of the accepted stay that first overlaps it.

    Rooms with at most ``fold_limit`` ranges are decided by a fold over
    their ordered list (one shuffle); the rest by parallel rounds, so no task
    ever holds more than ``fold_limit`` ranges of one room.
    """
    cands = cands.select("seq", "unit", "s", "e", "eligible")
    ranges = cut_lineage(cands.groupBy("unit", "s", "e").agg(F.min(F.when(F.col("eligible"), F.col("seq"))).alias("seq")))
    sizes = ranges.groupBy("unit").agg(F.count(F.lit(1)).alias("_n"))
    busy = cut_lineage(sizes.where(F.col("_n") > fold_limit).select("unit"))
    if busy.isEmpty():
        decided = _fold_small(ranges)
    else:
        small = ranges.join(busy, "unit", "left_anti")
        large = cut_lineage(ranges.join(busy, "unit", "left_semi"))
        decided = _fold_small(small).unionByName(_rounds(large))
    holder = F.col("taken_from")
    return cands.join(decided, ["unit", "s", "e"]).select(
        "seq",
        (F.col("eligible") & F.coalesce(holder == F.col("seq"), F.lit(False))).alias("admitted"),
        F.coalesce(holder < F.col("seq"), F.lit(False)).alias("taken"),
    )


def _stored_clash(req: DataFrame, stays: DataFrame) -> DataFrame:
    """Seqs whose requested range clashes with a stored stay on the room."""
    stays = stays.select(F.col("roomid").alias("room_id"), "startdate", "enddate")
    return join_clashing(req.select("seq", "room_id", "start_day", "end_day"), stays, "left_semi").select("seq").distinct()


def _flag(df: DataFrame, keys: DataFrame, on: str, flag: str) -> DataFrame:
    marked = keys.select(F.col(keys.columns[0]).alias(on)).distinct().withColumn(flag, F.lit(True))
    return df.join(marked, on, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _decide(checked: DataFrame, stays: DataFrame, eligible: F.Column, fold_limit: int = FOLD_LIMIT) -> DataFrame:
    """Add ``admitted``, ``taken``, ``stored_clash`` and ``_free`` to checked requests.

    ``checked`` has ``seq, room_id, start_day, end_day`` and ``pre_reason`` (the
    first failing check before availability).  ``eligible`` marks candidates
    that may be accepted when free.  The checked requests are materialised
    once, so the checks are not recomputed for each later use.
    """
    # Materialised so the parsed dates are computed once: otherwise the
    # optimiser inlines the parsing into the range condition of the join
    # below and re-parses the strings for every candidate stay.
    checked = cut_lineage(checked.withColumn("_eligible", eligible))
    ok = checked.where(F.col("pre_reason").isNull())
    blocked = _stored_clash(ok, stays).withColumn("stored_clash", F.lit(True))
    marked = cut_lineage(checked.join(blocked, "seq", "left"))
    cands = marked.where(F.col("pre_reason").isNull() & F.col("stored_clash").isNull())
    decided = first_come(
        cands.select(
            "seq",
            F.col("room_id").alias("unit"),
            F.col("start_day").alias("s"),
            F.col("end_day").alias("e"),
            F.col("_eligible").alias("eligible"),
        ),
        fold_limit,
    )
    out = marked.join(decided, "seq", "left")
    return out.withColumn("_free", F.col("pre_reason").isNull() & F.col("stored_clash").isNull() & ~F.col("taken"))


def highest_id(table: DataFrame, id_col: str) -> int:
    return table.agg(F.max(id_col)).first()[0] or 0


def admit_booking_requests(db: Lodging, requests: DataFrame, fold_limit: int = FOLD_LIMIT, last_id: int | None = None):
    """Decide booking requests from known guests in ``seq`` order.

    Rows repeating a seq are one request; requests carrying a new guest are
    left to :func:`register_and_book`.  Reasons, first that applies:
    missing_field, bad_date, bad_range, customer_not_found, room_not_found,
    room_unavailable.  Accepted requests get ids after ``last_id``, by default
    the stored maximum, in seq order.  Returns ``(outcomes, new_bookings)``.
    """
    req = with_days(
        distinct_requests(requests.where(F.col("guest").isNull()), "room_id", "customer_id", "start_date", "end_date")
    )
    req = _flag(req, db.customers.select("customerid"), "customer_id", "customer_found")
    req = req.join(room_hotels(db.rooms).withColumnRenamed("roomid", "room_id"), "room_id", "left")
    pre = (
        F.when(F.col("room_id").isNull() | F.col("customer_id").isNull(), F.lit(MISSING_FIELD))
        .otherwise(stay_reason())
    )
    pre = F.coalesce(
        pre,
        F.when(~F.col("customer_found"), F.lit(CUSTOMER_NOT_FOUND)).when(
            F.col("room_hotelid").isNull(), F.lit(ROOM_NOT_FOUND)
        ),
    )
    checked = req.withColumn("pre_reason", pre)
    booked = db.bookings.where(F.col("status") == BOOKED)
    out = _decide(checked, booked, F.lit(True), fold_limit)
    return _finish_bookings(db, out, last_id=last_id)


def _finish_bookings(db: Lodging, out: DataFrame, extra_cols=(), last_id: int | None = None):
    accepted = F.col("admitted") & F.col("_free")
    out = out.withColumn("accepted", F.coalesce(accepted, F.lit(False))).withColumn(
        "reason",
        F.when(F.col("accepted"), F.lit(None).cast("string")).otherwise(
            F.coalesce(F.col("pre_reason"), F.lit(ROOM_UNAVAILABLE))
        ),
    )
    out = cut_lineage(out)
    last_id = highest_id(db.bookings, "bookingid") if last_id is None else last_id
    numbered = number_in_order(out.where("accepted").select("seq"), F.lit(last_id), "bookingid")
    outcomes = out.join(numbered, "seq", "left").select(
        "seq", *extra_cols, "accepted", "reason", "bookingid"
    )
    outcomes = cut_lineage(outcomes)
    new_rows = (
        outcomes.where("accepted")
        .join(out.select("seq", "room_id", "room_hotelid", "customer_id", "start_day", "end_day"), "seq")
        .select(
            "bookingid",
            F.col("room_id").alias("roomid"),
            F.col("room_hotelid").alias("hotelid"),
            F.col("customer_id").alias("customerid"),
            F.col("start_day").alias("startdate"),
            F.col("end_day").alias("enddate"),
            F.lit(BOOKED).alias("status"),
        )
    )
    return outcomes, new_rows


def admit_renting_requests(db: Lodging, requests: DataFrame, fold_limit: int = FOLD_LIMIT, last_id: int | None = None):
    """Decide check-in and walk-in renting requests in ``seq`` order.

    Reasons, first that applies: missing_field, bad_date, bad_range,
    room_not_found, employee_not_found, room_unavailable, customer_not_found.
    Availability is judged against stored rentings of any status and earlier
    accepted requests; bookings are not consulted.  A request with an unknown
    guest is still judged for availability but is never accepted, so it
    blocks nothing.  New ids follow ``last_id`` as for bookings.  Returns
    ``(outcomes, new_rentings, checked_in_bookings)``.
    """
    req = with_days(
        distinct_requests(
            requests, "room_id", "customer_id", "employee_id", "booking_id", "start_date", "end_date"
        )
    )
    req = _flag(req, db.customers.select("customerid"), "customer_id", "customer_found")
    req = _flag(req, db.employees.select("employeeid"), "employee_id", "employee_found")
    req = req.join(room_hotels(db.rooms).withColumnRenamed("roomid", "room_id"), "room_id", "left")
    missing = F.col("room_id").isNull() | F.col("customer_id").isNull() | F.col("employee_id").isNull()
    pre = F.when(missing, F.lit(MISSING_FIELD)).otherwise(stay_reason())
    pre = F.coalesce(
        pre,
        F.when(F.col("room_hotelid").isNull(), F.lit(ROOM_NOT_FOUND)).when(
            ~F.col("employee_found"), F.lit(EMPLOYEE_NOT_FOUND)
        ),
    )
    checked = req.withColumn("pre_reason", pre)
    out = _decide(checked, db.rentings, F.col("customer_found"), fold_limit)
    accepted = F.col("admitted") & F.col("_free")
    out = out.withColumn("accepted", F.coalesce(accepted, F.lit(False))).withColumn(
        "reason",
        F.when(F.col("accepted"), F.lit(None).cast("string"))
        .when(F.col("pre_reason").isNotNull(), F.col("pre_reason"))
        .when(~F.col("_free"), F.lit(ROOM_UNAVAILABLE))
        .otherwise(F.lit(CUSTOMER_NOT_FOUND)),
    )
    out = cut_lineage(out)
    last_id = highest_id(db.rentings, "rentingid") if last_id is None else last_id
    numbered = number_in_order(out.where("accepted").select("seq"), F.lit(last_id), "rentingid")
    outcomes = cut_lineage(out.join(numbered, "seq", "left").select("seq", "accepted", "reason", "rentingid"))
    acc = outcomes.where("accepted").join(
        out.select("seq", "room_id", "room_hotelid", "customer_id", "employee_id", "booking_id",
                   "start_day", "end_day"),
        "seq",
    )
    new_rows = acc.select(
        "rentingid",
        F.col("room_id").alias("roomid"),
        F.col("room_hotelid").alias("hotelid"),
        F.col("customer_id").alias("customerid"),
        F.col("employee_id").alias("employeeid"),
        F.col("start_day").alias("startdate"),
        F.col("end_day").alias("enddate"),
        F.lit(CHECKED_IN).alias("status"),
    )
    checked_in = mark_checked_in(db.bookings, acc.select("booking_id"))
    return outcomes, new_rows, checked_in


def mark_checked_in(bookings: DataFrame, booking_ids: DataFrame) -> DataFrame:
    """Bookings (one row per id) with status 'CheckedIn' where the id is named.

    The booking's room, guest, dates and former status are not compared;
    unknown, NULL or 0 ids change nothing.
    """
    named = (
        booking_ids.select(F.col(booking_ids.columns[0]).alias("bookingid"))
        .where(F.col("bookingid").isNotNull())
        .distinct()
        .withColumn("_named", F.lit(True))
    )
    b = bookings.dropDuplicates(["bookingid"]).join(named, "bookingid", "left")
    return b.select(
        "bookingid", "roomid", "hotelid", "customerid", "startdate", "enddate",
        F.when(F.col("_named"), F.lit(CHECKED_IN)).otherwise(F.col("status")).alias("status"),
    )


def check_in_bookings(db: Lodging, renting_requests: DataFrame) -> DataFrame:
    """Bookings after marking every booking named by a renting request."""
    return mark_checked_in(db.bookings, renting_requests.select("booking_id"))


def register_and_book(db: Lodging, requests: DataFrame, as_of, fold_limit: int = FOLD_LIMIT):
    """Register each new guest as a customer, then book the room for them.

    Requests are the distinct seqs carrying a guest.  A guest with a NULL
    first name, last name or address is not registered (customer_reason
    missing_field) and the booking is refused as customer_not_created.  A
    registered guest keeps the new customer even when the booking fails.
    Bookings compete in seq order with earlier accepted requests of this
    batch.  Returns ``(outcomes, new_customers, new_bookings)``.
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    req = with_days(
        distinct_requests(requests.where(F.col("guest").isNotNull()), "room_id", "start_date", "end_date", "guest")
    )
    g = F.col("guest")
    complete = g.firstname.isNotNull() & g.lastname.isNotNull() & g.address.isNotNull()
    req = req.withColumn("customer_reason", F.when(~complete, F.lit(MISSING_FIELD)))
    cust_max = db.customers.agg(F.coalesce(F.max("customerid"), F.lit(0)).alias("m")).scalar()
    created = number_in_order(req.where(complete).select("seq"), cust_max, "customerid")
    req = req.join(created, "seq", "left").withColumn("customer_id", F.col("customerid"))
    req = req.join(room_hotels(db.rooms).withColumnRenamed("roomid", "room_id"), "room_id", "left")
    pre = (
        F.when(F.col("customerid").isNull(), F.lit(CUSTOMER_NOT_CREATED))
        .when(F.col("room_id").isNull(), F.lit(MISSING_FIELD))
        .otherwise(stay_reason())
    )
    pre = F.coalesce(pre, F.when(F.col("room_hotelid").isNull(), F.lit(ROOM_NOT_FOUND)))
    checked = req.withColumn("pre_reason", pre)
    booked = db.bookings.where(F.col("status") == BOOKED)
    out = _decide(checked, booked, F.lit(True), fold_limit)
    outcomes, new_bookings = _finish_bookings(db, out, extra_cols=("customerid", "customer_reason"))
    new_customers = out.where(F.col("customerid").isNotNull()).select(
        "customerid",
        F.col("guest.firstname").alias("firstname"),
        F.col("guest.lastname").alias("lastname"),
        F.col("guest.address").alias("address"),
        F.lit(as_of).alias("dateofregistration"),
    )
    outcomes = outcomes.select("seq", "customerid", "customer_reason", "accepted", "reason", "bookingid")
    return outcomes, new_customers, new_bookings


def request_outcome_daily_summary(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Per UTC arrival day, booking request outcomes ('accepted' or the reason)."""
    days = distinct_requests(requests.select("seq", utc_day("ts").alias("day")), "day")
    o = outcomes.select("seq", F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.col("reason")).alias("outcome"))
    return o.join(days, "seq").groupBy("day", "outcome").agg(F.count_distinct("seq").alias("requests"))


__all__ = [
    "first_come",
    "admit_booking_requests",
    "admit_renting_requests",
    "register_and_book",
    "check_in_bookings",
    "mark_checked_in",
    "request_outcome_daily_summary",
    "assign_running_ids",
]


# DuckDB statement of the bookings after check-in, used by the tests.
CHECK_IN_BOOKINGS_SQL = """
SELECT DISTINCT b.bookingid, b.roomid, b.hotelid, b.customerid, b.startdate, b.enddate,
       CASE WHEN b.bookingid IN (SELECT booking_id FROM renting_requests WHERE booking_id IS NOT NULL)
            THEN 'CheckedIn' ELSE b.status END AS status
FROM bookings b
"""
