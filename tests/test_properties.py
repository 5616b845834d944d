"""Properties over generated inputs: admission equals one-at-a-time
processing on either execution path, accepted stays never overlap, and the
nightly rules are idempotent.  All rows are generated for the tests."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from innkeep.operators import admission, lifecycle
from innkeep.schema import TABLE_DDL
from innkeep.sources.tables import Lodging

BASE = dt.date(2026, 3, 1)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

request = st.tuples(
    st.sampled_from([1, 2, 3, None]),          # room
    st.sampled_from([7, 8, None]),             # customer (8 is unknown)
    st.integers(0, 30),                        # start offset
    st.integers(-2, 6),                        # length (non-positive is a bad range)
    st.booleans(),                             # valid date text
)


def _model(reqs, stored):
    kept = {}
    out = {}
    next_id = 100
    for seq, (room, cust, off, length, ok) in enumerate(reqs, start=1):
        s, e = BASE + dt.timedelta(days=off), BASE + dt.timedelta(days=off + length)
        if room is None or cust is None:
            r = "missing_field"
        elif not ok:
            r = "bad_date"
        elif e <= s:
            r = "bad_range"
        elif cust != 7:
            r = "customer_not_found"
        elif room == 3:
            r = "room_not_found"
        elif any(a <= e and b >= s for a, b in stored.get(room, []) + kept.get(room, [])):
            r = "room_unavailable"
        else:
            r = None
        if r is None:
            next_id += 1
            kept.setdefault(room, []).append((s, e))
            out[seq] = (True, None, next_id)
        else:
            out[seq] = (False, r, None)
    return out


def _frames(spark, reqs):
    rooms = spark.createDataFrame([(1, 10, None, "sea", [], [], True, 2, None), (2, 10, None, "sea", [], [], True, 2, None)], TABLE_DDL["rooms"])
    customers = spark.createDataFrame([(7, "A", "B", "C", None)], TABLE_DDL["customers"])
    bookings = spark.createDataFrame(
        [(100, 1, 10, 7, BASE + dt.timedelta(days=10), BASE + dt.timedelta(days=12), "Booked")], TABLE_DDL["bookings"]
    )
    rows = []
    for seq, (room, cust, off, length, ok) in enumerate(reqs, start=1):
        s = (BASE + dt.timedelta(days=off)).isoformat()
        e = (BASE + dt.timedelta(days=off + length)).isoformat() if ok else "not-a-date"
        rows.append((seq, dt.datetime(2026, 1, 1), room, cust, s, e, None))
    feed = spark.createDataFrame(
        rows,
        "seq bigint, ts timestamp, room_id bigint, customer_id bigint, start_date string, end_date string, "
        "guest struct<firstname:string,lastname:string,address:string>",
    )
    return Lodging(spark, None, rooms=rooms, customers=customers, bookings=bookings), feed


@SETTINGS
@given(reqs=st.lists(request, min_size=1, max_size=25), fold_limit=st.sampled_from([1, 3, 16384]))
def test_admission_equals_sequential(spark, reqs, fold_limit):
    db, feed = _frames(spark, reqs)
    outcomes, new_rows = admission.admit_booking_requests(db, feed, fold_limit=fold_limit)
    got = {r.seq: (r.accepted, r.reason, r.bookingid) for r in outcomes.collect()}
    stored = {1: [(BASE + dt.timedelta(days=10), BASE + dt.timedelta(days=12))]}
    assert got == _model(reqs, stored)
    accepted = sorted((r.roomid, r.startdate, r.enddate) for r in new_rows.collect())
    for (r1, s1, e1), (r2, s2, e2) in zip(accepted, accepted[1:]):
        assert r1 != r2 or e1 < s2


@SETTINGS
@given(
    stays=st.lists(st.tuples(st.integers(0, 20), st.integers(0, 5), st.sampled_from(["Booked", "Cancelled", "CheckedIn"])),
                   min_size=1, max_size=12),
    day=st.integers(0, 25),
)
def test_nightly_rules_are_idempotent(spark, stays, day):
    as_of = BASE + dt.timedelta(days=day)
    bookings = spark.createDataFrame(
        [(i, 1, 10, 7, BASE + dt.timedelta(days=o), BASE + dt.timedelta(days=o + n), st_) for i, (o, n, st_) in enumerate(stays, start=1)],
        TABLE_DDL["bookings"],
    )
    rooms = spark.createDataFrame([(1, 10, None, "sea", [], [], True, 2, None)], TABLE_DDL["rooms"])
    rentings = spark.createDataFrame([], TABLE_DDL["rentings"])
    db = Lodging(spark, None, bookings=bookings, rooms=rooms, rentings=rentings)
    once, _ = lifecycle.nightly_lifecycle(db, as_of)
    once_rows = sorted(tuple(r) for r in once.collect())
    twice, _ = lifecycle.nightly_lifecycle(db.replace(rentings=spark.createDataFrame(once_rows, TABLE_DDL["rentings"])), as_of)
    assert sorted(tuple(r) for r in twice.collect()) == once_rows
