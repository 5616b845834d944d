"""Hand-built edge cases: boundaries, NULLs, rule precedence.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from innkeep.functions import parse_day
from innkeep.operators import changes, integrity, lifecycle, reports, stays
from innkeep.operators.requests import clash
from innkeep.schema import TABLE_DDL
from innkeep.sources.tables import Lodging

D = dt.date


def table(spark, name, rows):
    return spark.createDataFrame(rows, TABLE_DDL[name])


def change_rows(spark, rows):
    from innkeep.schema import FEED_DDL

    ts = dt.datetime(2026, 1, 1)
    full = []
    for r in rows:
        base = dict(seq=None, ts=ts, target=None, action=None, customer_id=None, hotel_id=None, room_id=None,
                    employee_id=None, customer=None, hotel=None, room=None, employee=None)
        base.update(r)
        full.append(tuple(base.values()))
    return spark.createDataFrame(full, FEED_DDL["change_requests"])


def test_iso_day_is_the_utc_calendar_day(spark):
    from innkeep.functions import iso_day

    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert df.select(iso_day("t")).first()[0] == "2026-03-01"


def test_parse_day(spark):
    df = spark.createDataFrame([("2025-1-5",), ("2025-02-30",), ("2025-01-05x",), (" 2025-01-05",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_day("s")).collect()]
    assert got == [D(2025, 1, 5), None, None, None, None]


# A stored booking from 10 to 15 June against requested days: (start, end,
# stored status, service conflict, stored-guard conflict).
OVERLAP_CASES = [
    (5, 9, "Booked", False, False),
    (5, 10, "Booked", True, True),
    (11, 14, "Booked", True, True),
    (15, 18, "Booked", True, True),
    (16, 18, "Booked", False, False),
    (8, 20, "Booked", True, False),
    (11, 14, "Cancelled", False, True),
    (11, 14, "CheckedIn", False, True),
]


@pytest.mark.parametrize("s,e,status,service,guard", OVERLAP_CASES)
def test_overlap_rules(spark, s, e, status, service, guard):
    start, end = D(2026, 6, 10), D(2026, 6, 15)
    df = spark.createDataFrame([(start, end, D(2026, 6, s), D(2026, 6, e))], "a date, b date, s date, e date")
    hit = df.select(clash(F.col("a"), F.col("b"), F.col("s"), F.col("e"))).first()[0]
    # The service only counts stored stays whose status is exactly Booked.
    assert (hit and status == "Booked") == service
    bookings = table(spark, "bookings", [(1, 7, 1, 1, start, end, status), (2, 7, 1, 1, D(2026, 6, s), D(2026, 6, e), "Booked")])
    pairs = stays.double_bookings_endpoint(Lodging(spark, None, bookings=bookings)).collect()
    assert (len(pairs) == 1) == guard


def test_customer_ids(spark):
    db = Lodging(spark, None, customers=table(spark, "customers", [(5, "A", "B", "C", None)]))
    guest = ("N", "M", "Addr")
    feed = change_rows(spark, [
        dict(seq=1, target="customer", action="create", customer_id=None, customer=guest),
        dict(seq=2, target="customer", action="create", customer_id=10, customer=guest),
        dict(seq=3, target="customer", action="create", customer_id=None, customer=guest),
        dict(seq=4, target="customer", action="create", customer_id=6, customer=guest),
        dict(seq=5, target="customer", action="create", customer_id=0, customer=guest),
        dict(seq=6, target="customer", action="create", customer_id=None, customer=("N", None, "Addr")),
    ])
    outcomes, new_rows = changes.create_customers(db, feed, D(2026, 7, 1))
    got = {r.seq: (r.accepted, r.reason, r.customerid) for r in outcomes.collect()}
    assert got == {
        1: (True, None, 6), 2: (True, None, 10), 3: (True, None, 11), 4: (False, "duplicate_id", None),
        5: (True, None, 12), 6: (False, "missing_field", None),
    }
    assert {r.dateofregistration for r in new_rows.collect()} == {D(2026, 7, 1)}


def test_capacity_buckets_and_shared_address(spark):
    rooms = table(spark, "rooms", [
        (i, 1, None, "sea", [], [], True, cap, None) for i, cap in enumerate([1, 2, 3, 4, 6, None], start=1)
    ] + [(20, 2, None, "sea", [], [], True, 2, None)])
    hotels = table(spark, "hotels", [
        (1, 1, "1 Main St", "A", 6, None, None, None),
        (2, 1, "1 Main St", "B", 1, None, None, None),
        (3, 1, "9 Other St", "C", 0, None, None, None),
    ])
    rows = reports.room_capacity_report(Lodging(spark, None, rooms=rooms, hotels=hotels)).collect()
    assert [tuple(r) for r in rows] == [("1 Main St", 6, 1, 1, 1, 2), ("1 Main St", 1, 0, 1, 0, 0)]


def test_checkout_boundary(spark):
    as_of = D(2026, 7, 1)
    rentings = table(spark, "rentings", [
        (1, 1, 1, 1, None, D(2026, 6, 20), as_of, "CheckedIn"),
        (2, 1, 1, 1, None, D(2026, 6, 20), as_of - dt.timedelta(days=1), "CheckedIn"),
    ])
    got = {r.rentingid: r.status for r in lifecycle.auto_checkout(rentings, as_of).collect()}
    assert got == {1: "CheckedIn", 2: "CheckedOut"}


def test_room_patches_and_repeated_delete(spark):
    rooms = table(spark, "rooms", [
        (1, 1, Decimal(100), "sea", ["wifi"], ["broken lamp"], True, 2, None),
        (2, 1, Decimal(100), "sea", [], [], True, 2, None),
    ])
    bookings = table(spark, "bookings", [(9, 1, 1, 1, D(2026, 1, 1), D(2026, 1, 3), "Booked")])
    db = Lodging(spark, None, rooms=rooms, bookings=bookings, hotels=table(spark, "hotels", [(1, 1, "x", "h", 2, None, None, None)]))
    feed = change_rows(spark, [
        dict(seq=1, target="room", action="update", room_id=1, room=(None, Decimal(120), None, None, None, None)),
        dict(seq=2, target="room", action="update", room_id=1, room=(None, None, 3, None, None, [])),
        dict(seq=3, target="room", action="update", room_id=2, room=(None, None, None, None, None, None)),
        dict(seq=4, target="room", action="delete", room_id=2),
        dict(seq=5, target="room", action="delete", room_id=2),
    ])
    outcomes, new_rooms = changes.update_rooms(db, feed)
    assert {r.seq: r.accepted for r in outcomes.collect()} == {1: True, 2: True, 3: True}
    r1 = [r for r in new_rooms.collect() if r.roomid == 1][0]
    assert (float(r1.price), r1.capacity, r1.problems, r1.amenities) == (120.0, 3, [], ["wifi"])
    deleted, after = changes.delete_rooms(db, feed)
    assert {r.seq: (r.accepted, r.reason) for r in deleted.collect()} == {4: (True, None), 5: (False, "room_not_found")}
    assert {r.roomid for r in after.collect()} == {1}


def test_cascade_and_set_null(spark):
    customers = table(spark, "customers", [(7, "A", "B", "C", None)])
    bookings = table(spark, "bookings", [(1, 1, 1, 7, D(2026, 1, 1), D(2026, 1, 2), "Booked")])
    rentings = table(spark, "rentings", [(2, 1, 1, 7, None, D(2026, 2, 1), D(2026, 2, 2), "CheckedOut")])
    db = Lodging(spark, None, customers=customers, bookings=bookings, rentings=rentings)
    feed = change_rows(spark, [dict(seq=1, target="customer", action="delete", customer_id=7)])
    removed = {(r.table_name, r.row_key) for r in integrity.delete_cascade(db, feed).collect()}
    assert removed == {("customers", "7"), ("rentings", "2")}
    changed, new_bookings, _ = integrity.delete_set_null(db, feed)
    assert [r.customerid for r in new_bookings.collect()] == [None]
    assert {(r.table_name, r.row_key, r.column_name) for r in changed.collect()} == {("bookings", "1", "customerid")}


FILTER_SETS = [
    dict(capacity=2),
    dict(area="st", hotel_chain="a"),
    dict(area="%a_e%", max_price=250.0),
    dict(view="sea", capacity=3, hotel_category=15),
    dict(hotel_chain="o", view="mountain", max_price=180.5),
]


def test_nightly_report_counts(spark):
    as_of = D(2026, 7, 1)
    bookings = table(spark, "bookings", [
        (1, 1, 10, 7, as_of, D(2026, 7, 3), "Booked"),
        (2, 1, 10, 7, as_of, D(2026, 7, 3), "Cancelled"),
        (3, 1, 10, 7, D(2026, 7, 2), D(2026, 7, 3), "Booked"),
        (4, 1, 10, 7, as_of, D(2026, 7, 2), "Booked"),
    ])
    rentings = table(spark, "rentings", [
        (4, 1, 10, 7, None, D(2026, 6, 1), D(2026, 6, 3), "CheckedIn"),
        (5, 1, 10, 7, None, D(2026, 6, 1), D(2026, 6, 3), "CheckedOut"),
        (6, 1, 10, 7, None, D(2026, 6, 28), as_of, "CheckedIn"),
    ])
    rooms = table(spark, "rooms", [(1, 10, None, "sea", [], [], True, 2, None)])
    db = Lodging(spark, None, bookings=bookings, rentings=rentings, rooms=rooms)
    new, report = lifecycle.nightly_lifecycle(db, as_of)
    assert tuple(report.first()) == (1, 1)
    got = {r.rentingid: (r.status, r.hotelid) for r in new.collect()}
    assert got == {1: ("CheckedIn", 10), 4: ("CheckedOut", 10), 5: ("CheckedOut", 10), 6: ("CheckedIn", 10)}
