"""Batch admission equals deciding the requests one at a time in seq order."""

from __future__ import annotations

import datetime as dt

import pytest

from innkeep.operators import admission
from innkeep.plans import admission as jobs
from innkeep.sources.tables import Lodging
from tests import sequential

SIZES = ["sf0.001", "odd", "sf0.01"]


def _as_dict(df, key="seq"):
    out = {}
    for r in df.collect():
        d = r.asDict()
        k = d.pop(key)
        out[k] = tuple(d.values())
    return out


@pytest.mark.parametrize("size", SIZES)
def test_booking_admission_matches_sequential(spark, tables_root, size):
    folder = f"{tables_root}/{size}"
    got = _as_dict(jobs.admit_booking_requests(spark, folder))
    want = sequential.admit_bookings(folder)
    assert got == want


@pytest.mark.parametrize("size", SIZES)
def test_renting_admission_matches_sequential(spark, tables_root, size):
    folder = f"{tables_root}/{size}"
    got = _as_dict(jobs.admit_renting_requests(spark, folder))
    want = sequential.admit_rentings(folder)
    assert got == want


@pytest.mark.parametrize("size", SIZES)
def test_register_and_book_matches_sequential(spark, tables_root, size):
    folder = f"{tables_root}/{size}"
    got = _as_dict(jobs.register_and_book(spark, folder))
    want = sequential.register_and_book(folder)
    assert got == want


def _requests(spark, rows):
    schema = (
        "seq bigint, ts timestamp, room_id bigint, customer_id bigint, start_date string, "
        "end_date string, guest struct<firstname:string,lastname:string,address:string>"
    )
    ts = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(s, ts, r, c, a, b, None) for s, r, c, a, b in rows], schema)


def test_chain_of_overlaps_accepts_alternate_requests(spark):
    db = Lodging(
        spark,
        None,
        rooms=spark.createDataFrame(
            [(1, 10, None, "sea", [], [], True, 2, None)], Lodging(spark).rooms.schema
        ),
        customers=spark.createDataFrame([(7, "A", "B", "C", None)], Lodging(spark).customers.schema),
    )
    reqs = _requests(
        spark,
        [
            (1, 1, 7, "2026-06-01", "2026-06-05"),
            (2, 1, 7, "2026-06-04", "2026-06-09"),
            (3, 1, 7, "2026-06-08", "2026-06-12"),
            (4, 1, 7, "2026-6-12", "2026-06-13"),
            (5, 1, 7, "2026-06-13", "2026-06-13"),
            (6, 2, 7, "2026-06-01", "2026-06-02"),
            (7, 1, 8, "2026-07-01", "2026-07-02"),
            (7, 1, 8, "2026-07-01", "2026-07-02"),
            (8, None, 7, "2026-07-01", "2026-07-02"),
            (9, 1, 7, "2026-02-30", "2026-07-02"),
        ],
    )
    outcomes, new_rows = admission.admit_booking_requests(db, reqs)
    got = _as_dict(outcomes)
    assert got == {
        1: (True, None, 1),
        2: (False, "room_unavailable", None),
        3: (True, None, 2),
        4: (False, "room_unavailable", None),
        5: (False, "bad_range", None),
        6: (False, "room_not_found", None),
        7: (False, "customer_not_found", None),
        8: (False, "missing_field", None),
        9: (False, "bad_date", None),
    }
    assert sorted(r.hotelid for r in new_rows.collect()) == [10, 10]


def test_many_requests_for_the_same_dates_are_decided_once(spark, monkeypatch):
    """A popular room's work follows its different date ranges, not its requests."""

    def too_many(ranges):
        raise AssertionError("three ranges need no parallel rounds")

    monkeypatch.setattr(admission, "_rounds", too_many)
    june = [(dt.date(2026, 6, a), dt.date(2026, 6, b)) for a, b in ((1, 5), (4, 9), (8, 12))]
    rows = [(seq, 1, *june[seq % 3], seq not in (3, 5)) for seq in range(3, 60)]
    cands = spark.createDataFrame(rows, "seq long, unit long, s date, e date, eligible boolean")
    got = _as_dict(admission.first_come(cands, fold_limit=3))
    # 4 takes the middle range and thereby overlaps both others.
    assert got == {seq: (seq == 4, seq > 4) for seq in range(3, 60)}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_parallel_rounds_path_matches_sequential(spark, tables_root, size):
    """With a fold limit of one candidate, every contended room is decided by
    the parallel rounds instead of the fold."""
    folder = f"{tables_root}/{size}"
    db = Lodging(spark, folder)
    outcomes, _ = admission.admit_booking_requests(db, db.feed("booking_requests"), fold_limit=1)
    assert _as_dict(outcomes) == sequential.admit_bookings(folder)
    outcomes, _, _ = admission.admit_renting_requests(db, db.feed("renting_requests"), fold_limit=1)
    assert _as_dict(outcomes) == sequential.admit_rentings(folder)


@pytest.mark.parametrize("size", ["odd"])
def test_daily_outcome_summary_matches_sequential(spark, tables_root, size):
    import duckdb

    folder = f"{tables_root}/{size}"
    got = {(r.day, r.outcome): r.requests for r in jobs.request_outcome_daily_summary(spark, folder).collect()}
    decided = sequential.admit_bookings(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    days = dict(con.execute(
        f"SELECT DISTINCT seq, CAST(timezone('UTC', ts) AS DATE) FROM '{folder}/booking_requests.parquet'"
    ).fetchall())
    want = {}
    for seq, (acc, reason, _) in decided.items():
        key = (days[seq], "accepted" if acc else reason)
        want[key] = want.get(key, 0) + 1
    assert got == want
