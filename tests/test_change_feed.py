"""The whole change feed applied in rounds equals applying it one request at
a time against the changing tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from innkeep.operators import change_feed, customer_feed
from innkeep.schema import TABLE_DDL, feed_schema
from innkeep.sources.tables import Lodging
from tests import sequential
from tests.compare import norm, spark_rows
from tests.test_rewritten_tables import UPDATES

# Table: its key, the kind of request, and the column that each field of a request sets.
COLUMNS = {table: (key, kind, columns) for table, key, kind, columns in UPDATES.values()}


def plain_customers(stored, requests, active, day):
    """Outcomes, and customers by id, of requests answered one at a time."""
    now, out = {r[0]: tuple(r[1:]) for r in stored}, {}
    for seq, action, given, names in requests:
        reason, found = None, given in now
        if action == "create":
            found = bool(given) and found
            reason = "missing_field" if names is None or None in names else "duplicate_id" if found else None
            given = given if reason or given else max(now, default=0) + 1
        elif action == "update" and (given is None or names is None or None in names):
            reason = "missing_field"
        else:
            reason = "customer_not_found" if not found else "has_activity" if given in active else None
        if not reason and action == "delete":
            del now[given]
        elif not reason:
            now[given] = (*names, day if action == "create" else now[given][3])
        out[seq] = (reason is None, reason, given)
    return out, now


def answered(spark, stored, requests, active, day=dt.date(2026, 7, 1)):
    db = Lodging(spark, None, customers=spark.createDataFrame(stored, TABLE_DDL["customers"]))
    rows = [(seq, "customer", action, given, names) for seq, action, given, names in requests]
    feed = spark.createDataFrame(rows, "seq long, target string, action string, customer_id long, customer struct<firstname:string,lastname:string,address:string>")
    keys = spark.createDataFrame([(a,) for a in active], "customerid long")
    outcomes, customers = customer_feed.apply_customer_requests(db, feed, keys, day)
    return {r.seq: (r.accepted, r.reason, r.id) for r in outcomes.collect()}, {r[0]: tuple(r)[1:] for r in customers.collect()}


def test_freed_ids_are_given_again(spark):
    stored = [(i, "a", "b", "c", None) for i in (5, 9)]
    names = ("x", "y", "z")
    got, _ = answered(spark, stored, [(1, "delete", 5, None), (2, "create", 5, names)], [])
    assert got == {1: (True, None, 5), 2: (True, None, 5)}
    got, _ = answered(spark, stored, [(1, "delete", 9, None), (2, "create", None, names)], [])
    assert got == {1: (True, None, 9), 2: (True, None, 6)}


@pytest.mark.parametrize("seed", range(4))
def test_customer_requests_match_plain_python(spark, seed):
    """Made-up requests that often name the highest ids, stored, new and freed ones."""
    rng = random.Random(seed)
    stored = [(i, f"f{i}", "l", "a", dt.date(2020, 1, 1)) for i in rng.sample(range(1, 25), 12 if seed else 0)]
    requests = []
    for seq in range(1, 400):
        action = rng.choice(["create", "create", "update", "delete", "delete"])
        given = rng.choice([None, 0, *[rng.randint(1, 40)] * 6])
        names = rng.choice([None, ("n", None, "a"), *[(f"n{seq}", "l", f"a{seq}")] * 12]) if action != "delete" else None
        requests.append((seq * 3, action, given, names))
    active = rng.sample(range(1, 30), 3)
    day = dt.date(2026, 7, 1)
    assert answered(spark, stored, requests, active) == plain_customers(stored, requests, set(active), day)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_change_feed_matches_sequential(spark, tables_root, size):
    folder = f"{tables_root}/{size}"
    db = Lodging(spark, folder)
    outcomes, new_db = change_feed.apply_change_requests(db, db.feed("change_requests"), dt.date(2026, 7, 1))
    want, customers, hotels, room_rows, employees = sequential.apply_change_feed(folder)
    got = {r.seq: (r.target, r.action, r.accepted, r.reason, r.id) for r in outcomes.collect()}
    assert got == want
    assert {r.customerid for r in new_db.customers.collect()} == customers
    assert {r.hotelid: (r.chainid, r.managerid) for r in new_db.hotels.collect()} == hotels
    assert {(r.roomid, r.hotelid) for r in new_db.rooms.collect()} == room_rows
    assert {r.employeeid: r.hotelid for r in new_db.employees.collect()} == employees

    # Every column: the accepted requests, one after the other.
    requests = [r for r in db.feed("change_requests").orderBy("seq").collect() if want[r.seq][2]]
    for table, (key, kind, columns) in COLUMNS.items():
        rows = [r.asDict() for r in db.table(table).collect()]
        for request in requests:
            target, action, _, _, row_id = want[request.seq]
            if action == "delete" and (target == kind or target == "hotel" and table == "rooms"):
                named = "hotelid" if target == "hotel" else key
                rows = [r for r in rows if r[named] != row_id]
            elif target == kind and action == "create":
                rows.append({key: row_id, "dateofregistration": dt.date(2026, 7, 1), **request.customer.asDict()})
            elif target == kind:
                given = request[kind].asDict() if request[kind] else {}
                for row in (r for r in rows if r[key] == row_id):
                    row.update({column: given[field] for field, column in columns.items() if given.get(field) is not None})
        new = new_db.table(table)
        assert set(spark_rows(new)) == {tuple(norm(r[c]) for c in new.columns) for r in rows}


def test_change_stream_restart_equals_batch(spark, tables_root, tmp_path):
    from innkeep.streaming.change_feed import change_feed_results, start_change_feed
    from innkeep.streaming.feeds import read_feed_stream
    from tests.test_streaming import Landing

    folder = f"{tables_root}/sf0.001"
    db = Lodging(spark, folder)
    landing = str(tmp_path / "landing")
    feed = Landing(folder, landing, "change_requests", 3)
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    feed.deliver(0)
    start_change_feed(db, read_feed_stream(spark, landing, "change_requests", 1), root, ckpt, dt.date(2026, 7, 1)).awaitTermination()
    feed.deliver(1)
    feed.deliver(2)
    feed.redeliver(0, "replay")
    start_change_feed(db, read_feed_stream(spark, landing, "change_requests", 1), root, ckpt, dt.date(2026, 7, 1)).awaitTermination()
    outcomes, tables = change_feed_results(spark, db, root)
    want, customers, hotels, room_rows, employees = sequential.apply_change_feed(folder)
    got = {r.seq: (r.target, r.action, r.accepted, r.reason, r.id) for r in outcomes.collect()}
    assert got == want
    assert {r.customerid for r in tables.customers.collect()} == customers
    assert {(r.roomid, r.hotelid) for r in tables.rooms.collect()} == room_rows
    assert {r.employeeid: r.hotelid for r in tables.employees.collect()} == employees


def test_jobs_do_not_grow_with_the_requests_on_one_row(spark):
    """Made-up requests: new addresses for one hotel, while another keeps an employee as
    manager who is to be deleted."""
    hotels = [(i, 1, None, "name", None, None, None, None) for i in (1, 2)]
    db = Lodging(
        spark, None, hotels=spark.createDataFrame(hotels, TABLE_DDL["hotels"]),
        employees=spark.createDataFrame([{"employeeid": 5, "hotelid": 1}], TABLE_DDL["employees"]),
    )

    def answers(n):
        rows = [("hotel", "update", 1, None, None), ("hotel", "update", 2, None, 5), ("employee", "delete", None, 5, None)] * n
        given = [
            {"seq": seq, "target": target, "action": action, "hotel_id": hotel, "employee_id": employee,
             "hotel": {"manager_id": manager, "address": f"street {seq}"}}
            for seq, (target, action, hotel, employee, manager) in enumerate(rows)
        ]
        spark.sparkContext.setJobGroup(f"feed-{n}", "answer requests")
        feed = spark.createDataFrame(given, feed_schema("change_requests"))
        outcomes, new_db = change_feed.apply_change_requests(db, feed, dt.date(2026, 7, 1))
        assert [r.reason for r in outcomes.orderBy("seq").collect()] == [None, None, "is_manager"] * n
        assert {r.haddress for r in new_db.hotels.collect()} == {f"street {3 * n - 3}", f"street {3 * n - 2}"}
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"feed-{n}"))

    assert answers(8) < 1.5 * answers(2)
