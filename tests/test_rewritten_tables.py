"""Tables rewritten by the change jobs, all columns, against plain Python that
applies the accepted requests one at a time."""

from __future__ import annotations

import datetime as dt

import pytest

from innkeep.operators import changes
from innkeep.sources.tables import Lodging
from tests import sequential
from tests.compare import assert_same, norm, spark_rows

SIZES = ["sf0.001", "odd"]
NAMES = ("firstname", "lastname", "address")
# Table, its key, the kind of request, and the column that each field of a request sets.
UPDATES = {
    "update_customers": ("customers", "customerid", "customer", {n: n for n in NAMES}),
    "update_hotels": ("hotels", "hotelid", "hotel", {
        "address": "haddress", "chain_id": "chainid", "email": "hemail", "manager_id": "managerid",
        "num_of_rooms": "num_of_rooms", "phone": "hphone",
    }),
    "update_rooms": ("rooms", "roomid", "room", {
        "capacity": "capacity", "extendable": "extendable", "hotel_id": "hotelid", "price": "price",
        "problems": "problems", "view": "view",
    }),
    "update_employees": ("employees", "employeeid", "employee", {
        "address": "eaddress", "email": "eemail", "firstname": "efirstname", "hotel_id": "hotelid",
        "lastname": "elastname", "phone": "ephone", "role": "erole", "sin": "ssnsin",
    }),
}
DELETES = {
    "delete_customers": ("customer", "customerid", ["customers"]),
    "delete_hotels": ("hotel", "hotelid", ["hotels", "rooms"]),
    "delete_rooms": ("room", "roomid", ["rooms"]),
    "delete_employees": ("employee", "employeeid", ["employees"]),
}


def _accepted(db, kind, action, outcomes):
    asked = db.feed("change_requests").where(f"target = '{kind}' and action = '{action}'").orderBy("seq").collect()
    return [r for r in asked if outcomes[r.seq][0]]


def _assert_table(got, rows, label):
    assert_same(spark_rows(got), [tuple(norm(r[c]) for c in got.columns) for r in rows], label=label)


@pytest.mark.parametrize("size", SIZES)
@pytest.mark.parametrize("name", UPDATES)
def test_updated_table(spark, tables_root, name, size):
    table, key, kind, columns = UPDATES[name]
    db = Lodging(spark, f"{tables_root}/{size}")
    want = [r.asDict() for r in db.table(table).collect()]
    for request in _accepted(db, kind, "update", getattr(sequential, name)(f"{tables_root}/{size}")):
        given = request[kind].asDict() if request[kind] else {}
        for row in want:
            if row[key] == request[f"{kind}_id"]:
                row.update({column: given[field] for field, column in columns.items() if given.get(field) is not None})
    _assert_table(getattr(changes, name)(db, db.feed("change_requests"))[1], want, name)


@pytest.mark.parametrize("size", SIZES)
@pytest.mark.parametrize("name", DELETES)
def test_table_after_deletes(spark, tables_root, name, size):
    kind, key, tables = DELETES[name]
    db = Lodging(spark, f"{tables_root}/{size}")
    gone = {r[f"{kind}_id"] for r in _accepted(db, kind, "delete", getattr(sequential, name)(f"{tables_root}/{size}"))}
    for table, got in zip(tables, getattr(changes, name)(db, db.feed("change_requests"))[1:], strict=True):
        _assert_table(got, [r for r in db.table(table).collect() if r[key] not in gone], f"{name}: {table}")


@pytest.mark.parametrize("size", SIZES)
def test_created_customers(spark, tables_root, size):
    db, day = Lodging(spark, f"{tables_root}/{size}"), dt.date(2026, 7, 1)
    outcomes = sequential.create_customers(f"{tables_root}/{size}")
    want = [
        {"customerid": outcomes[r.seq][2], "dateofregistration": day, **{n: r.customer[n] for n in NAMES}}
        for r in _accepted(db, "customer", "create", outcomes)
    ]
    _assert_table(changes.create_customers(db, db.feed("change_requests"), day)[1], want, "created")
