"""The split into consistent rows and a quarantine, held against plain Python
that removes rows until nothing changes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from innkeep.operators.constraints import enforce_constraints
from innkeep.operators.integrity import FOREIGN_KEYS, LENGTH_LIMITS, NOT_NULL_EXTRA, STATUS_DOMAINS, VIEWS, integrity_audit
from innkeep.schema import PRIMARY_KEYS, TABLE_DDL, TABLES, table_schema
from innkeep.sources.tables import Lodging

CLEARED = [("bookings", "customerid"), ("rentings", "employeeid")]


def invalid(table: str, row: dict) -> bool:
    if any(row[c] is None for c in PRIMARY_KEYS[table] + NOT_NULL_EXTRA.get(table, [])):
        return True
    if any(row[c] is not None and len(row[c].rstrip(" ")) > n for c, n in LENGTH_LIMITS["canonical"].get(table, {}).items()):
        return True
    if table == "rooms":
        return (row["price"] is not None and row["price"] <= 0) or (row["view"] is not None and row["view"] not in VIEWS)
    domain = STATUS_DOMAINS["canonical"].get(table)
    return domain is not None and row["status"] is not None and row["status"] not in domain


def plain_split(tables: dict[str, list[dict]]) -> dict[tuple[str, tuple], str]:
    """Reason by table and key of every row outside the largest consistent set."""
    key = {t: lambda row, t=t: tuple(row[c] for c in PRIMARY_KEYS[t]) for t in TABLES}
    out = {(t, key[t](row)): "value" for t in TABLES for row in tables[t] if invalid(t, row)}
    first = {}
    for row in sorted(tables["hotels"], key=lambda r: r["hotelid"]):
        if row["managerid"] is not None and first.setdefault(row["managerid"], row["hotelid"]) != row["hotelid"]:
            out["hotels", key["hotels"](row)] = "value"
    while True:
        before = len(out)
        for child, columns, parent, names in FOREIGN_KEYS:
            if (child, columns[0]) in CLEARED:
                continue
            there = {tuple(r[c] for c in names) for r in tables[parent] if (parent, key[parent](r)) not in out}
            for row in tables[child]:
                value = tuple(row[c] for c in columns)
                if None not in value and value not in there:
                    out.setdefault((child, key[child](row)), "parent")
        if len(out) == before:
            return out


def as_text(keys: dict) -> set:
    return {(t, "NULL" if None in key else ":".join(map(str, key)), reason) for (t, key), reason in keys.items()}


def stored(spark, **tables) -> Lodging:
    """Tables made up for a test from dictionaries of the columns that matter."""
    frames = {}
    for name in TABLES:
        schema = table_schema(name)
        rows = [tuple(row.get(c) for c in schema.names) for row in tables.get(name, [])]
        frames[name] = spark.createDataFrame(rows, schema)
    return Lodging(spark, None, **frames)


DAY = dt.date(2026, 7, 1)


@pytest.fixture(scope="module")
def made_up(spark):
    """A hotel and manager who depend on each other, and a chain of losses over five tables."""
    stay = {"startdate": DAY, "enddate": DAY}
    return stored(
        spark,
        hotelchains=[{"chainid": 1, "cname": "A"}, {"chainid": 2, "cname": None}],
        hotels=[
            {"hotelid": 1, "chainid": 1, "managerid": 1},
            {"hotelid": 2, "chainid": 2, "managerid": 2},
            {"hotelid": 3, "chainid": 1, "managerid": 3},
            {"hotelid": 4, "managerid": 4},
            {"hotelid": 5, "managerid": 1},
            {"hotelid": 6, "managerid": 77},
            {"hotelid": 7},
        ],
        employees=[
            {"employeeid": 1, "hotelid": 1},
            {"employeeid": 2, "hotelid": 2},
            {"employeeid": 3, "hotelid": 2},
            {"employeeid": 4, "hotelid": 3},
            {"employeeid": 5, "hotelid": 88},
            {"employeeid": 6},
        ],
        rooms=[{"roomid": 10 * h, "hotelid": h} for h in range(1, 9)] + [{"roomid": 10, "hotelid": 1}, {"roomid": 11, "hotelid": 1, "price": Decimal(-1)}],
        customers=[{"customerid": 1}, {"customerid": 2, "firstname": "x" * 101}],
        bookings=[
            {"bookingid": i, "roomid": room, "hotelid": hotel, "customerid": guest, "status": "Booked", **stay}
            for i, (room, hotel, guest) in enumerate([(10, 1, 1), (10, 1, 2), (10, 1, 3), (40, 4, 1), (10, 4, 1), (11, 1, 1), (10, 1, None)])
        ],
        rentings=[
            {"rentingid": i, "roomid": room, "hotelid": hotel, "customerid": guest, "employeeid": staff, "status": "Active", **stay}
            for i, (room, hotel, guest, staff) in enumerate([(10, 1, 1, 1), (10, 1, 1, 4), (10, 1, 2, 1), (30, 3, 1, 1), (70, 7, None, None)])
        ],
    )


def rows_of(db: Lodging) -> dict[str, list[dict]]:
    return {t: [r.asDict() for r in db.table(t).distinct().collect()] for t in TABLES}


def check_split(db: Lodging) -> tuple[set, Lodging, dict]:
    quarantined, kept, rows = enforce_constraints(db)
    before, found = rows_of(db), {tuple(r) for r in quarantined.collect()}
    expected = plain_split(before)
    assert found == as_text(expected)
    for t in TABLES:
        bad = {key for name, key in expected if name == t}
        key = lambda row: tuple(row[c] for c in PRIMARY_KEYS[t])
        assert {key(r) for r in rows[t].collect()} == bad
        after = {key(r): r.asDict() for r in kept.table(t).collect()}
        assert after.keys() == {key(r) for r in before[t]} - bad
        cleared = dict(CLEARED).get(t)
        for row in before[t]:
            if key(row) in after:
                new = after[key(row)]
                assert {c: v for c, v in new.items() if c != cleared} == {c: v for c, v in row.items() if c != cleared}
                assert cleared is None or new[cleared] in (row[cleared], None)
    assert {r["rule"] for r in integrity_audit(kept).collect()} <= {"duplicate_roomid"}
    return found, kept, rows


def test_cycles_stay_and_losses_pass_on(made_up):
    found, kept, _ = check_split(made_up)
    assert {key for t, key, _ in found if t == "hotels"} == {"2", "3", "4", "5", "6"}
    assert {r["hotelid"]: r["managerid"] for r in kept.hotels.collect()} == {1: 1, 7: None}
    assert {r["bookingid"]: r["customerid"] for r in kept.bookings.collect()} == {0: 1, 1: None, 2: None, 6: None}
    assert {r["rentingid"]: r["employeeid"] for r in kept.rentings.collect()} == {0: 1, 1: None, 4: None}
    assert enforce_constraints(kept)[0].count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_tables_match_plain_python(spark, tables_root, folder):
    check_split(Lodging(spark, f"{tables_root}/{folder}"))


def test_empty_tables(spark):
    quarantined, kept, _ = enforce_constraints(stored(spark))
    assert quarantined.count() == 0 and kept.table("hotels").columns == table_schema("hotels").names
    assert set(TABLE_DDL) == set(TABLES)
