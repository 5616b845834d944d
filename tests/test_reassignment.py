"""Moves of double-booked guests: nobody clashes, and nobody is without a room
while one is free."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from innkeep.operators import reassignment
from innkeep.schema import table_schema
from innkeep.sources.tables import Lodging

AS_OF = dt.date(2026, 7, 1)


def check_moves(db: Lodging) -> dict:
    moves, bookings = reassignment.reassign_double_booked_rooms(db, AS_OF)
    new = {r["bookingid"]: r["new_roomid"] for r in moves.collect()}
    rooms = {}
    for r in sorted(db.rooms.collect(), key=lambda r: r["hotelid"]):
        rooms.setdefault(r["roomid"], (r["hotelid"], r["capacity"] or 0))
    valid = {
        r["bookingid"]: r for r in db.bookings.collect() if r["status"] == "Booked" and r["enddate"] and r["enddate"] >= r["startdate"]
    }
    fixed = [r for r in valid.values() if r["startdate"] < AS_OF]
    assert new.keys() == {i for i, r in valid.items() if r["startdate"] >= AS_OF}

    clash = lambda a, b: a["startdate"] <= b["enddate"] and a["enddate"] >= b["startdate"]
    stored, final = {}, {}
    for r in valid.values():
        stored.setdefault(r["roomid"], []).append(r)
        if r["startdate"] < AS_OF or new[r["bookingid"]] is not None:
            final.setdefault(new.get(r["bookingid"], r["roomid"]), []).append(r)
    by_hotel = {}
    for room, (hotel, capacity) in rooms.items():
        by_hotel.setdefault(hotel, []).append((room, capacity))
    for i, room in new.items():
        own = valid[i]
        first = not any(clash(own, o) and (o["startdate"] < AS_OF or o["bookingid"] < i) for o in stored[own["roomid"]] if o["bookingid"] != i)
        hotel, capacity = rooms.get(own["roomid"], (None, 0))
        suitable = {own["roomid"], *(r for r, c in by_hotel.get(hotel, []) if c >= capacity)}
        blocked = lambda r: any(clash(own, o) for o in final.get(r, []) if o["bookingid"] != i)
        if first:
            assert room == own["roomid"]
        if room is None:
            assert all(blocked(r) for r in suitable)
        else:
            assert room in suitable and not blocked(room)
    for r in bookings.collect():
        room = new.get(r["bookingid"])
        if r["bookingid"] in valid and room is not None and room != valid[r["bookingid"]]["roomid"]:
            assert (r["roomid"], r["hotelid"]) == (room, rooms[room][0])
    kept = [c for c in bookings.columns if c not in ("roomid", "hotelid")]
    assert sorted(map(str, bookings.select(*kept).collect())) == sorted(map(str, db.bookings.select(*kept).collect()))
    assert len(fixed) + len(new) == len(valid)
    return new


@pytest.mark.parametrize("block", [2, 200])
def test_moves_within_made_up_hotels(spark, monkeypatch, block):
    monkeypatch.setattr(reassignment, "BLOCK_ROOMS", block)
    rng = random.Random(4)
    rooms = [(10 * h + r, h, None if r == 3 else r) for h in (1, 2, 3) for r in range(1, 7)] + [(11, 5, 9)]
    bookings = []
    for i in range(260):
        start = AS_OF + dt.timedelta(days=rng.randint(-6, 40))
        end = None if i % 50 == 7 else start + dt.timedelta(days=rng.randint(-1, 9))
        room = rng.choice(rooms[:14] + [(99, 1, 0)] * 2 + [(11, 1, 1)] * 5)
        bookings.append((i, room[0], room[1], None, start, end, "Cancelled" if i % 17 == 3 else "Booked"))
    bookings += bookings[:5]
    room_rows = [(r, h, None, None, None, None, None, c, None) for r, h, c in rooms]
    db = Lodging(
        spark, None, rooms=spark.createDataFrame(room_rows, table_schema("rooms")),
        bookings=spark.createDataFrame(bookings, table_schema("bookings")),
    )
    new = check_moves(db)
    assert None in new.values() and len(set(new.values())) > 15


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_moves_within_stored_tables(spark, tables_root, folder):
    assert check_moves(Lodging(spark, f"{tables_root}/{folder}"))


def test_no_bookings(spark):
    moves, bookings = reassignment.reassign_double_booked_rooms(Lodging(spark), AS_OF)
    assert moves.count() == 0 and bookings.count() == 0
