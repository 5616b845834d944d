"""Moving double-booked guests to free rooms of the same hotel.

Stays that have begun before the given day cannot move.  Of the others, a booking
keeps its room if no such stay and no booking with a smaller id clashes with it
there; the rest are looked after in the order of their ids.

The rooms of a hotel are cut into blocks of a few hundred, and each block is worked
on by itself: bookings without a room pass over its calendar one by one, and take
their own room or the smallest free one that holds as many guests.  Those left over
go on to the next block of the hotel, until each has seen all of them.  A room that
was taken when a booking came by stays taken, so nobody is left without a room
while one is free.

All hotels, and all blocks of a large hotel, are worked on at once.  A task keeps
only the calendars of one block, whose stays do not overlap; bookings are read in
order and never gathered.

Edge cases: other statuses, reversed or open ends are ignored; copies of a booking
count once; a booking whose room is not stored can only have that room.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.operators.stays import day_cells
from innkeep.schema import BOOKED
from innkeep.session import cut_lineage
from innkeep.sources.tables import Lodging

#: Rooms of a block.
BLOCK_ROOMS = 200

PLACED = "bookingid bigint, new_roomid bigint"


class _Calendar:
    """The stays of one room, which share no day."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def is_free(self, start: int, end: int) -> bool:
        place = bisect_left(self.ends, start)
        return place == len(self.starts) or self.starts[place] > end

    def add(self, start: int, end: int) -> None:
        place = bisect_left(self.ends, start)
        self.starts.insert(place, start)
        self.ends.insert(place, end)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of whole blocks in order (rooms, then stays, then bookings without a
    room) in, the room of each of those bookings out."""
    block, rooms, sizes = None, {}, []
    for batch in batches:
        ids, found = [], []
        for key, kind, capacity, room, booking, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != block:
                block, rooms, sizes = key, {}, []
            if kind == 0:
                rooms[room] = _Calendar()
                sizes.append((capacity, room))
            elif kind == 1:
                rooms[room].add(start, end)
            else:
                own = [(capacity, room)] if room in rooms else []
                fitting = sizes[bisect_left(sizes, (capacity,)) :]
                new = next((r for _, r in own + fitting if rooms[r].is_free(start, end)), None)
                if new is not None:
                    rooms[new].add(start, end)
                ids.append(booking)
                found.append(new)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.int64())], names=["bookingid", "new_roomid"])


def _blocks(db: Lodging, used: DataFrame) -> DataFrame:
    """Every room's hotel, capacity and block, and the number of blocks of its hotel.
    Rooms that are only booked are a block of their own."""
    first = db.rooms.groupBy("roomid").agg(F.min(F.struct("hotelid", F.coalesce("capacity", F.lit(0)).alias("capacity"))).alias("at"))
    rooms = first.select("roomid", F.col("at.hotelid").alias("hotelid"), F.col("at.capacity").alias("capacity"))
    sizes = rooms.groupBy("hotelid").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROOMS).alias("blocks"))
    place = F.row_number().over(Window.partitionBy("hotelid").orderBy("roomid")) - 1
    stored = rooms.withColumn("block", F.floor(place / BLOCK_ROOMS)).join(sizes, "hotelid")
    unknown = used.select("roomid").distinct().join(rooms, "roomid", "left_anti")
    stored = stored.select("roomid", "hotelid", "capacity", "block", "blocks", F.col("hotelid").cast("string").alias("house"))
    return stored.unionByName(unknown.select(
        "roomid", F.lit(None).cast("bigint").alias("hotelid"), F.lit(0).alias("capacity"), F.lit(0).cast("bigint").alias("block"),
        F.lit(1).cast("bigint").alias("blocks"), F.concat(F.lit("room "), "roomid").alias("house"),
    ))


def reassign_double_booked_rooms(db: Lodging, as_of) -> tuple[DataFrame, DataFrame]:
    """``(moves, bookings)``: ``bookingid``, ``roomid`` and ``new_roomid`` (NULL if no
    room is free) of every booking that starts on ``as_of`` or later, and the
    bookings table with moved guests in their new rooms."""
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    valid = (F.col("status") == BOOKED) & (F.col("enddate") >= F.col("startdate")) & (F.col("enddate") >= F.lit(as_of))
    coming = cut_lineage(
        db.bookings.where(valid).select("bookingid", "roomid", "startdate", "enddate").distinct()
        .withColumn("fixed", F.col("startdate") < F.lit(as_of))
    )
    # A booking keeps its room if each of its days there is its own: nobody with a
    # smaller id and nobody who has arrived is in the room.
    nights = coming.withColumn("startdate", F.greatest("startdate", F.lit(as_of)))
    cells = day_cells(nights, "startdate", "enddate", ["roomid", "bookingid", "fixed"])
    owners = cells.groupBy("roomid", "day").agg(F.min("bookingid").alias("bookingid"), F.bool_or("fixed").alias("taken"))
    owned = owners.where("not taken").groupBy("bookingid").agg(F.count(F.lit(1)).alias("_days"))
    days = F.datediff("enddate", "startdate") + 1
    movable = coming.where("not fixed").join(owned, "bookingid", "left")
    movable = cut_lineage(movable.withColumn("keeps", F.coalesce(F.col("_days") == days, F.lit(False))).drop("_days", "fixed"))

    rooms = cut_lineage(_blocks(db, movable))
    fields = ["roomid", "house", "block", "blocks", "capacity"]
    open_ = cut_lineage(movable.where("not keeps").join(rooms.select(*fields), "roomid"))
    # Stays of guests who have arrived may share days with each other; only their union matters.
    busy = owners.where("taken").select("roomid", F.col("day").alias("startdate"), F.col("day").alias("enddate"))
    stays = cut_lineage(
        busy.unionByName(movable.where("keeps").select("roomid", "startdate", "enddate")).join(rooms.select(*fields), "roomid")
    )
    key = F.concat_ws("/", "house", "block")
    calendar = rooms.select(key.alias("key"), F.lit(0).alias("kind"), "capacity", "roomid", F.lit(None).cast("bigint").alias("bookingid"),
                            F.lit(None).cast("date").alias("startdate"), F.lit(None).cast("date").alias("enddate"))
    columns = ["key", "kind", "capacity", "roomid", "bookingid", "startdate", "enddate"]

    placed, step = None, 0
    while not open_.isEmpty():
        here = open_.withColumn("block", (F.col("block") + step) % F.col("blocks")).select(
            key.alias("key"), F.lit(2).alias("kind"), "capacity", "roomid", "bookingid", "startdate", "enddate"
        )
        taken = stays.select(
            key.alias("key"), F.lit(1).alias("kind"), "capacity", "roomid", F.lit(None).cast("bigint").alias("bookingid"), "startdate", "enddate"
        )
        asked = here.select("key").distinct()
        rows = calendar.unionByName(taken).join(asked, "key", "left_semi").unionByName(here).select(*columns)
        in_order = rows.repartition("key").sortWithinPartitions("key", "kind", F.when(F.col("kind") == 0, F.col("capacity")), "bookingid", "roomid")
        in_order = in_order.withColumn("startdate", F.unix_date("startdate")).withColumn("enddate", F.unix_date("enddate"))
        new = cut_lineage(in_order.mapInArrow(_place, PLACED).where("new_roomid is not null"))
        placed = new if placed is None else placed.unionByName(new)
        dates = open_.select("bookingid", "startdate", "enddate")
        stays = cut_lineage(stays.unionByName(
            new.withColumnRenamed("new_roomid", "roomid").join(dates, "bookingid").join(rooms.select(*fields), "roomid")
            .select("roomid", "startdate", "enddate", *fields[1:])
        ))
        step += 1
        open_ = cut_lineage(open_.where(F.col("blocks") > step).join(new, "bookingid", "left_anti"))

    moves = movable.where("keeps").select("bookingid", "roomid", F.col("roomid").alias("new_roomid"))
    if placed is not None:
        moves = moves.unionByName(movable.where("not keeps").join(placed, "bookingid", "left").select("bookingid", "roomid", "new_roomid"))
    moves = cut_lineage(moves)

    moved = moves.where("new_roomid <> roomid").select("bookingid", F.col("new_roomid").alias("_room"))
    moved = moved.join(rooms.select(F.col("roomid").alias("_room"), F.col("hotelid").alias("_hotel")), "_room")
    changed = db.bookings.join(moved, "bookingid", "left").withColumns({
        "roomid": F.coalesce("_room", "roomid"),
        "hotelid": F.when(F.col("_room").isNotNull(), F.col("_hotel")).otherwise(F.col("hotelid")),
    })
    return moves, changed.select(*db.bookings.columns)
