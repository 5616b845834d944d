"""Clashes found through time bins equal those found by comparing every pair."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from innkeep.operators.requests import booking_conflicts, join_clashing
from innkeep.schema import TABLE_DDL
from innkeep.sources.tables import Lodging

DAY = dt.date(2026, 1, 30)
FAR = [dt.date(1, 1, 1), dt.date(1969, 12, 31), dt.date(9999, 12, 31)]


def some_ranges(rng, n, missing):
    """Short, long and endless ranges made up for the test, some reversed or open."""
    out = []
    for _ in range(n):
        start = DAY + dt.timedelta(days=rng.randint(-90, 90))
        end = start + dt.timedelta(days=rng.choice([-3, 0, 1, 5, 31, 32, 33, 400, 1023, 1024, 3000]))
        pair = rng.choice([(start, end)] * 8 + [(rng.choice(FAR), end), (start, rng.choice(FAR))])
        out.append((rng.choice([None, pair[0]]), pair[1]) if missing and rng.random() < 0.05 else pair)
        if missing and rng.random() < 0.1:
            out[-1] = (out[-1][0], None)
    return out


def test_conflicts_match_every_pair(spark):
    rng = random.Random(3)
    stays = [(i, rng.choice([1, 1, 2, None]), *r) for i, r in enumerate(some_ranges(rng, 150, True))]
    asked = [(i, rng.choice([1, 1, 2, None]), *r) for i, r in enumerate(some_ranges(rng, 150, False))]
    want = {}
    for seq, room, s, e in asked:
        want[seq] = sum(
            room is not None and room == other and a is not None
            and ((a <= e and b is not None and b >= s) or s <= a <= e)
            for _, other, a, b in stays
        )
    bookings = spark.createDataFrame([(i, room, 1, 1, a, b, "Booked") for i, room, a, b in stays], TABLE_DDL["bookings"])
    requests = spark.createDataFrame(
        [(i, room, s.isoformat(), e.isoformat()) for i, room, s, e in asked],
        "seq long, room_id long, start_date string, end_date string",
    )
    got = {r.seq: r.conflicts for r in booking_conflicts(Lodging(spark, None, bookings=bookings.union(bookings)), requests).collect()}
    assert got == want


def test_a_popular_room_spreads_over_its_calendar(spark):
    """No join key holds more than the stays around one month of a room."""
    days = spark.range(2_000).select(F.date_add(F.lit(DAY), F.col("id").cast("int")).alias("day"))
    requests = days.select(F.lit(1).alias("room_id"), F.col("day").alias("start_day"), F.date_add("day", 1).alias("end_day"))
    stays = days.select(F.lit(1).alias("room_id"), F.col("day").alias("startdate"), F.date_add("day", 1).alias("enddate"))
    pairs = join_clashing(requests, stays, "inner")
    assert pairs.groupBy("width", "bin").count().agg(F.max("count")).first()[0] <= 3 * 33
    assert pairs.select("start_day", "startdate").distinct().count() == 3 * 2_000 - 2
