"""What free periods and merged customers promise, on the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from innkeep.operators import identity, requests, stays
from innkeep.plans.stays import CALENDAR_FIRST, CALENDAR_LAST
from innkeep.sources.tables import Lodging


def test_a_stay_clashes_unless_it_lies_in_one_free_period(spark, tables_root):
    db = Lodging(spark, f"{tables_root}/odd")
    asked = requests.with_days(requests.distinct_requests(db.feed("booking_requests"), "room_id", "start_date", "end_date"))
    inside = (F.col("start_day") >= F.lit(CALENDAR_FIRST)) & (F.col("end_day") <= F.lit(CALENDAR_LAST)) & (F.col("end_day") > F.col("start_day"))
    asked = asked.where(inside).join(db.rooms.select(F.col("roomid").alias("room_id")).distinct(), "room_id")
    clashes = requests.booking_conflicts(db, asked.drop("start_day", "end_day"))
    periods = stays.room_free_periods(db, CALENDAR_FIRST, CALENDAR_LAST)
    within = (F.col("roomid") == F.col("room_id")) & F.col("start_day").between(F.col("free_from"), F.col("free_to"))
    free = asked.join(periods, within & (F.col("end_day") <= F.col("free_to")), "left").join(clashes, "seq")
    counts = {(r["free"], r["clear"]): r["count"] for r in free.groupBy(
        F.col("roomid").isNotNull().alias("free"), (F.col("conflicts") == 0).alias("clear")
    ).count().collect()}
    assert counts.keys() == {(True, True), (False, False)}


def test_merging_loses_no_stay_and_leaves_no_duplicates(spark, tables_root):
    db = Lodging(spark, f"{tables_root}/odd")
    _, tables, id_map = identity.merge_duplicate_customers(db)
    assert id_map.count() > 0
    assert identity.duplicate_customer_groups(tables).count() == 0
    for name, key in (("bookings", "bookingid"), ("rentings", "rentingid")):
        before, after = db.table(name).distinct(), tables.table(name)
        others = [c for c in before.columns if c != "customerid"]
        assert before.select(*others).exceptAll(after.select(*others)).count() == 0
        assert before.count() == after.count()
        assert after.join(id_map.select(F.col("merged_id").alias("customerid")), "customerid").count() == 0
    empty = identity.merge_duplicate_customers(Lodging(spark))
    assert empty[0].count() == 0
