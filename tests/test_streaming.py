"""Streaming jobs: restart and replay give the batch answer; windowed counts
equal counts over the whole table."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from innkeep.operators import admission
from innkeep.plans import streams
from innkeep.schema import FEED_DDL, TABLE_DDL
from innkeep.sources.tables import Lodging
from innkeep.streaming import admission as stream_admission
from innkeep.streaming import windows
from innkeep.streaming.feeds import all_batches, read_feed_stream
from tests.compare import assert_same, duck, duck_rows, spark_rows


class Landing:
    """A landing folder that receives a feed in seq-ordered parts, one file
    per call, the way files arrive for a streaming job."""

    def __init__(self, src_folder, landing, name, parts):
        self.src = f"{src_folder}/{name}.parquet"
        self.dir = f"{landing}/{name}.parquet"
        os.makedirs(self.dir, exist_ok=True)
        qs = ", ".join(str(i / parts) for i in range(1, parts))
        bounds = duckdb.execute(f"SELECT quantile_disc(seq, [{qs}]) FROM '{self.src}'").fetchone()[0]
        self.edges = [None, *bounds, None]
        self.written = []

    def deliver(self, i):
        lo, hi = self.edges[i], self.edges[i + 1]
        conds = [c for c in (f"seq > {lo}" if lo is not None else "", f"seq <= {hi}" if hi is not None else "") if c]
        path = f"{self.dir}/part-{i}.parquet"
        duckdb.execute(f"COPY (SELECT * FROM '{self.src}' WHERE {' AND '.join(conds) or 'TRUE'} ORDER BY seq) TO '{path}'")
        self.written.append(path)

    def redeliver(self, i, name):
        duckdb.execute(f"COPY (SELECT * FROM '{self.written[i]}') TO '{self.dir}/{name}.parquet'")


def _as_dict(df):
    return {r.seq: (r[1], r[2], r[3]) for r in df.collect()}


def test_popular_room_in_a_stream_is_decided_by_its_dates(spark, tmp_path, monkeypatch):
    """More requests for one room than a fold takes, but for two ranges of dates."""

    def too_many(ranges):
        raise AssertionError("two ranges need no parallel rounds")

    monkeypatch.setattr(admission, "_rounds", too_many)
    empty = Lodging(spark)
    db = Lodging(
        spark,
        None,
        rooms=spark.createDataFrame([(1, 10, None, "sea", [], [], True, 2, None)], empty.rooms.schema),
        customers=spark.createDataFrame([(7, "A", "B", "C", None)], empty.customers.schema),
    )
    guest = "CAST(NULL AS struct<firstname:string,lastname:string,address:string>) AS guest"
    spark.range(1, admission.FOLD_LIMIT + 100).selectExpr(
        "id AS seq", "timestamp'2026-01-01' AS ts", "1L AS room_id", "7L AS customer_id",
        "if(id % 2 = 1, '2026-06-01', '2026-06-04') AS start_date", "if(id % 2 = 1, '2026-06-05', '2026-06-09') AS end_date", guest,
    ).write.parquet(str(tmp_path / "booking_requests.parquet"))
    out = stream_admission.StreamOutput(str(tmp_path / "out"))
    feed = read_feed_stream(spark, str(tmp_path), "booking_requests")
    stream_admission.start_booking_admission(db, feed, out, str(tmp_path / "ckpt")).awaitTermination()
    outcomes, _ = stream_admission.booking_results(spark, db, out)
    assert outcomes.count() == admission.FOLD_LIMIT + 99
    assert [(r.seq, r.bookingid) for r in outcomes.where("accepted").collect()] == [(1, 1)]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_booking_stream_restart_and_replay_equal_batch(spark, tables_root, tmp_path, size):
    folder = f"{tables_root}/{size}"
    landing = str(tmp_path / "landing")
    feed = Landing(folder, landing, "booking_requests", 4)
    db = Lodging(spark, folder)
    out = stream_admission.StreamOutput(str(tmp_path / "out"))
    ckpt = str(tmp_path / "ckpt")

    feed.deliver(0)
    feed.deliver(1)
    q = stream_admission.start_booking_admission(db, read_feed_stream(spark, landing, "booking_requests", 1), out, ckpt)
    q.awaitTermination()
    feed.deliver(2)
    feed.deliver(3)
    # A file already consumed arrives again under a new name.
    feed.redeliver(0, "replay")
    q = stream_admission.start_booking_admission(db, read_feed_stream(spark, landing, "booking_requests", 1), out, ckpt)
    q.awaitTermination()

    outcomes, bookings = stream_admission.booking_results(spark, db, out)
    want, want_new = admission.admit_booking_requests(db, db.feed("booking_requests"))
    assert _as_dict(outcomes) == _as_dict(want)
    assert outcomes.count() == want.count()
    assert bookings.count() == db.bookings.count() + want_new.count()


@pytest.mark.parametrize("size", ["sf0.001"])
def test_renting_stream_restart_equals_batch(spark, tables_root, tmp_path, size):
    folder = f"{tables_root}/{size}"
    landing = str(tmp_path / "landing")
    feed = Landing(folder, landing, "renting_requests", 3)
    db = Lodging(spark, folder)
    out = stream_admission.StreamOutput(str(tmp_path / "out"))
    ckpt = str(tmp_path / "ckpt")
    feed.deliver(0)
    stream_admission.start_renting_admission(db, read_feed_stream(spark, landing, "renting_requests", 1), out, ckpt).awaitTermination()
    feed.deliver(1)
    feed.deliver(2)
    stream_admission.start_renting_admission(db, read_feed_stream(spark, landing, "renting_requests", 1), out, ckpt).awaitTermination()
    outcomes, rentings, bookings = stream_admission.renting_results(spark, db, out)
    want, new_rows, checked_in = admission.admit_renting_requests(db, db.feed("renting_requests"))
    assert _as_dict(outcomes) == _as_dict(want)
    assert sorted(spark_rows(bookings)) == sorted(spark_rows(checked_in))


def test_hourly_counts_equal_whole_table(spark, tables_root):
    folder = f"{tables_root}/odd"
    got = spark_rows(streams.stream_hourly_request_counts(spark, folder))
    want = duck_rows(duck(folder), windows.STREAM_HOURLY_REQUEST_COUNTS_SQL)
    assert_same(got, want, label="hourly")


def test_room_demand_and_dedup(spark, tables_root):
    from innkeep.plans.streams import stream_dedup_booking_requests, stream_room_demand
    from innkeep.streaming.windows import ROOM_DEMAND_SQL

    folder = f"{tables_root}/odd"
    assert_same(spark_rows(stream_room_demand(spark, folder)), duck_rows(duck(folder), ROOM_DEMAND_SQL), label="demand")
    deduped = stream_dedup_booking_requests(spark, folder)
    assert_same(spark_rows(deduped), duck_rows(duck(folder), "SELECT DISTINCT * FROM booking_requests"), label="dedup")


def test_finished_hourly_windows_are_final_and_appended_once(spark, tables_root, tmp_path):
    folder = f"{tables_root}/sf0.001"
    landing = str(tmp_path / "landing")
    feed = Landing(folder, landing, "booking_requests", 4)
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i in range(4):
        feed.deliver(i)
    windows.start_hourly_counts(read_feed_stream(spark, landing, "booking_requests", 1), root, ckpt).awaitTermination()
    finished = spark.read.parquet(f"{root}/finished").drop("batch")
    rows = spark_rows(finished)
    assert len(rows) == len({r[0] for r in rows})
    whole = {r[0]: r for r in duck_rows(duck(folder), windows.STREAM_HOURLY_REQUEST_COUNTS_SQL)}
    assert rows and all(whole[r[0]] == r for r in rows)


@pytest.fixture
def late_feed(tables_root, tmp_path):
    """A feed in which some requests arrive ten days after their client time
    (made up for the test), delivered in parts; with its whole-table view."""
    folder = f"{tables_root}/sf0.001"
    late = tmp_path / "late"
    late.mkdir()
    con = duck(folder)
    con.execute(
        f"COPY (SELECT * REPLACE (CASE WHEN seq % 20 = 0 THEN ts - INTERVAL 10 DAY ELSE ts END AS ts) "
        f"FROM booking_requests) TO '{late}/booking_requests.parquet'"
    )
    con.execute(f"CREATE OR REPLACE VIEW booking_requests AS SELECT * FROM '{late}/booking_requests.parquet'")
    return Landing(str(late), str(tmp_path / "landing"), "booking_requests", 3), con


def _deliver_with_restart(feed, start):
    feed.deliver(0)
    start().awaitTermination()
    feed.deliver(1)
    feed.redeliver(0, "replay")
    feed.deliver(2)
    start().awaitTermination()


def test_dedup_keeps_late_requests_over_restart_and_redelivery(spark, late_feed, tmp_path):
    feed, con = late_feed
    out, ckpt, landing = str(tmp_path / "out"), str(tmp_path / "ckpt"), str(tmp_path / "landing")
    _deliver_with_restart(
        feed, lambda: windows.start_dedup(read_feed_stream(spark, landing, "booking_requests", 1), out, ckpt)
    )
    got = spark_rows(all_batches(spark, out, FEED_DDL["booking_requests"]))
    assert_same(got, duck_rows(con, windows.STREAM_DEDUP_BOOKING_REQUESTS_SQL), label="dedup")


def test_room_demand_counts_late_requests_over_restart_and_redelivery(spark, tables_root, late_feed, tmp_path):
    feed, con = late_feed
    out, ckpt, landing = str(tmp_path / "out"), str(tmp_path / "ckpt"), str(tmp_path / "landing")
    rooms = Lodging(spark, f"{tables_root}/sf0.001").rooms
    _deliver_with_restart(
        feed, lambda: windows.start_room_demand(read_feed_stream(spark, landing, "booking_requests", 1), rooms, out, ckpt)
    )
    assert_same(spark_rows(windows.total_demand(spark, out)), duck_rows(con, windows.ROOM_DEMAND_SQL), label="demand")


def test_hourly_counts_keep_late_requests_over_restart_and_redelivery(spark, late_feed, tmp_path):
    feed, con = late_feed
    out, ckpt, landing = str(tmp_path / "out"), str(tmp_path / "ckpt"), str(tmp_path / "landing")
    _deliver_with_restart(
        feed, lambda: windows.start_hourly_counts(read_feed_stream(spark, landing, "booking_requests", 1), out, ckpt)
    )
    whole = duck_rows(con, windows.STREAM_HOURLY_REQUEST_COUNTS_SQL)
    assert_same(spark_rows(windows.total_hourly_counts(spark, out)), whole, label="hourly")
    sent = [r[0] for r in spark_rows(spark.read.parquet(f"{out}/finished"))]
    [(latest,)] = duck_rows(con, "SELECT max(ts) - INTERVAL 73 HOUR FROM booking_requests")
    assert sorted(sent) == sorted(r[0] for r in whole if r[0] <= latest)


def test_days_are_utc_whatever_the_session_time_zone(spark, tables_root):
    from innkeep.operators.stays import REQUEST_LEAD_TIMES_SQL
    from innkeep.plans import stays as stay_jobs
    from innkeep.plans.streams import stream_room_demand
    from innkeep.streaming.windows import ROOM_DEMAND_SQL

    folder = f"{tables_root}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        demand = spark_rows(stream_room_demand(spark, folder))
        lead = spark_rows(stay_jobs.request_lead_times(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same(demand, duck_rows(duck(folder), ROOM_DEMAND_SQL), label="demand")
    assert_same(lead, duck_rows(duck(folder), REQUEST_LEAD_TIMES_SQL), label="lead")


def test_a_batch_opens_only_the_stays_around_its_rooms_and_dates(spark, tmp_path):
    """Ten years of made-up stays; one request looks at a sliver of them."""
    ids = spark.range(20_000)
    start = F.date_add(F.lit("2016-01-01").cast("date"), (F.col("id") / 200 * 36).cast("int"))
    stays = ids.select(
        F.col("id").alias("bookingid"), (F.col("id") % 200).alias("roomid"), F.lit(1).cast("long").alias("hotelid"),
        F.lit(1).cast("long").alias("customerid"), start.alias("startdate"), F.date_add(start, 2).alias("enddate"), F.lit("Booked").alias("status"),
    )
    out = stream_admission.StreamOutput(str(tmp_path / "out"))
    stream_admission._begin(stays, "bookingid", out)
    request = spark.createDataFrame([(7, "2025-09-01", "2025-11-30")], "room_id long, start_date string, end_date string")
    near = stream_admission.near_stays(request, out, 0, TABLE_DDL["bookings"])
    wanted = stays.where("roomid = 7 and startdate <= '2025-11-30' and enddate >= '2025-09-01'")
    assert wanted.count() > 0 and wanted.exceptAll(near.select(*wanted.columns)).isEmpty()
    assert near.select("roomid").distinct().count() < 200 / 8
    assert near.agg(F.min("enddate")).first()[0].isoformat() >= "2025-09-01"
    assert stream_admission._last_id(spark, out, 0) == 19_999
