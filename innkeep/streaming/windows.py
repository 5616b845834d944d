"""Windowed counts and de-duplication over the booking request stream.

A request can arrive at any time after its client time, so nothing is dropped
for being late: which seqs were seen lies in tables, and each micro-batch looks
up only those in its own seq range.  A batch writes the counts of its new
requests, and readers add them up.  Every batch overwrites its own ``batch=<id>``
folders, so a replayed batch neither loses nor doubles anything.

Hourly counts also go to a sink that takes each window once.  A window is finished
when a client time of ``LATENESS_DAYS`` after its end has been read; later
requests still change the totals, but not that sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from innkeep.functions import parse_day, utc_day
from innkeep.operators.requests import room_hotels
from innkeep.streaming.feeds import all_batches, earlier_batches, unseen, write_batch

LATENESS_DAYS = 3
HOURLY = "window_start timestamp, requests bigint, guest_requests bigint"
DEMAND = "hotelid bigint, day date, requests bigint, valid bigint"


def start_dedup(requests: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Write each distinct request once, in the batch that brings it first."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(unseen(batch, out_path, batch_id).dropDuplicates(["seq"]), out_path, batch_id)

    return _start(requests.writeStream.foreachBatch(write), checkpoint)


def room_demand(requests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per hotel and UTC day of client time: requests naming a stored room, and
    those whose dates parse with the end after the start."""
    hotels = room_hotels(rooms).select(F.col("roomid").alias("room_id"), F.col("room_hotelid").alias("hotelid"))
    s, e = parse_day("start_date"), parse_day("end_date")
    valid = s.isNotNull() & e.isNotNull() & (e > s)
    return requests.join(hotels, "room_id").groupBy("hotelid", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(valid).alias("valid")
    )


def start_room_demand(requests: DataFrame, rooms: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Write the demand of each batch's new requests to ``root/demand`` and
    their seqs to ``root/seen``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch, f"{root}/seen", batch_id).dropDuplicates(["seq"])
        write_batch(room_demand(fresh, rooms), f"{root}/demand", batch_id)
        write_batch(fresh.select("seq"), f"{root}/seen", batch_id)

    return _start(requests.writeStream.foreachBatch(write), checkpoint)


def total_demand(spark: SparkSession, root: str) -> DataFrame:
    """Demand added up over all batches written so far."""
    return all_batches(spark, f"{root}/demand", DEMAND).groupBy("hotelid", "day").agg(
        F.sum("requests").alias("requests"), F.sum("valid").alias("valid")
    )


def hourly_counts(requests: DataFrame) -> DataFrame:
    """Requests and guest requests per UTC hour of client time."""
    return requests.groupBy(F.window("ts", "1 hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("guest").isNotNull()).alias("guest_requests"),
    ).select(F.col("window.start").alias("window_start"), "requests", "guest_requests")


def start_hourly_counts(requests: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Write the counts of each batch's new requests to ``root/counts``, and windows
    that are finished to ``root/finished``, each once."""
    spark = requests.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch, f"{root}/seen", batch_id).dropDuplicates(["seq"])
        write_batch(hourly_counts(fresh), f"{root}/counts", batch_id)
        new = spark.read.schema(HOURLY).parquet(f"{root}/counts/batch={batch_id}")

        # Windows before ``done`` are finished; those before ``done_before`` were so earlier.
        latest = earlier_batches(spark, f"{root}/latest", batch_id, "ts timestamp").agg(F.max("ts").alias("ts"))
        now = latest.unionByName(batch.agg(F.max("ts").alias("ts"))).agg(F.max("ts").alias("ts"))
        write_batch(now, f"{root}/latest", batch_id)
        held = F.unix_micros("ts") - (24 * LATENESS_DAYS + 1) * 3_600_000_000
        start = F.unix_micros("window_start")
        done_before, done = (frame.select(held).first()[0] for frame in (latest, now))
        counts = earlier_batches(spark, f"{root}/counts", batch_id, HOURLY).unionByName(new)
        due = counts.where(start <= F.lit(done))
        if done_before is not None:
            # Of older windows, only those that this batch brings can be missing in the sink.
            late = new.where(start <= F.lit(done_before)).select("window_start")
            due = due.where(start > F.lit(done_before)).unionByName(due.join(late, "window_start", "left_semi"))
        sent = earlier_batches(spark, f"{root}/finished", batch_id, HOURLY).select("window_start")
        write_batch(_added_up(due.join(sent, "window_start", "left_anti")), f"{root}/finished", batch_id)
        write_batch(fresh.select("seq"), f"{root}/seen", batch_id)

    return _start(requests.writeStream.foreachBatch(write), checkpoint)


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start").agg(F.sum("requests").alias("requests"), F.sum("guest_requests").alias("guest_requests"))


def total_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counts of all windows, added up over the batches written so far."""
    return _added_up(all_batches(spark, f"{root}/counts", HOURLY))


def _start(writer, checkpoint: str) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _day_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN TRY_CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
    )


# DuckDB statements of the final results over the whole feed (session time
# zone UTC), used by the tests.
STREAM_DEDUP_BOOKING_REQUESTS_SQL = "SELECT DISTINCT * FROM booking_requests"

STREAM_HOURLY_REQUEST_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, guest IS NOT NULL AS g FROM booking_requests)
SELECT date_trunc('hour', ts) AS window_start,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE g) AS BIGINT) AS guest_requests
FROM r GROUP BY 1
"""

ROOM_DEMAND_SQL = f"""
WITH r AS (SELECT DISTINCT seq, ts, room_id, {_day_sql('start_date')} AS s, {_day_sql('end_date')} AS e
           FROM booking_requests),
h AS (SELECT roomid, min(hotelid) AS hotelid FROM rooms GROUP BY roomid)
SELECT h.hotelid, CAST(timezone('UTC', r.ts) AS DATE) AS day, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE r.s IS NOT NULL AND r.e IS NOT NULL AND r.e > r.s) AS BIGINT) AS valid
FROM r JOIN h ON r.room_id = h.roomid
GROUP BY 1, 2
"""
