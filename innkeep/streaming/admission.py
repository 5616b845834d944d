"""Booking and renting admission over request streams.

A booking can be for any date, so no watermark can ever retire the state an
admission decision needs; the state therefore lives in tables, not in a
state store.  Each micro-batch

1. drops requests whose seq an earlier batch already decided (replays and
   copies delivered twice are decided once);
2. decides the rest with the batch rules against the stored stays and those
   accepted by earlier batches, numbering new ids after the last one given;
3. overwrites its own ``batch=<id>`` folders of outcomes, accepted rows and
   the last id given.

Stays are kept in buckets by room and, within a bucket, in the order of their
dates.  A batch opens only the buckets of its rooms, and there only the parts
around its dates, so what it reads does not grow with the years already past.
The stored table is put into buckets when the stream first starts; later
changes to that table do not reach a stream that has begun.

A batch reads only what earlier batches wrote and replaces only its own
output, so re-running a batch after a failure gives the same result; the
streaming checkpoint records which input files each batch consumed.  Within
a batch requests are ordered by seq; batches are ordered by arrival.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from innkeep.operators import admission
from innkeep.operators.requests import with_days
from innkeep.schema import TABLE_DDL
from innkeep.sources.tables import Lodging, conform
from innkeep.streaming.feeds import all_batches, earlier_batches, path_exists, unseen, write_batch

BOOKING_OUTCOMES = "seq bigint, accepted boolean, reason string, bookingid bigint"
RENTING_OUTCOMES = "seq bigint, accepted boolean, reason string, rentingid bigint"


@dataclass
class StreamOutput:
    """Folders a stream writes: per-batch outcomes and accepted rows."""

    root: str

    @property
    def outcomes(self) -> str:
        return f"{self.root}/outcomes"

    @property
    def added(self) -> str:
        return f"{self.root}/added"

    @property
    def last_ids(self) -> str:
        return f"{self.root}/last_ids"

    @property
    def checkins(self) -> str:
        return f"{self.root}/checkins"


#: Buckets of rooms that stays are kept in.
BUCKETS = 32
#: The batch under which the stays stored before the stream are kept.
STORED = -1


def _bucket(room: str) -> Column:
    return F.pmod(F.xxhash64(room), F.lit(BUCKETS)).cast("int")


def _keep_stays(stays: DataFrame, out: StreamOutput, batch_id: int) -> None:
    """Write stays of one batch by room bucket, replacing an earlier attempt."""
    rows = stays.withColumn("bucket", _bucket("roomid")).repartition("bucket").sortWithinPartitions("bucket", "startdate")
    rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{out.added}/batch={batch_id}")


def _keep_last_id(spark: SparkSession, last_id: int, out: StreamOutput, batch_id: int) -> None:
    write_batch(spark.createDataFrame([(last_id,)], "last_id bigint").coalesce(1), out.last_ids, batch_id)


def _begin(stored: DataFrame, id_col: str, out: StreamOutput) -> None:
    """Put the stored stays into buckets unless an earlier start did so."""
    if not path_exists(stored.sparkSession, f"{out.last_ids}/batch={STORED}/_SUCCESS"):
        _keep_stays(stored, out, STORED)
        _keep_last_id(stored.sparkSession, admission.highest_id(stored, id_col), out, STORED)


def near_stays(requests: DataFrame, out: StreamOutput, batch_id: int, schema: str) -> DataFrame:
    """Stays kept before ``batch_id`` in the buckets of the requested rooms and
    around the requested dates."""
    days = with_days(requests).select(_bucket("room_id").alias("bucket"), "start_day", "end_day")
    asked = days.agg(F.collect_set("bucket").alias("buckets"), F.min("start_day").alias("low"), F.max("end_day").alias("high")).first()
    kept = requests.sparkSession.read.schema(f"{schema}, batch bigint, bucket int").parquet(out.added)
    low, high = F.lit(asked["low"]).cast("date"), F.lit(asked["high"]).cast("date")
    near = (F.col("startdate") <= high) & ((F.col("enddate") >= low) | (F.col("startdate") >= low))
    return kept.where((F.col("batch") < batch_id) & F.col("bucket").isin(asked["buckets"]) & near).drop("batch", "bucket")


def _last_id(spark: SparkSession, out: StreamOutput, batch_id: int) -> int:
    return earlier_batches(spark, out.last_ids, batch_id, "last_id bigint").agg(F.max("last_id")).first()[0]


def added_stays(spark: SparkSession, out: StreamOutput, schema: str) -> DataFrame:
    """The stays accepted by all batches so far."""
    kept = spark.read.schema(f"{schema}, batch bigint, bucket int").parquet(out.added)
    return kept.where(F.col("batch") > STORED).drop("batch", "bucket")


def start_booking_admission(
    db: Lodging, requests: DataFrame, out: StreamOutput, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start deciding a stream of booking requests; see the module notes."""
    spark = db.spark
    _begin(conform(db.bookings, TABLE_DDL["bookings"]), "bookingid", out)

    def decide(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch, out.outcomes, batch_id)
        last_id = _last_id(spark, out, batch_id)
        state = db.replace(bookings=near_stays(fresh, out, batch_id, TABLE_DDL["bookings"]))
        outcomes, new_rows = admission.admit_booking_requests(state, fresh, last_id=last_id)
        write_batch(outcomes, out.outcomes, batch_id)
        _keep_stays(conform(new_rows, TABLE_DDL["bookings"]), out, batch_id)
        _keep_last_id(spark, max(last_id, admission.highest_id(outcomes, "bookingid")), out, batch_id)

    writer = requests.writeStream.foreachBatch(decide).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def booking_results(spark: SparkSession, db: Lodging, out: StreamOutput):
    """``(outcomes, bookings)`` after the batches written so far."""
    outcomes = all_batches(spark, out.outcomes, BOOKING_OUTCOMES)
    added = added_stays(spark, out, TABLE_DDL["bookings"])
    return outcomes, conform(db.bookings, TABLE_DDL["bookings"]).unionByName(added)


def start_renting_admission(
    db: Lodging, requests: DataFrame, out: StreamOutput, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start deciding a stream of renting requests.

    Besides outcomes and accepted rentings, every batch writes the booking
    ids its accepted requests check in; the bookings table is rebuilt from
    them by :func:`renting_results`.
    """
    spark = db.spark
    _begin(conform(db.rentings, TABLE_DDL["rentings"]), "rentingid", out)

    def decide(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch, out.outcomes, batch_id)
        last_id = _last_id(spark, out, batch_id)
        state = db.replace(rentings=near_stays(fresh, out, batch_id, TABLE_DDL["rentings"]))
        outcomes, new_rows, _ = admission.admit_renting_requests(state, fresh, last_id=last_id)
        write_batch(outcomes, out.outcomes, batch_id)
        _keep_stays(conform(new_rows, TABLE_DDL["rentings"]), out, batch_id)
        _keep_last_id(spark, max(last_id, admission.highest_id(outcomes, "rentingid")), out, batch_id)
        named = fresh.join(outcomes.where("accepted").select("seq"), "seq").select("booking_id")
        write_batch(named.where(F.col("booking_id").isNotNull()).distinct(), out.checkins, batch_id)

    writer = requests.writeStream.foreachBatch(decide).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def renting_results(spark: SparkSession, db: Lodging, out: StreamOutput):
    """``(outcomes, rentings, bookings)`` after the batches written so far."""
    outcomes = all_batches(spark, out.outcomes, RENTING_OUTCOMES)
    added = added_stays(spark, out, TABLE_DDL["rentings"])
    checkins = all_batches(spark, out.checkins, "booking_id bigint")
    rentings = conform(db.rentings, TABLE_DDL["rentings"]).unionByName(added)
    bookings = admission.mark_checked_in(db.bookings, checkins)
    return outcomes, rentings, bookings
