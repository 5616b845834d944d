"""Named streaming jobs: each reads its feed as a stream until the input
available now is consumed, then returns the final result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep.schema import FEED_DDL
from innkeep.session import fresh_folder
from innkeep.sources.sinks import write_table
from innkeep.sources.tables import Lodging
from innkeep.streaming import admission as stream_admission
from innkeep.streaming import windows
from innkeep.streaming.feeds import all_batches, read_feed_stream


def stream_booking_admission(spark: SparkSession, folder: str) -> DataFrame:
    db = Lodging(spark, folder)
    root = fresh_folder(spark, "stream-bookings")
    out = stream_admission.StreamOutput(root)
    q = stream_admission.start_booking_admission(
        db, read_feed_stream(spark, folder, "booking_requests"), out, f"{root}/_checkpoint"
    )
    q.awaitTermination()
    outcomes, bookings = stream_admission.booking_results(spark, db, out)
    write_table(bookings, root, "bookings")
    return outcomes


def stream_renting_admission(spark: SparkSession, folder: str) -> DataFrame:
    db = Lodging(spark, folder)
    root = fresh_folder(spark, "stream-rentings")
    out = stream_admission.StreamOutput(root)
    q = stream_admission.start_renting_admission(
        db, read_feed_stream(spark, folder, "renting_requests"), out, f"{root}/_checkpoint"
    )
    q.awaitTermination()
    outcomes, rentings, bookings = stream_admission.renting_results(spark, db, out)
    write_table(rentings, root, "rentings")
    write_table(bookings, root, "bookings")
    return outcomes


def stream_dedup_booking_requests(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(spark, "stream-dedup")
    requests = read_feed_stream(spark, folder, "booking_requests")
    windows.start_dedup(requests, f"{root}/requests", f"{root}/_checkpoint").awaitTermination()
    return all_batches(spark, f"{root}/requests", FEED_DDL["booking_requests"])


def stream_hourly_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(spark, "stream-hourly")
    requests = read_feed_stream(spark, folder, "booking_requests")
    windows.start_hourly_counts(requests, root, f"{root}/_checkpoint").awaitTermination()
    return windows.total_hourly_counts(spark, root)


def stream_room_demand(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(spark, "stream-demand")
    requests = read_feed_stream(spark, folder, "booking_requests")
    windows.start_room_demand(requests, Lodging(spark, folder).rooms, root, f"{root}/_checkpoint").awaitTermination()
    return windows.total_demand(spark, root)
