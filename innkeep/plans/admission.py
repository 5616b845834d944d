"""Named jobs that decide request batches and write the resulting tables.

Each job writes its outcome table and the new versions of the tables it
changes to a fresh folder under the checkpoint root, then returns the
outcomes read back from what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from innkeep.operators import admission
from innkeep.session import fresh_folder
from innkeep.sources.sinks import append_rows, write_parquet, write_table
from innkeep.sources.tables import Lodging

# Registration day stamped on guests created by a batch.
AS_OF = dt.date(2026, 7, 1)


def admit_booking_requests(spark: SparkSession, folder: str) -> DataFrame:
    db = Lodging(spark, folder)
    outcomes, new_rows = admission.admit_booking_requests(db, db.feed("booking_requests"))
    out = fresh_folder(spark, "admit-bookings")
    write_table(append_rows(db.bookings, new_rows, "bookings"), out, "bookings")
    return write_parquet(outcomes, out, "outcomes")


def admit_renting_requests(spark: SparkSession, folder: str) -> DataFrame:
    db = Lodging(spark, folder)
    outcomes, new_rows, checked_in = admission.admit_renting_requests(db, db.feed("renting_requests"))
    out = fresh_folder(spark, "admit-rentings")
    write_table(append_rows(db.rentings, new_rows, "rentings"), out, "rentings")
    write_table(checked_in, out, "bookings")
    return write_parquet(outcomes, out, "outcomes")


def register_and_book(spark: SparkSession, folder: str) -> DataFrame:
    db = Lodging(spark, folder)
    outcomes, customers, bookings = admission.register_and_book(db, db.feed("booking_requests"), AS_OF)
    out = fresh_folder(spark, "register-and-book")
    result = write_parquet(outcomes, out, "outcomes")
    write_table(append_rows(db.customers, customers, "customers"), out, "customers")
    write_table(append_rows(db.bookings, bookings, "bookings"), out, "bookings")
    return result


def check_in_bookings(spark: SparkSession, folder: str) -> DataFrame:
    db = Lodging(spark, folder)
    return admission.check_in_bookings(db, db.feed("renting_requests"))


def request_outcome_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    db = Lodging(spark, folder)
    requests = db.feed("booking_requests")
    outcomes, _ = admission.admit_booking_requests(db, requests)
    return admission.request_outcome_daily_summary(outcomes, requests)
