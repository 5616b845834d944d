"""Named jobs applying one kind of change request and writing the new table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from innkeep.operators import changes
from innkeep.session import fresh_folder
from innkeep.sources.sinks import append_rows, write_parquet, write_table
from innkeep.sources.tables import Lodging

# Registration day stamped on created customers.
AS_OF = dt.date(2026, 7, 1)


def _run(spark, folder, label, op, tables):
    db = Lodging(spark, folder)
    result = op(db, db.feed("change_requests"))
    outcomes, new_tables = result[0], result[1:]
    out = fresh_folder(spark, label)
    for name, df in zip(tables, new_tables):
        write_table(df, out, name)
    return write_parquet(outcomes, out, "outcomes")


def create_customers(spark: SparkSession, folder: str) -> DataFrame:
    db = Lodging(spark, folder)
    outcomes, new_rows = changes.create_customers(db, db.feed("change_requests"), AS_OF)
    out = fresh_folder(spark, "create-customers")
    result = write_parquet(outcomes, out, "outcomes")
    write_table(append_rows(db.customers, new_rows, "customers"), out, "customers")
    return result


def update_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "update-customers", changes.update_customers, ["customers"])


def delete_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "delete-customers", changes.delete_customers, ["customers"])


def update_hotels(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "update-hotels", changes.update_hotels, ["hotels"])


def delete_hotels(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "delete-hotels", changes.delete_hotels, ["hotels", "rooms"])


def update_rooms(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "update-rooms", changes.update_rooms, ["rooms"])


def delete_rooms(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "delete-rooms", changes.delete_rooms, ["rooms"])


def update_employees(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "update-employees", changes.update_employees, ["employees"])


def delete_employees(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "delete-employees", changes.delete_employees, ["employees"])


def apply_change_requests(spark: SparkSession, folder: str) -> DataFrame:
    from innkeep.operators.change_feed import apply_change_requests as apply_all

    db = Lodging(spark, folder)
    outcomes, new_db = apply_all(db, db.feed("change_requests"), AS_OF)
    out = fresh_folder(spark, "change-feed")
    result = write_parquet(outcomes, out, "outcomes")
    for name in ("customers", "hotels", "rooms", "employees"):
        write_table(new_db.table(name), out, name)
    return result


def stream_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    from innkeep.streaming.change_feed import change_feed_results, start_change_feed
    from innkeep.streaming.feeds import read_feed_stream

    db = Lodging(spark, folder)
    root = fresh_folder(spark, "change-stream")
    q = start_change_feed(db, read_feed_stream(spark, folder, "change_requests"), root, f"{root}/_checkpoint", AS_OF)
    q.awaitTermination()
    outcomes, _ = change_feed_results(spark, db, root)
    return outcomes
