"""Named jobs for the nightly rules, integrity audits and referential actions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from innkeep.operators import constraints, integrity, lifecycle
from innkeep.schema import TABLES
from innkeep.session import fresh_folder
from innkeep.sources.sinks import append_rows, counts_by, write_parquet, write_table
from innkeep.sources.tables import Lodging

# The day the nightly rules run for.
AS_OF = dt.date(2026, 7, 1)


def convert_due_bookings(spark: SparkSession, folder: str) -> DataFrame:
    db = Lodging(spark, folder)
    converted = lifecycle.convert_due_bookings(db, AS_OF)
    out = fresh_folder(spark, "convert-due")
    result = write_parquet(converted, out, "converted")
    added = result.where("outcome = 'added'").drop("outcome")
    write_table(append_rows(db.rentings, added, "rentings"), out, "rentings")
    return result


def auto_checkout(spark: SparkSession, folder: str) -> DataFrame:
    db = Lodging(spark, folder)
    out = fresh_folder(spark, "auto-checkout")
    return write_table(lifecycle.auto_checkout(db.rentings, AS_OF), out, "rentings")


def nightly_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    db = Lodging(spark, folder)
    rentings, report = lifecycle.nightly_lifecycle(db, AS_OF)
    out = fresh_folder(spark, "nightly")
    result = write_table(rentings, out, "rentings")
    write_parquet(report, out, "report")
    return result


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_keys(Lodging(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_foreign_keys(Lodging(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_not_null(Lodging(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_domains(Lodging(spark, folder))


def check_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_lengths(Lodging(spark, folder))


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    violations = integrity.integrity_audit(Lodging(spark, folder))
    out = fresh_folder(spark, "audit")
    result = write_parquet(violations, out, "violations")
    write_parquet(counts_by(result, "table_name", "rule"), out, "summary")
    return result


def enforce_constraints(spark: SparkSession, folder: str) -> DataFrame:
    quarantined, kept, rows = constraints.enforce_constraints(Lodging(spark, folder))
    out = fresh_folder(spark, "constrained")
    for name in TABLES:
        write_table(kept.table(name), f"{out}/kept", name)
        write_parquet(rows[name], f"{out}/quarantine", name)
    return write_parquet(quarantined, out, "quarantined")


def delete_cascade(spark: SparkSession, folder: str) -> DataFrame:
    db = Lodging(spark, folder)
    return integrity.delete_cascade(db, db.feed("change_requests"))


def delete_set_null(spark: SparkSession, folder: str) -> DataFrame:
    db = Lodging(spark, folder)
    changed, bookings, rentings = integrity.delete_set_null(db, db.feed("change_requests"))
    out = fresh_folder(spark, "set-null")
    write_table(bookings, out, "bookings")
    write_table(rentings, out, "rentings")
    return write_parquet(changed, out, "changed")


def delete_blockers(spark: SparkSession, folder: str) -> DataFrame:
    db = Lodging(spark, folder)
    return integrity.delete_blockers(db, db.feed("change_requests"))
