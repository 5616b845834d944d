"""Named jobs over guests and their requests: histories and request checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from innkeep.operators import history, requests
from innkeep.sources.tables import Lodging

# Reference day against which search dates count as past.
AS_OF = dt.date(2026, 7, 1)


def booking_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.booking_history(Lodging(spark, folder))


def renting_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.renting_history(Lodging(spark, folder))


def validate_stay_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.validate_stay_requests(Lodging(spark, folder).feed("booking_requests"))


def validate_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.validate_search_requests(Lodging(spark, folder).feed("search_requests"), AS_OF)


def booking_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    db = Lodging(spark, folder)
    return requests.booking_conflicts(db, db.feed("booking_requests"))


def renting_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    db = Lodging(spark, folder)
    return requests.renting_conflicts(db, db.feed("renting_requests"))


def resolve_request_references(spark: SparkSession, folder: str) -> DataFrame:
    db = Lodging(spark, folder)
    return requests.resolve_request_references(db, db.feed("booking_requests"))
