"""Named jobs over the inventory: catalog, search, listings and reports.

Each job takes a session and the folder holding the tables and returns the
result DataFrame, using the standard parameters of the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from innkeep.operators import activity, listings, reports, search
from innkeep.sources.tables import Lodging

# Standard stay searched by the availability job.
SEARCH_START = dt.date(2026, 8, 1)
SEARCH_END = dt.date(2026, 8, 14)


def room_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return search.room_catalog(Lodging(spark, folder))


def available_rooms(spark: SparkSession, folder: str) -> DataFrame:
    return search.available_rooms(Lodging(spark, folder), SEARCH_START, SEARCH_END)


def available_rooms_batch(spark: SparkSession, folder: str) -> DataFrame:
    db = Lodging(spark, folder)
    return search.available_rooms_batch(db, db.feed("search_requests"))


def list_chains(spark: SparkSession, folder: str) -> DataFrame:
    return listings.list_chains(Lodging(spark, folder))


def list_hotels(spark: SparkSession, folder: str) -> DataFrame:
    return listings.list_hotels(Lodging(spark, folder))


def list_employees(spark: SparkSession, folder: str) -> DataFrame:
    return listings.list_employees(Lodging(spark, folder))


def room_count(spark: SparkSession, folder: str) -> DataFrame:
    return listings.room_count(Lodging(spark, folder))


def room_labels(spark: SparkSession, folder: str) -> DataFrame:
    return listings.room_labels(Lodging(spark, folder))


def room_capacity_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.room_capacity_report(Lodging(spark, folder))


def room_area_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.room_area_report(Lodging(spark, folder))


def manager_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.manager_conflicts(Lodging(spark, folder))


def hotel_cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hotel_cancellation_rates(Lodging(spark, folder))


def declared_count_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return reports.declared_count_mismatches(Lodging(spark, folder))


def amenity_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.amenity_inventory(Lodging(spark, folder))


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.customer_activity(Lodging(spark, folder))


def room_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.room_activity(Lodging(spark, folder))


def hotel_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.hotel_activity(Lodging(spark, folder))


def employee_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.employee_activity(Lodging(spark, folder))
