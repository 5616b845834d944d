"""Named jobs for stay analytics and guest identity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from innkeep.operators import approx, identity, models, reassignment, stays
from innkeep.session import fresh_folder
from innkeep.sources.sinks import write_parquet, write_table
from innkeep.sources.tables import Lodging

# Standard reporting period and reference day.
PERIOD_FIRST = dt.date(2026, 7, 1)
PERIOD_LAST = dt.date(2026, 7, 31)
AS_OF = dt.date(2026, 7, 1)
RANKING_YEAR = 2026
# The coming year, for which free rooms are published.
CALENDAR_FIRST = dt.date(2026, 7, 1)
CALENDAR_LAST = dt.date(2027, 6, 30)


def hotel_daily_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return stays.hotel_daily_occupancy(Lodging(spark, folder), PERIOD_FIRST, PERIOD_LAST)


def chain_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return stays.chain_monthly_revenue(Lodging(spark, folder))


def customer_stay_summary(spark: SparkSession, folder: str) -> DataFrame:
    return stays.customer_stay_summary(Lodging(spark, folder))


def employee_renting_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stays.employee_renting_counts(Lodging(spark, folder))


def no_show_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return stays.no_show_bookings(Lodging(spark, folder), AS_OF)


def renting_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return stays.renting_overlaps(Lodging(spark, folder))


def booking_renting_clashes(spark: SparkSession, folder: str) -> DataFrame:
    return stays.booking_renting_clashes(Lodging(spark, folder))


def double_bookings_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return stays.double_bookings_overlap(Lodging(spark, folder))


def double_bookings_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    return stays.double_bookings_endpoint(Lodging(spark, folder))


def top_rooms_by_booked_nights(spark: SparkSession, folder: str) -> DataFrame:
    return stays.top_rooms_by_booked_nights(Lodging(spark, folder), RANKING_YEAR)


def customer_stay_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return stays.customer_stay_sessions(Lodging(spark, folder))


def request_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    return stays.request_lead_times(Lodging(spark, folder).feed("booking_requests"))


def duplicate_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    return identity.duplicate_customer_groups(Lodging(spark, folder))


def linked_customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return identity.linked_customer_clusters(Lodging(spark, folder))


def approx_distinct_guests_by_hotel_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_guests_by_hotel_month(Lodging(spark, folder))


def approx_stay_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_stay_length_quantiles(Lodging(spark, folder))


def approx_top_requested_rooms(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_requested_rooms(Lodging(spark, folder).feed("booking_requests"))


def cancellation_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    return models.cancellation_risk_scores(Lodging(spark, folder), AS_OF)


def daily_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.daily_demand_forecast(Lodging(spark, folder), AS_OF)


def hotel_revpar_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return stays.hotel_revpar_by_month(Lodging(spark, folder))


def room_free_periods(spark: SparkSession, folder: str) -> DataFrame:
    periods = stays.room_free_periods(Lodging(spark, folder), CALENDAR_FIRST, CALENDAR_LAST)
    return write_parquet(periods, fresh_folder(spark, "calendar"), "room_free_periods")


def merge_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    summary, tables, id_map = identity.merge_duplicate_customers(Lodging(spark, folder))
    out = fresh_folder(spark, "merged-customers")
    for name in ("customers", "bookings", "rentings"):
        write_table(tables.table(name), out, name)
    write_parquet(id_map, out, "id_map")
    return write_parquet(summary, out, "summary")


def reassign_double_booked_rooms(spark: SparkSession, folder: str) -> DataFrame:
    moves, bookings = reassignment.reassign_double_booked_rooms(Lodging(spark, folder), AS_OF)
    out = fresh_folder(spark, "reassigned")
    write_table(bookings, out, "bookings")
    result = write_parquet(moves, out, "moves")
    write_parquet(result.where("new_roomid is null").select("bookingid", "roomid"), out, "without_room")
    return result
