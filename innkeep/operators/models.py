"""Predictive jobs: cancellation risk of future bookings and nightly demand.

Features are built with joins and grouped aggregates; the classifier is
Spark ML's distributed logistic regression, so training and scoring scale
with the cluster like any other job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.operators.history import room_by_id
from innkeep.operators.stays import occupied_rooms, occupying_stays
from innkeep.schema import BOOKED, CANCELLED
from innkeep.session import fresh_folder
from innkeep.sources.sinks import write_parquet
from innkeep.sources.tables import Lodging

FEATURES = [
    "nights", "start_month", "start_dow", "price", "capacity", "sea_view", "extendable", "amenities",
    "guest_bookings", "guest_cancel_rate", "hotel_cancel_rate",
]


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def booking_features(db: Lodging, as_of) -> DataFrame:
    """One row per distinct booking with model features and, for bookings
    that started before ``as_of``, the label ``cancelled``.

    Guest and hotel cancellation rates come from past bookings only; a past
    booking's own outcome is left out of its rates.  A status counts as
    cancelled however it is spelled; a missing one does not.
    """
    day = _day(as_of)
    b = db.bookings.distinct()
    cancelled = F.lower(F.trim("status")) == CANCELLED.lower()
    b = b.withColumn("is_past", F.col("startdate") < F.lit(day)).withColumn(
        "label", F.coalesce(cancelled, F.lit(False)).cast("double")
    )
    past = b.where("is_past")
    guest = past.groupBy("customerid").agg(F.count(F.lit(1)).alias("g_n"), F.sum("label").alias("g_c"))
    hotel = past.groupBy("hotelid").agg(F.count(F.lit(1)).alias("h_n"), F.sum("label").alias("h_c"))
    overall = past.agg(F.avg("label").alias("p")).scalar()
    extras = db.rooms.groupBy("roomid").agg(
        F.max(F.size(F.coalesce("amenities", F.array()))).alias("amenities"),
        F.max(F.col("extendable").cast("double")).alias("extendable"),
    )
    # Rooms, guests and hotels grow with the bookings: merged, not copied to every task.
    j = b
    for key, facts in (("roomid", room_by_id(db.rooms)), ("roomid", extras), ("customerid", guest), ("hotelid", hotel)):
        j = j.join(facts.hint("merge"), key, "left")
    own = F.when(F.col("is_past"), F.col("label")).otherwise(F.lit(0.0))
    own_n = F.when(F.col("is_past"), F.lit(1)).otherwise(F.lit(0))
    g_n = F.coalesce(F.col("g_n"), F.lit(0)) - own_n
    g_c = F.coalesce(F.col("g_c"), F.lit(0.0)) - own
    h_n = F.coalesce(F.col("h_n"), F.lit(0)) - own_n
    h_c = F.coalesce(F.col("h_c"), F.lit(0.0)) - own
    # Rates are shrunk toward the overall rate with a prior of ten bookings.
    prior = F.lit(10.0)
    return j.select(
        "bookingid", "roomid", "hotelid", "customerid", "startdate", "status", "is_past", "label",
        F.log1p(F.greatest(F.datediff("enddate", "startdate"), F.lit(0))).alias("nights"),
        F.month("startdate").cast("double").alias("start_month"),
        F.dayofweek("startdate").cast("double").alias("start_dow"),
        F.coalesce(F.col("price").cast("double"), F.lit(0.0)).alias("price"),
        F.coalesce(F.col("capacity").cast("double"), F.lit(0.0)).alias("capacity"),
        (F.col("view") == "sea").cast("double").alias("sea_view"),
        F.coalesce("extendable", F.lit(0.0)).alias("extendable"),
        F.coalesce(F.col("amenities").cast("double"), F.lit(0.0)).alias("amenities"),
        g_n.cast("double").alias("guest_bookings"),
        ((g_c + prior * overall) / (g_n + prior)).alias("guest_cancel_rate"),
        ((h_c + prior * overall) / (h_n + prior)).alias("hotel_cancel_rate"),
    ).na.fill(0.0, subset=FEATURES)


def cancellation_model(train: DataFrame):
    """Fit scaled logistic regression on labelled feature rows."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )
    return pipeline.fit(train)


def cancellation_risk_scores(db: Lodging, as_of) -> DataFrame:
    """Probability of cancellation for every future ``Booked`` booking,
    learned from bookings that started before ``as_of``.

    The features are written once; fitting reads them many times."""
    feats = write_parquet(booking_features(db, as_of), fresh_folder(db.spark, "cancellation-risk"), "features")
    model = cancellation_model(feats.where("is_past"))
    future = feats.where(~F.col("is_past") & (F.col("status") == BOOKED))
    scored = model.transform(future)
    return scored.select(
        "bookingid", "roomid", "hotelid", "customerid", "startdate",
        vector_to_array("probability")[1].alias("cancel_probability"),
    )


def usual_demand(occupied: DataFrame, until: dt.date) -> DataFrame:
    """Average occupied rooms per ``hotelid`` and weekday ``dow`` as ``baseline``,
    from a hotel's first occupied day up to the day before ``until``.

    ``occupied`` has a row per hotel and day with an occupied room; days
    without one count as zero.
    """
    past = occupied.where(F.col("day") < F.lit(until))
    opened = past.groupBy("hotelid").agg(F.min("day").alias("opened"))
    sums = past.groupBy("hotelid", F.dayofweek("day").alias("dow")).agg(F.sum("occupied").alias("total"))
    ahead = F.pmod(F.col("dow") - F.dayofweek("opened"), F.lit(7))
    days = F.floor((F.datediff(F.lit(until), "opened") - 1 - ahead) / 7) + 1
    return sums.join(opened, "hotelid").select("hotelid", "dow", (F.col("total") / days).alias("baseline"))


def _lookup(key: str, value: str):
    """A map of a group's values by key."""
    return F.map_from_entries(F.collect_list(F.struct(key, value)))


def daily_demand_forecast(db: Lodging, as_of, horizon: int = 90) -> DataFrame:
    """Nightly occupied rooms per hotel for the ``horizon`` days from ``as_of``.

    ``on_the_books``: rooms already held on the day by rentings or by
    bookings that are Booked or CheckedIn.  ``baseline``: the average
    occupied rooms on the same weekday over the hotel's whole history.  The
    forecast is the larger of the two, at most the hotel's room count.
    """
    day = _day(as_of)
    last = day + dt.timedelta(days=horizon - 1)
    rooms = db.rooms.select("roomid", "hotelid").distinct()
    sizes = rooms.groupBy("hotelid").agg(F.count(F.lit(1)).alias("rooms"))
    stays = occupying_stays(db).where(F.col("startdate") <= F.lit(last))
    clipped = stays.select("roomid", F.col("startdate").alias("s"), F.least("enddate", F.lit(last)).alias("e"))
    occupied = occupied_rooms(clipped, rooms)
    # A hotel's coming days and weekdays are few: looked up in its own row, they
    # need no join of hotels times days.
    books = occupied.where(F.col("day") >= F.lit(day)).groupBy("hotelid").agg(_lookup("day", "occupied").alias("books"))
    usual = usual_demand(occupied, day).groupBy("hotelid").agg(_lookup("dow", "baseline").alias("usual"))
    ahead = sizes.join(books, "hotelid", "left").join(usual, "hotelid", "left").select(
        "hotelid", "rooms", "books", "usual", F.explode(F.sequence(F.lit(day), F.lit(last))).alias("day")
    )
    out = ahead.select(
        "hotelid", "day", "rooms",
        F.coalesce(F.try_element_at("books", F.col("day")), F.lit(0)).alias("occupied"),
        F.coalesce(F.try_element_at("usual", F.dayofweek("day")), F.lit(0.0)).alias("baseline"),
    )
    forecast = F.least(F.greatest(F.col("occupied").cast("double"), F.col("baseline")), F.col("rooms").cast("double"))
    return out.select(
        "hotelid", "day", "rooms",
        F.col("occupied").cast("bigint").alias("on_the_books"),
        "baseline",
        forecast.alias("forecast_occupied"),
    )


__all__ = ["booking_features", "cancellation_model", "cancellation_risk_scores", "daily_demand_forecast", "usual_demand"]
