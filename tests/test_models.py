"""Models: held-out calibration of the cancellation model, and the demand
forecast against the occupancy it is built from."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from innkeep.operators import models, stays
from innkeep.sources.tables import Lodging


def _log_loss(rows):
    eps = 1e-9
    return -sum(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps)) for p, y in rows) / len(rows)


@pytest.mark.parametrize("size", ["sf0.01"])
def test_cancellation_model_held_out_log_loss(spark, tables_root, size):
    db = Lodging(spark, f"{tables_root}/{size}")
    feats = models.booking_features(db, dt.date(2026, 7, 1)).where("is_past")
    train = feats.where(F.col("startdate") < F.lit(dt.date(2026, 1, 1)))
    held = feats.where(F.col("startdate") >= F.lit(dt.date(2026, 1, 1)))
    model = models.cancellation_model(train)
    pred = model.transform(held).select(vector_to_array("probability")[1].alias("p"), "label").collect()
    rows = [(r.p, r.label) for r in pred]
    base = sum(r.label for r in train.select("label").collect()) / train.count()
    model_loss = _log_loss(rows)
    base_loss = _log_loss([(base, y) for _, y in rows])
    assert model_loss <= base_loss * 1.01
    mean_p = sum(p for p, _ in rows) / len(rows)
    rate = sum(y for _, y in rows) / len(rows)
    assert abs(mean_p - rate) < 0.03


def test_scores_cover_future_booked(spark, tables_root):
    db = Lodging(spark, f"{tables_root}/sf0.001")
    scores = models.cancellation_risk_scores(db, dt.date(2026, 7, 1))
    n = db.bookings.where("status = 'Booked' AND startdate >= DATE '2026-07-01'").select("bookingid").distinct().count()
    rows = scores.collect()
    assert len(rows) == n
    assert all(0.0 <= r.cancel_probability <= 1.0 for r in rows)


def test_features_copy_no_growing_table(spark, tables_root):
    feats = models.booking_features(Lodging(spark, f"{tables_root}/odd"), dt.date(2026, 7, 1))
    assert "BroadcastExchange" not in feats._jdf.queryExecution().executedPlan().toString()


def test_forecast_books_match_occupancy(spark, tables_root):
    db = Lodging(spark, f"{tables_root}/odd")
    as_of = dt.date(2026, 7, 1)
    fc = models.daily_demand_forecast(db, as_of, horizon=31)
    occ = stays.hotel_daily_occupancy(db, as_of, dt.date(2026, 7, 31))
    got = {(r.hotelid, r.day): (r.on_the_books, r.rooms) for r in fc.collect()}
    want = {(r.hotelid, r.day): (r.occupied, r.rooms) for r in occ.collect()}
    assert got == want
    for r in fc.collect():
        assert r.on_the_books <= r.forecast_occupied <= r.rooms


def test_cancellation_model_learns_a_pattern(spark):
    """Made-up bookings: long stays of guests who cancelled before are cancelled."""
    rng = random.Random(3)
    rows = []
    for _ in range(600):
        row = {name: rng.random() for name in models.FEATURES}
        row["label"] = float(row["nights"] + row["guest_cancel_rate"] > 1.2)
        rows.append(row)
    model = models.cancellation_model(spark.createDataFrame(rows[:400]))
    pred = model.transform(spark.createDataFrame(rows[400:])).select(vector_to_array("probability")[1].alias("p"), "label")
    hits = [(r.p >= 0.5) == (r.label == 1) for r in pred.collect()]
    assert sum(hits) >= 0.9 * len(hits)


def test_usual_demand_averages_over_all_weeks(spark):
    first, until = dt.date(2026, 1, 7), dt.date(2026, 2, 3)
    days = [(1, first, 4), (1, dt.date(2026, 1, 14), 2), (1, dt.date(2026, 1, 13), 8), (1, until, 50)]
    got = models.usual_demand(spark.createDataFrame(days, "hotelid long, day date, occupied long"), until).collect()
    # Four Wednesdays and three Tuesdays from the first day to the last.
    assert {r.dow: r.baseline for r in got} == {4: 6 / 4, 3: pytest.approx(8 / 3)}
