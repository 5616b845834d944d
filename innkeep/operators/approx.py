"""Low-cost statistics over stays and requests.

All three are single grouped aggregations with map-side partial
aggregation: each task keeps a small sketch per group (a HyperLogLog
register set, a quantile summary, a partial count) and only those sketches
are shuffled, so the cost does not depend on how skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions import month_start
from innkeep.sources.tables import Lodging

# Logarithm of the registers of a distinct-count sketch: a relative standard
# error below 1%, far inside a 5% error band.  Small groups are kept as lists of
# hashes, which makes them nearly exact.
SKETCH_BITS = 14
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Rooms drawing at least this share of requests are reported.
HEAVY_SHARE = 0.01


def approx_distinct_guests_by_hotel_month(db: Lodging) -> DataFrame:
    """Estimated distinct guests per stay hotel and month of the start, from
    one sketch per group and a single pass over the stays."""
    stays = db.bookings.select("hotelid", "customerid", "startdate").unionByName(
        db.rentings.select("hotelid", "customerid", "startdate")
    ).where(F.col("customerid").isNotNull())
    guests = F.hll_sketch_estimate(F.hll_sketch_agg("customerid", SKETCH_BITS))
    return stays.groupBy("hotelid", month_start("startdate").alias("month")).agg(
        guests.cast("double").alias("guests_estimate")
    )


def approx_stay_length_quantiles(db: Lodging) -> DataFrame:
    """Median, 90th and 99th percentile of positive stay lengths per chain;
    each value is an actual stay length."""
    length = F.datediff("enddate", "startdate")
    r = db.rentings.select("hotelid", length.alias("length")).where(F.col("length") > 0)
    chains = db.hotels.select("hotelid", "chainid").where(F.col("chainid").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return r.join(chains, "hotelid").groupBy("chainid").agg(q.alias("q")).select(
        "chainid",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_top_requested_rooms(requests: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Rooms drawing at least ``share`` of the distinct requests naming a room.

    Per-room counts are combined map-side before the shuffle, so even a room
    drawing a third of all requests costs one partial count per task; the
    counts reported are therefore exact, which satisfies any error bound.
    """
    r = requests.select("seq", "room_id").where(F.col("room_id").isNotNull()).distinct()
    counts = r.groupBy("room_id").agg(F.count(F.lit(1)).alias("n"))
    total = r.agg(F.count(F.lit(1)).alias("N")).scalar()
    return counts.where(F.col("n") >= total * F.lit(share)).select(
        "room_id", F.col("n").cast("double").alias("requests_estimate"), (F.col("n") / total).alias("share")
    )
