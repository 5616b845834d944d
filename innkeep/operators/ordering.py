"""Arrival-order numbering without a single-partition window.

Requests carry a unique ``seq``.  A global ``row_number`` over seq would pull
every row into one task, and ``monotonically_increasing_id`` leaves gaps, so
both numbering jobs here split the seq axis into fixed-width buckets: a
bucket holds at most ``width`` rows (seq is unique), rows are numbered inside
their bucket, and a small table of per-bucket totals is scanned to offset
each bucket.  Only that per-bucket table is ordered globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 1 << 20


def _bucketed(df: DataFrame, width: int) -> DataFrame:
    return df.withColumn("_bucket", F.floor(F.col("seq") / F.lit(width)))


def number_in_order(df: DataFrame, base, out_col: str, width: int = BUCKET_WIDTH) -> DataFrame:
    """Add ``out_col`` = base + 1, base + 2, ... in ascending ``seq`` order.

    ``base`` is a Column (for instance a scalar subquery of a stored maximum).
    """
    b = _bucketed(df, width)
    totals = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_bucket").orderBy("seq")
    return (
        b.join(offsets, "_bucket")
        .withColumn(out_col, base + F.col("_offset") + F.row_number().over(local))
        .drop("_bucket", "_offset")
    )


def assign_running_ids(df: DataFrame, stored_max, out_col: str, width: int = BUCKET_WIDTH) -> DataFrame:
    """Ids for accepted create requests in ``seq`` order.

    ``df`` holds accepted requests with ``seq`` and ``given`` (a supplied id, or
    NULL for an automatic one).  A supplied id keeps its value and raises the
    running maximum; an automatic one takes the running maximum + 1, where the
    maximum starts at ``stored_max``.  With ``k`` the count of automatic
    requests up to and including row i, the automatic id is
    ``k + greatest(stored_max, max over earlier supplied j of (given_j - k_j))``.
    """
    auto = F.col("given").isNull().cast("long")
    b = _bucketed(df, width)
    local = Window.partitionBy("_bucket").orderBy("seq")
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    earlier = local.rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_k_local", F.sum(auto).over(upto))
    b = b.withColumn("_v_local", F.col("given") - F.col("_k_local"))
    b = b.withColumn("_vmax_before", F.max("_v_local").over(earlier))

    totals = b.groupBy("_bucket").agg(
        F.sum(auto).alias("_autos"), F.max("_v_local").alias("_vmax")
    )
    prior = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_k_offset", F.coalesce(F.sum("_autos").over(prior), F.lit(0)))
    # Max over earlier buckets of (given - global k) = local value - that bucket's offset.
    totals = totals.withColumn("_v_shift", F.col("_vmax") - F.col("_k_offset"))
    totals = totals.select("_bucket", "_k_offset", F.max("_v_shift").over(prior).alias("_v_prior"))

    j = b.join(totals, "_bucket")
    k = F.col("_k_offset") + F.col("_k_local")
    best = F.greatest(
        stored_max,
        F.coalesce(F.col("_v_prior"), stored_max),
        F.coalesce(F.col("_vmax_before") - F.col("_k_offset"), stored_max),
    )
    return j.withColumn(out_col, F.when(F.col("given").isNull(), k + best).otherwise(F.col("given"))).drop(
        "_bucket", "_k_local", "_v_local", "_vmax_before", "_k_offset", "_v_prior"
    )


def running_counts(df: DataFrame, counted: dict[str, F.Column], width: int = BUCKET_WIDTH) -> DataFrame:
    """Add, for each name, how many rows up to and including this one, in ``seq``
    order, meet its condition."""
    upto = Window.partitionBy("_bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    prior = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    b = _bucketed(df, width).withColumns({f"_is_{n}": c.cast("long") for n, c in counted.items()})
    totals = b.groupBy("_bucket").agg(*(F.sum(f"_is_{n}").alias(f"_all_{n}") for n in counted))
    offsets = totals.select("_bucket", *(F.coalesce(F.sum(f"_all_{n}").over(prior), F.lit(0)).alias(f"_before_{n}") for n in counted))
    local = b.withColumns({f"_upto_{n}": F.sum(f"_is_{n}").over(upto) for n in counted})
    return local.join(offsets, "_bucket").select(
        *df.columns, *((F.col(f"_upto_{n}") + F.col(f"_before_{n}")).alias(n) for n in counted)
    )
