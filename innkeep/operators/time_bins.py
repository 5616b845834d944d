"""Finding stays of a room that share a day with a request, by bins of time.

Joined on the room alone, every request of a popular room meets every stay the
room has ever had, in one task.  Here both sides also carry bins of days, so a
request meets only the stays around its dates and a room's work spreads over
its calendar.

Bins come in a few widths.  A range of days is put into the narrowest bins it
is no longer than, which are two at most, and a pair is looked for in the bins
of its longer side.  A range of centuries therefore makes no more rows than one
of a night.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Widths of bins in days: a month, about three years, all of time.
WIDTHS = (32, 1024, 1 << 22)
BIN = ["by_stay", "width", "bin"]


def _bins(first: Column, last: Column, by_stay: bool, width: Column) -> Column:
    """The one or two bins that hold a day from ``first`` to ``last``, a range
    no longer than ``width``."""
    low, high = (F.floor(F.unix_date(day) / width) for day in (first, last))
    bin_of = lambda number: F.struct(F.lit(by_stay).alias("by_stay"), width.alias("width"), number.alias("bin"))
    return F.when(low == high, F.array(bin_of(low))).otherwise(F.array(bin_of(low), bin_of(high)))


def _width(first: Column, last: Column) -> Column:
    days = F.datediff(last, first)
    return F.when(days < WIDTHS[0], WIDTHS[0]).when(days < WIDTHS[1], WIDTHS[1]).otherwise(WIDTHS[2])


def _spread(df: DataFrame, parts: list[Column]) -> DataFrame:
    bins = parts[0] if len(parts) == 1 else F.flatten(F.array_compact(F.array(*parts)))
    return df.withColumn("_bin", F.explode(bins)).select(*df.columns, *(F.col(f"_bin.{c}").alias(c) for c in BIN))


def near_in_time(requests: DataFrame, stays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with the columns ``BIN``, to be joined on beside the room.

    ``requests`` have ``start_day`` and ``end_day``, both set; ``stays`` have
    ``startdate`` and ``enddate``.  A request and a stay that share a day share
    a bin, two if they lie across a bin's edge, so callers count or test
    distinct ids.  A stay whose end is missing or before its start counts with
    its first day; one without a start shares no day with anything.  The
    requests should be materialised: their widths are looked up first.
    """
    first, last = F.least("start_day", "end_day"), F.greatest("start_day", "end_day")
    own = _width(first, last)
    long_ones = {r["width"] for r in requests.select(own.alias("width")).distinct().collect()} - {WIDTHS[0]}
    asked = _spread(
        requests,
        [F.when(own <= w, _bins(first, last, True, F.lit(w))) for w in WIDTHS]
        + [F.when(own > WIDTHS[0], _bins(first, last, False, own))],
    )
    first, last = F.col("startdate"), F.greatest("startdate", "enddate")
    own = _width(first, last)
    # Stays go into wider bins than their own only if some request is that long.
    stored = _spread(
        stays.where(F.col("startdate").isNotNull()),
        [_bins(first, last, True, own)] + [F.when(own < w, _bins(first, last, False, F.lit(w))) for w in sorted(long_ones)],
    )
    return asked, stored
