"""Creating, updating and deleting customers in the order of the requests.

A request finds its customer if the table holds the id once all requests before it
have been answered, and a new customer without an id gets the highest id then
present plus one.  That maximum falls again when its customer is deleted, yet
never below the *floor*: the highest stored id that no request can delete.

* Requests that name an id up to the floor do not touch the maximum.  Whether
  they find their customer follows from the last create or delete of that id.
* Requests that name a higher id are answered in order by one small fold over the
  set of higher ids present, kept as ranges.  Customers created without an id
  only reach it as counts between those requests, and get their ids from its
  answers in parallel.

Only customers named by requests are looked at; the rest of the table is copied
once, when the result is written.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.operators.ordering import running_counts
from innkeep.session import cut_lineage
from innkeep.sources.tables import Lodging

NAMES = ("firstname", "lastname", "address")


class _Ranges:
    """A set of whole numbers that grows at its upper end, as ranges in order."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def __contains__(self, value: int) -> bool:
        place = bisect_right(self.starts, value) - 1
        return place >= 0 and self.ends[place] >= value

    def highest(self) -> int:
        return self.ends[-1]

    def extend(self, count: int) -> None:
        """Add the ``count`` numbers after the highest one."""
        self.ends[-1] += count

    def add(self, value: int) -> None:
        if value not in self:
            place = bisect_right(self.starts, value)
            if place and self.ends[place - 1] == value - 1:
                self.ends[place - 1] = value
            else:
                self.starts.insert(place, value)
                self.ends.insert(place, value)

    def remove(self, value: int) -> None:
        place = bisect_right(self.starts, value) - 1
        parts = [(self.starts[place], value - 1), (value + 1, self.ends[place])]
        parts = [(start, end) for start, end in parts if start <= end]
        self.starts[place : place + 1] = [start for start, _ in parts]
        self.ends[place : place + 1] = [end for _, end in parts]


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids present at the start, then requests in order, in; whether each request
    finds its id, and the highest id after it, out.  ``news`` is the number of
    customers without an id before a request."""
    present, given = _Ranges(), 0
    for batch in batches:
        found, highest = [], []
        for action, value, deletable, news in zip(
            *(batch.column(c).to_pylist() for c in ("action", "id", "deletable", "news")), strict=True
        ):
            if news > given:
                present.extend(news - given)
                given = news
            found.append(value in present)
            if action in ("stored", "create"):
                present.add(value)
            elif action == "delete" and deletable and found[-1]:
                present.remove(value)
            highest.append(present.highest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("place"), batch.column("seq"), batch.column("news"), pa.array(found, pa.bool_()), pa.array(highest, pa.int64())],
            names=["place", "seq", "news", "found", "highest"],
        )


def apply_customer_requests(db: Lodging, feed: DataFrame, active: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """``(outcomes, customers)`` after all customer requests of ``feed`` in ``seq``
    order.  ``active`` lists the ids (``customerid``) that ever stayed.  Copies of a
    changed row become one."""
    unnamed = F.col("customer").isNull()
    for name in NAMES:
        unnamed |= F.col(f"customer.{name}").isNull()
    asked = feed.where((F.col("target") == "customer") & F.col("action").isin("create", "update", "delete"))
    asked = asked.select(
        "seq", "action", F.col("customer_id").alias("id"), "customer", ((F.col("action") != "delete") & unnamed).alias("unnamed")
    )
    named = asked.select("id").where("id is not null").distinct()
    known = named.join(db.customers.select(F.col("customerid").alias("id"), F.lit(True).alias("stored")).distinct(), "id", "left")
    known = known.join(active.select(F.col("customerid").alias("id"), F.lit(True).alias("active")).distinct(), "id", "left")
    asked = cut_lineage(asked.join(known.fillna(False, ["stored", "active"]), "id", "left").fillna(False, ["stored", "active"]))

    deletable = asked.where("action = 'delete' and stored and not active").select(F.col("id").alias("customerid")).distinct()
    floor = db.customers.select("customerid").join(deletable, "customerid", "left_anti").agg(F.max("customerid")).first()[0]
    floor = max(floor or 0, 0)

    is_new = (F.col("action") == "create") & ~F.col("unnamed") & (F.col("id").isNull() | (F.col("id") == 0))
    # Requests without effect on which ids are present, or with no id to look up, need no place.
    high = (F.col("id") > floor) & ~F.col("unnamed")
    counted = cut_lineage(running_counts(
        asked.withColumns({"is_new": is_new, "high": F.coalesce(high & ~is_new, F.lit(False))}),
        {"news": F.col("is_new"), "place": F.col("high")},
    ))

    start = deletable.where(F.col("customerid") > floor).select(F.col("customerid").alias("id"))
    start = start.unionByName(asked.sparkSession.createDataFrame([(floor,)], "id long"))
    start = start.select(
        F.lit(0).cast("long").alias("place"), F.lit(None).cast("long").alias("seq"), F.lit("stored").alias("action"), "id",
        F.lit(True).alias("deletable"), F.lit(0).cast("long").alias("news"),
    )
    events = counted.where("high").select("place", "seq", "action", "id", (~F.col("active")).alias("deletable"), "news")
    in_order = start.unionByName(events).repartition(1).sortWithinPartitions("place", "id")
    answers = cut_lineage(in_order.mapInArrow(_answer, "place long, seq long, news long, found boolean, highest long"))
    maxima = answers.groupBy("place").agg(F.max("highest").alias("highest"), F.max("news").alias("_news_then"))
    new_ids = counted.where("is_new").join(maxima, "place").select("seq", (F.col("highest") + F.col("news") - F.col("_news_then")).alias("id"))

    # Ids up to the floor: the last create or delete before a request decides.
    earlier = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    made = F.when((F.col("action") == "create") & ~F.col("unnamed"), True)
    state = F.coalesce(made, F.when((F.col("action") == "delete") & ~F.col("active"), False))
    low = counted.where("id is not null and not is_new and not high").withColumn(
        "found", F.coalesce(F.last(state, ignorenulls=True).over(earlier), F.col("stored"))
    )
    found = low.select("seq", "found").unionByName(answers.where("seq is not null").select("seq", "found"))

    judged = asked.join(found, "seq", "left").join(new_ids.select("seq", F.col("id").alias("new_id")), "seq", "left")
    there = F.coalesce("found", F.lit(False))
    creates = F.col("action") == "create"
    reason = (
        F.when(F.col("unnamed") | (F.col("action") == "update") & F.col("id").isNull(), "missing_field")
        .when(creates & there, "duplicate_id")
        .when(~creates & ~there, "customer_not_found")
        .when(~creates & F.col("active"), "has_activity")
    )
    judged = cut_lineage(judged.select("seq", "action", F.coalesce("new_id", "id").alias("id"), "customer", reason.alias("reason")))
    outcomes = judged.select("seq", F.lit("customer").alias("target"), "action", F.col("reason").isNull().alias("accepted"), "reason", "id")

    done = judged.where("reason is null")
    last = cut_lineage(done.groupBy(F.col("id").alias("customerid")).agg(
        F.max(F.struct("seq", "action", "customer")).alias("last"), F.bool_or(F.col("action") != "update").alias("registered")
    ))
    stored = db.customers.join(last.select("customerid"), "customerid", "left_anti")
    dates = db.customers.join(last.select("customerid"), "customerid", "left_semi").select("customerid", "dateofregistration")
    changed = last.where("last.action <> 'delete'").join(dates.dropDuplicates(["customerid"]), "customerid", "left").select(
        "customerid", *(F.col(f"last.customer.{name}").alias(name) for name in NAMES),
        F.when(F.col("registered"), F.lit(as_of)).otherwise(F.col("dateofregistration")).alias("dateofregistration"),
    )
    return outcomes, stored.select(*changed.columns).unionByName(changed)
