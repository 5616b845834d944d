"""Applying the whole change feed in seq order, every target together.

Each request is judged by the rule of its own kind (see
:mod:`innkeep.operators.changes`) against the tables as changed by all
earlier accepted requests: a deleted row is not found later, a created
customer can be updated later, a manager freed by one hotel can be taken by
another, a hotel delete takes the rooms then in that hotel with it.

Few requests can change what a later one is told.  Rooms, hotels and employees
that had stays are never deleted or moved, and new prices or addresses matter to
no rule.  What is left, the *decisive* requests, are deletes, moves of rooms and
employees, and new managers.  They are answered by repeated judging:

* All are taken to be accepted at first.
* Each is judged against the tables as the accepted ones before it would leave
  them: running counts over the requests on one row, and over those that name an
  employee as manager or a hotel as workplace.
* This is repeated with the new answers until none changes.

Each pass settles at least the earliest request that was still wrong, and all that
depend on settled ones only, so the end is what answering one by one gives.  The
number of passes follows the longest chain of requests that really turn each
other's answers, not the number of requests on one row.  All other requests are
then judged in a single pass, and each table is written once.

Customers have nothing to do with the other three tables and are dealt with
by :mod:`innkeep.operators.customer_feed`.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.operators import changes
from innkeep.operators.activity import active_hotels, renting_staff, stay_keys
from innkeep.operators.customer_feed import apply_customer_requests
from innkeep.session import cut_lineage, cut_lineage_all
from innkeep.sources.tables import Lodging

KINDS = [
    ("customer", "create"), ("customer", "update"), ("customer", "delete"),
    ("hotel", "update"), ("hotel", "delete"),
    ("room", "update"), ("room", "delete"),
    ("employee", "update"), ("employee", "delete"),
]
UNSUPPORTED = "unsupported"
OUTCOME_DDL = "seq bigint, target string, action string, accepted boolean, reason string, id bigint"


def _kind(target: str, action: str) -> F.Column:
    return (F.col("target") == target) & (F.col("action") == action)


# Key column of each table that requests other than those on customers change.
KEYS = {"hotel": "hotelid", "room": "roomid", "employee": "employeeid"}


def _deletes() -> F.Column:
    return F.col("action") == "delete"


def _alters() -> F.Column:
    """Requests that delete a row or point it to another one."""
    return _deletes() | F.col("value").isNotNull()


def _known(db: Lodging) -> DataFrame:
    """``target, id, active`` of every stored row: whether it ever had a stay, which
    no request alters."""

    def ids(tables: dict[str, DataFrame]) -> DataFrame:
        parts = [t.select(F.lit(target).alias("target"), F.col(t.columns[0]).alias("id")) for target, t in tables.items()]
        return functools.reduce(DataFrame.unionByName, parts).where("id is not null").distinct()

    stored = ids({target: db.table(f"{target}s").select(key) for target, key in KEYS.items()})
    used = ids({"hotel": active_hotels(db), "room": stay_keys(db, "roomid"), "employee": renting_staff(db)})
    return stored.join(used.withColumn("active", F.lit(True)), ["target", "id"], "left").fillna(False, ["active"])


def _requests(db: Lodging, feed: DataFrame, known: DataFrame) -> DataFrame:
    """Requests with what the stored tables say about them.

    ``id`` is the row asked for and ``value`` the row it is to point to: a hotel's
    manager, the hotel of a room or employee.  ``stored`` and ``active`` are about
    ``id``, ``value_stored`` about ``value``.  ``guarded`` requests need a row
    without stays.
    """
    hotel, room = F.col("target") == "hotel", F.col("target") == "room"
    value = F.when(hotel, F.col("hotel.manager_id")).when(room, F.col("room.hotel_id")).otherwise(F.col("employee.hotel_id"))
    rows = feed.select(
        "seq", "target", "action",
        F.when(hotel, F.col("hotel_id")).when(room, F.col("room_id")).otherwise(F.col("employee_id")).alias("id"),
        F.when(~_deletes(), value).alias("value"),
        F.when(hotel & ~_deletes(), F.col("hotel.chain_id")).alias("chainid"),
        F.when(hotel, "employee").otherwise("hotel").alias("value_target"),
    )
    chains = db.hotelchains.select("chainid", F.lit(True).alias("chain_stored")).distinct()
    values = known.select(F.col("target").alias("value_target"), F.col("id").alias("value"), F.lit(True).alias("value_stored"))
    rows = rows.join(known.withColumn("stored", F.lit(True)), ["target", "id"], "left")
    rows = rows.join(values, ["value_target", "value"], "left").join(chains, "chainid", "left")
    rows = rows.fillna(False, ["stored", "active", "value_stored", "chain_stored"])
    guarded = F.when(hotel & ~_deletes(), F.col("chainid").isNotNull()).otherwise(_alters())
    return rows.withColumns({"guarded": guarded, "no_chain": F.col("chainid").isNotNull() & ~F.col("chain_stored")}).drop(
        "chainid", "chain_stored"
    )


def _questions(rows: DataFrame) -> DataFrame:
    """Which rows of ``target``, other than ``holder``, point to ``value`` when a
    request is answered: hotels to a manager, employees to their hotel."""
    claims = F.col("value_target") == "employee"
    staff = claims & _deletes()
    return rows.where((F.col("target") != "room") & _alters() & ~(staff & F.col("active"))).select(
        F.when(staff, "employee").otherwise("hotel").alias("target"),
        F.when(claims & ~_deletes(), F.col("value")).otherwise(F.col("id")).alias("value"),
        F.when(claims & ~_deletes(), F.col("id")).alias("holder"),
        F.col("seq").alias("at"), F.lit(0).alias("n"), "seq",
    )


def _pointers(db: Lodging, rows: DataFrame) -> DataFrame:
    """``target, id, value``: stored managers and workplaces that requests ask for."""
    stored = db.hotels.select(F.lit("hotel").alias("target"), F.col("hotelid").alias("id"), F.col("managerid").alias("value"))
    staff = db.employees.select(F.lit("employee").alias("target"), F.col("employeeid").alias("id"), F.col("hotelid").alias("value"))
    return stored.unionByName(staff).join(_questions(rows), ["target", "value"], "left_semi").distinct()


def _others_pointing(rows: DataFrame, pointers: DataFrame) -> DataFrame:
    """``seq, others``: the answers to :func:`_questions`."""
    ends = rows.where(F.col("accepted") & _alters()).groupBy("target", "id").agg(F.min("seq").alias("until"))
    held = pointers.join(ends, ["target", "id"], "left").withColumn("seq", F.lit(None).cast("long"))
    held = held.unionByName(
        rows.where("accepted and value is not null and target <> 'room'").select("target", "id", "value", "seq", "until")
    )
    # A pointer counts from its request, or from the start, until the next one of its row.
    starts = held.select("target", "value", F.col("id").alias("holder"), F.col("seq").alias("at"), F.lit(1).alias("n"))
    stops = held.where("until is not null").select(
        "target", "value", F.col("id").alias("holder"), F.col("until").alias("at"), F.lit(-1).alias("n")
    )
    events = starts.unionByName(stops).withColumn("seq", F.lit(None).cast("long")).unionByName(_questions(rows))

    def now(*keys: str) -> F.Column:
        # A question comes before what its own request changes.
        order = Window.partitionBy(*keys).orderBy("at", F.col("seq").isNull())
        return F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0))

    counted = events.withColumn("others", now("target", "value") - now("target", "value", "holder"))
    return counted.where("seq is not null").select("seq", "others")


def _judge(rows: DataFrame, pointers: DataFrame, homes: DataFrame) -> DataFrame:
    """``rows`` with the ``reason`` to refuse each, if of those before it the ones
    marked ``accepted`` were.  ``homes`` has the stored hotels of rooms."""
    row = Window.partitionBy("target", "id")
    before = row.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    after = row.orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumns({
        "deleted": F.coalesce(F.bool_or(F.col("accepted") & _deletes()).over(before), F.lit(False)),
        "moved_to": F.last(F.when(F.col("accepted") & (F.col("target") == "room"), F.col("value")), ignorenulls=True).over(before),
        "until": F.min(F.when(F.col("accepted") & _alters(), F.col("seq"))).over(after),
    })
    gone = rows.where(F.col("accepted") & _deletes()).groupBy("target", "id").agg(F.min("seq").alias("gone_at"))
    closed = gone.where("target = 'hotel'").select(F.col("id").alias("moved_to"), F.col("gone_at").alias("closed_at"))
    # A room that was never moved goes with the last of its stored hotels.
    lost = homes.join(closed.withColumnRenamed("moved_to", "hotelid"), "hotelid", "left").groupBy(F.col("roomid").alias("id")).agg(
        F.when(F.count("closed_at") == F.count(F.lit(1)), F.max("closed_at")).alias("lost_at")
    )
    values = gone.select(F.col("target").alias("value_target"), F.col("id").alias("value"), F.col("gone_at").alias("value_gone_at"))
    seen = (
        seen.join(_others_pointing(seen, pointers), "seq", "left")
        .join(values, ["value_target", "value"], "left")
        .join(closed, "moved_to", "left")
        .join(lost.withColumn("target", F.lit("room")).where("lost_at is not null"), ["target", "id"], "left")
    )

    def earlier(at: F.Column) -> F.Column:
        return F.coalesce(at < F.col("seq"), F.lit(False))

    closed_at = F.when(F.col("moved_to").isNull(), F.col("lost_at")).otherwise(F.col("closed_at"))
    no_value = F.col("value").isNotNull() & (~F.col("value_stored") | earlier(F.col("value_gone_at")))
    pointed_to = F.coalesce(F.col("others") > 0, F.lit(False))
    reason = (
        F.when(F.col("deleted") | earlier(closed_at), F.concat("target", F.lit("_not_found")))
        .when(F.col("no_chain"), "chain_not_found")
        .when(no_value, F.concat("value_target", F.lit("_not_found")))
        .when(pointed_to & (F.col("target") == "employee"), changes.IS_MANAGER)
        .when(F.col("guarded") & F.col("active"), changes.HAS_ACTIVITY)
        .when(pointed_to & _deletes(), changes.HAS_EMPLOYEES)
        .when(pointed_to, changes.MANAGER_TAKEN)
    )
    return seen.select(*rows.columns, reason.alias("reason"))


def _answer(db: Lodging, feed: DataFrame) -> DataFrame:
    """Requests on hotels, rooms and employees with the ``reason`` to refuse them."""
    requests = cut_lineage(_requests(db, feed, cut_lineage(_known(db))))
    found = requests.where("stored")
    resting = found.where("target = 'room' and not active").select(F.col("id").alias("roomid"))
    decisive = found.where(
        _alters() & ~F.col("no_chain") & (F.col("value").isNull() | F.col("value_stored")) & ~(F.col("guarded") & F.col("active"))
    )
    setup = cut_lineage_all({
        "pointers": _pointers(db, found),
        "homes": db.rooms.select("roomid", "hotelid").join(resting, "roomid", "left_semi").distinct(),
        "decisive": decisive.withColumn("accepted", F.lit(True)),
    })
    decisive, facts = setup["decisive"], (setup["pointers"], setup["homes"])
    settled = decisive.isEmpty()
    while not settled:
        judged = cut_lineage(_judge(decisive, *facts))
        settled = judged.where(F.col("accepted") != F.col("reason").isNull()).isEmpty()
        decisive = judged.withColumn("accepted", F.col("reason").isNull()).drop("reason")
    found = found.join(decisive.select("seq", "accepted"), "seq", "left").fillna(False, ["accepted"])
    missing = requests.where("not stored").withColumn("reason", F.concat("target", F.lit("_not_found")))
    columns = ["seq", "target", "action", "id", "value", "reason"]
    return cut_lineage(_judge(found, *facts).select(columns).unionByName(missing.select(columns)))


def _changed_tables(db: Lodging, feed: DataFrame, answers: DataFrame) -> dict[str, DataFrame]:
    """The hotels, rooms and employees that the accepted requests leave."""
    done = answers.where("reason is null")
    gone = done.where(_deletes()).select("target", "id", "seq")
    closed = gone.where("target = 'hotel'").select(F.col("id").alias("hotelid"), F.col("seq").alias("closed_at"))
    moves = done.where("target = 'room' and value is not null").groupBy(F.col("id").alias("roomid")).agg(F.min("seq").alias("moved_at"))
    # Rooms go with the hotel that they are in when it is deleted.
    lost = db.rooms.select("roomid", "hotelid").join(closed, "hotelid").join(moves, "roomid", "left")
    lost = lost.where("moved_at is null or closed_at < moved_at").select("roomid", "hotelid")
    updates = feed.join(done.where(~_deletes()).select("seq", "id"), "seq")
    fields = {"hotel": changes.HOTEL_FIELDS, "room": changes.ROOM_FIELDS, "employee": changes.EMPLOYEE_FIELDS}
    tables = {}
    for target, key in KEYS.items():
        table = db.table(f"{target}s")
        if target == "room":
            table = table.join(lost, ["roomid", "hotelid"], "left_anti")
        patches = updates.where((F.col("target") == target) & F.col(target).isNotNull()).select(
            "seq", F.col("id").alias("_key"), *(F.col(f"{target}.{field}").alias(field) for field in fields[target].values())
        )
        table = table.join(gone.where(F.col("target") == target).select(F.col("id").alias(key)), key, "left_anti")
        table = changes._patch(table, key, patches, fields[target])
        tables[f"{target}s"] = table.join(closed, "hotelid", "left_anti") if target == "room" else table
    return tables


def apply_change_requests(db: Lodging, feed: DataFrame, as_of) -> tuple[DataFrame, Lodging]:
    """Apply the change feed in seq order; returns ``(outcomes, new_db)``."""
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    feed = cut_lineage(feed)
    customer_outcomes, customers = apply_customer_requests(db, feed, stay_keys(db, "customerid"), as_of)
    supported = functools.reduce(lambda a, b: a | b, [_kind(t, a) for t, a in KINDS])
    unsupported = feed.where(~supported).select(
        "seq", "target", "action", F.lit(False).alias("accepted"), F.lit(UNSUPPORTED).alias("reason"),
        F.coalesce("customer_id", "hotel_id", "room_id", "employee_id").alias("id"),
    )
    others = feed.where(supported & (F.col("target") != "customer"))
    answers = _answer(db, others)
    outcomes = answers.select("seq", "target", "action", F.col("reason").isNull().alias("accepted"), "reason", "id")
    outcomes = customer_outcomes.unionByName(unsupported).unionByName(outcomes)
    return outcomes, db.replace(customers=customers, **_changed_tables(db, others, answers))
