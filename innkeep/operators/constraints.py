"""Splitting the stored tables into rows that satisfy all constraints and a quarantine.

The kept rows are the largest set in which every row is valid by itself and
every reference names a kept row.  It is what remains once losses have passed
on from parents to the rows that name them:

* chains and customers refer to nothing, so their own values decide;
* hotels and employees refer to each other.  Losses go back and forth between
  them in rounds, and each round only looks for rows that name one lost in the
  round before.  A hotel and its manager who depend only on each other stay;
* rooms follow their hotels, and bookings and rentings follow their rooms (and,
  for rentings, customers), in one pass each.

Two references do not pass losses on: a booking's customer and a renting's
employee are cleared instead.

Edge cases: exact copies of a row count as one; rows that share a primary key
but differ stand or fall together; a row without a primary key goes; a
reference with a NULL part names nothing and is no loss.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.operators.integrity import row_checks, row_key
from innkeep.schema import PRIMARY_KEYS, TABLES
from innkeep.session import cut_lineage, cut_lineage_all
from innkeep.sources.tables import Lodging

VALUE, PARENT = "value", "parent"


def _invalid(table: str) -> Column:
    checks = [condition for _, condition in row_checks(table)]
    return functools.reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in checks])


def _invalid_keys(db: Lodging, table: str) -> DataFrame:
    """Primary keys of the rows whose own values break a rule."""
    keys = db.table(table).where(_invalid(table)).select(*PRIMARY_KEYS[table])
    if table == "hotels":
        # Of the hotels that share a manager, the one with the smallest id may keep it.
        managed = db.hotels.where("managerid is not null").select("hotelid", "managerid")
        first = managed.groupBy("managerid").agg(F.min("hotelid").alias("_first"))
        keys = keys.unionByName(managed.join(first, "managerid").where("hotelid > _first").select("hotelid"))
    return keys.distinct()


def _naming(rows: DataFrame, reference: str, parents: DataFrame) -> DataFrame:
    """The rows whose ``reference`` is among the single column of ``parents``."""
    return rows.join(parents.toDF(reference), reference, "left_semi")


def _naming_nothing(rows: DataFrame, reference: str, parents: DataFrame) -> DataFrame:
    """The rows whose ``reference`` is not NULL and not in ``parents``."""
    return rows.where(F.col(reference).isNotNull()).join(parents.toDF(reference), reference, "left_anti")


def _lost_in_cycle(db: Lodging, invalid: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Keys of hotels and employees that lost a parent, directly or through others."""
    hotels = db.hotels.select("hotelid", "chainid", "managerid")
    staff = db.employees.select("employeeid", "hotelid")
    chains = db.hotelchains.select("chainid").join(invalid["hotelchains"], "chainid", "left_anti")
    new = cut_lineage_all({
        "hotels": invalid["hotels"].unionByName(_naming_nothing(hotels, "chainid", chains).select("hotelid"))
        .unionByName(_naming_nothing(hotels, "managerid", staff.select("employeeid")).select("hotelid")).distinct(),
        "employees": invalid["employees"]
        .unionByName(_naming_nothing(staff, "hotelid", hotels.select("hotelid")).select("employeeid")).distinct(),
    })
    gone = dict(new)
    while not (new["hotels"].isEmpty() and new["employees"].isEmpty()):
        new = cut_lineage_all({
            "hotels": _naming(hotels, "managerid", new["employees"]).select("hotelid").distinct().join(gone["hotels"], "hotelid", "left_anti"),
            "employees": _naming(staff, "hotelid", new["hotels"]).select("employeeid").distinct()
            .join(gone["employees"], "employeeid", "left_anti"),
        })
        gone = {t: gone[t].unionByName(new[t]) for t in gone}
    return gone


def _judged(rows: DataFrame, table: str, invalid: DataFrame, lost: DataFrame | None = None) -> DataFrame:
    """The distinct rows with ``reason``: why a row is quarantined, NULL if it is kept."""
    key = PRIMARY_KEYS[table]
    marks = invalid.withColumn("reason", F.lit(VALUE))
    if lost is not None:
        marks = marks.unionByName(lost.join(invalid, key, "left_anti").withColumn("reason", F.lit(PARENT)))
    missing = functools.reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    judged = rows.distinct().join(marks.dropna(subset=key), key, "left")
    return judged.select(*rows.columns, F.when(missing, F.lit(VALUE)).otherwise(F.col("reason")).alias("reason"))


def _kept(judged: DataFrame) -> DataFrame:
    return judged.where("reason is null").drop("reason")


def enforce_constraints(db: Lodging) -> tuple[DataFrame, Lodging, dict[str, DataFrame]]:
    """``(quarantined, kept, rows)``: table name, row key and reason ('value' or
    'parent') of every quarantined row, the tables that satisfy all constraints,
    and the quarantined rows of each table with all columns."""
    invalid = cut_lineage_all({t: _invalid_keys(db, t) for t in TABLES})
    lost = _lost_in_cycle(db, invalid)
    judged = {t: _judged(db.table(t), t, invalid[t], lost.get(t)) for t in ("hotelchains", "customers", "hotels", "employees")}

    hotels = _kept(judged["hotels"]).select("hotelid")
    lost_rooms = _naming_nothing(db.rooms, "hotelid", hotels).select("roomid", "hotelid").distinct()
    judged["rooms"] = cut_lineage(_judged(db.rooms, "rooms", invalid["rooms"], lost_rooms))

    rooms = _kept(judged["rooms"]).select("roomid", "hotelid").distinct().withColumn("_room", F.lit(True))
    customers = _kept(judged["customers"]).select("customerid").distinct().withColumn("_customer", F.lit(True))
    staff = _kept(judged["employees"]).select("employeeid").distinct().withColumn("_employee", F.lit(True))
    no_room = F.col("roomid").isNotNull() & F.col("hotelid").isNotNull() & F.col("_room").isNull()
    no_customer = F.col("customerid").isNotNull() & F.col("_customer").isNull()

    def stays(table: str, orphan: Column, cleared: str, found: str) -> DataFrame:
        rows = db.table(table)
        placed = rows.distinct().join(rooms, ["roomid", "hotelid"], "left").join(customers, "customerid", "left")
        if table == "rentings":
            placed = placed.join(staff, "employeeid", "left")
        reason = F.when(_invalid(table), F.lit(VALUE)).when(orphan, F.lit(PARENT))
        placed = placed.withColumn("reason", reason)
        # Quarantined rows keep their references as stored.
        reference = F.when(F.col("reason").isNotNull() | F.col(found), F.col(cleared))
        return placed.withColumn(cleared, reference).select(*rows.columns, "reason")

    judged |= cut_lineage_all({
        "bookings": stays("bookings", no_room, "customerid", "_customer"),
        "rentings": stays("rentings", no_room | no_customer, "employeeid", "_employee"),
    })
    rows = {t: judged[t].where("reason is not null") for t in TABLES}
    quarantined = [rows[t].select(F.lit(t).alias("table_name"), row_key(t).alias("row_key"), "reason") for t in TABLES]
    return (
        functools.reduce(DataFrame.unionByName, quarantined).distinct(),
        db.replace(**{t: _kept(judged[t]) for t in TABLES}),
        rows,
    )
