"""Validated creates, patches and deletes from the change feed.

Each job takes the change feed (``seq, target, action``, the id columns and
one struct of new values per target) and returns ``outcomes`` with
``seq, accepted, reason`` plus the rewritten table.  A NULL field in a patch
means "leave unchanged"; for one row, the latest accepted non-NULL value of
each field wins.

The guards of these jobs read only the stored tables, so the "one request at
a time in seq order" semantics has closed forms that run in parallel:

* a delete is accepted for the first request (lowest seq) on a key that
  passes the guards; any later request on that key finds nothing;
* a manager id can be claimed by the first otherwise valid request that asks
  for it; later requests of other hotels find it taken;
* customer ids are assigned with the bucketed running maximum of
  :mod:`innkeep.operators.ordering`.

Patches are folded per key with ``max(struct(seq, value))`` aggregates, one
shuffle per table.  The judged requests of each job are materialised once,
since both the outcomes and the rewritten table are derived from them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.operators.activity import active_hotels, manager_ids, renting_staff, stay_keys
from innkeep.operators.ordering import assign_running_ids
from innkeep.session import cut_lineage
from innkeep.sources.tables import Lodging

MISSING_FIELD = "missing_field"
DUPLICATE_ID = "duplicate_id"
HAS_ACTIVITY = "has_activity"
HAS_EMPLOYEES = "has_employees"
IS_MANAGER = "is_manager"
MANAGER_TAKEN = "manager_taken"


def requests_for(changes: DataFrame, target: str, action: str) -> DataFrame:
    return changes.where((F.col("target") == target) & (F.col("action") == action))


def _exists(df: DataFrame, on: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: ``df.on`` is among the single column of ``keys``."""
    k = keys.select(F.col(keys.columns[0]).alias(on)).where(F.col(on).isNotNull()).distinct()
    k = k.withColumn(flag, F.lit(True))
    return df.join(k, on, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _first_reason(*pairs) -> F.Column:
    """The reason of the first true condition, else NULL."""
    out = None
    for cond, reason in pairs:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def _first_pass(df: DataFrame, key: str, passed: F.Column) -> DataFrame:
    """Flag ``_first``: the lowest-seq request on ``key`` among those passing."""
    firsts = df.where(passed).groupBy(key).agg(F.min("seq").alias("_first_seq"))
    return df.join(firsts, key, "left").withColumn(
        "_first", F.coalesce(F.col("seq") == F.col("_first_seq"), F.lit(False))
    )


def _latest(values: list[tuple[str, F.Column]]) -> list[F.Column]:
    """Per field, the value of the highest seq among non-NULL values."""
    return [F.max(F.when(v.isNotNull(), F.struct(F.col("seq"), v.alias("v"))))["v"].alias(name) for name, v in values]


def _patch(table: DataFrame, key: str, patches: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Overwrite ``fields`` (table column -> patch column) of the rows whose
    ``key`` has accepted patches; untouched rows and columns are kept."""
    latest = patches.groupBy(F.col("_key").alias(key)).agg(
        *_latest([(f"_new_{col}", F.col(src)) for col, src in fields.items()])
    )
    j = table.join(latest, key, "left")
    cols = [F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in fields else F.col(c) for c in table.columns]
    return j.select(*cols)


# --------------------------------------------------------------- customers

def create_customers(db: Lodging, changes: DataFrame, as_of):
    """Register customers from create requests.

    Reasons: missing_field (no customer struct or a NULL name or address),
    duplicate_id (a supplied non-zero id already stored or given to an
    earlier accepted request).  A NULL or 0 id gets the running maximum + 1;
    supplied ids raise the maximum.  Returns ``(outcomes, new_customers)``.
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    c = F.col("customer")
    req = requests_for(changes, "customer", "create").select("seq", "customer_id", "customer")
    missing = c.isNull() | c.firstname.isNull() | c.lastname.isNull() | c.address.isNull()
    supplied = F.col("customer_id").isNotNull() & (F.col("customer_id") != 0)
    req = req.withColumn("_missing", missing).withColumn("_supplied", supplied)
    req = _exists(req, "customer_id", db.customers.select("customerid"), "_stored")
    ok_supplied = ~F.col("_missing") & F.col("_supplied") & ~F.col("_stored")
    req = _first_pass(req, "customer_id", ok_supplied)
    pre_ok = ~F.col("_missing") & (~F.col("_supplied") | (ok_supplied & F.col("_first")))
    stored_max = db.customers.agg(F.coalesce(F.max("customerid"), F.lit(0)).alias("m")).scalar()
    ids = assign_running_ids(
        req.where(pre_ok).select("seq", F.when(F.col("_supplied"), F.col("customer_id")).alias("given")),
        stored_max,
        "customerid",
    )
    # A supplied id equal to an automatic id handed out earlier is a duplicate;
    # rejecting it cannot change the running maximum (it lies below it).
    autos = ids.where(F.col("given").isNull()).select(F.col("customerid").alias("_cid"), F.col("seq").alias("_aseq"))
    clashes = (
        ids.where(F.col("given").isNotNull())
        .join(autos, F.col("customerid") == F.col("_cid"))
        .where(F.col("_aseq") < F.col("seq"))
        .select("seq")
        .distinct()
        .withColumn("_auto_clash", F.lit(True))
    )
    j = req.join(ids.select("seq", "customerid"), "seq", "left").join(clashes, "seq", "left")
    reason = _first_reason(
        (F.col("_missing"), MISSING_FIELD),
        (F.col("customerid").isNull() | F.col("_auto_clash").isNotNull(), DUPLICATE_ID),
    )
    j = cut_lineage(j.withColumn("reason", reason))
    outcomes = j.select(
        "seq",
        F.col("reason").isNull().alias("accepted"),
        "reason",
        F.when(F.col("reason").isNull(), F.col("customerid")).alias("customerid"),
    )
    new_customers = j.where(F.col("reason").isNull()).select(
        "customerid",
        F.col("customer.firstname").alias("firstname"),
        F.col("customer.lastname").alias("lastname"),
        F.col("customer.address").alias("address"),
        F.lit(as_of).alias("dateofregistration"),
    )
    return outcomes, new_customers


def update_customers(db: Lodging, changes: DataFrame):
    """Replace name and address of customers who never stayed.

    Reasons: missing_field, customer_not_found, has_activity.  Returns
    ``(outcomes, customers)``.
    """
    c = F.col("customer")
    req = requests_for(changes, "customer", "update").select("seq", "customer_id", "customer")
    req = _exists(req, "customer_id", db.customers.select("customerid"), "_stored")
    req = _exists(req, "customer_id", stay_keys(db, "customerid"), "_active")
    missing = F.col("customer_id").isNull() | c.isNull() | c.firstname.isNull() | c.lastname.isNull() | c.address.isNull()
    reason = _first_reason(
        (missing, MISSING_FIELD), (~F.col("_stored"), "customer_not_found"), (F.col("_active"), HAS_ACTIVITY)
    )
    checked = cut_lineage(req.withColumn("reason", reason))
    outcomes = checked.select("seq", F.col("reason").isNull().alias("accepted"), "reason")
    accepted = checked.where(F.col("reason").isNull()).select(
        "seq", F.col("customer_id").alias("_key"),
        F.col("customer.firstname").alias("firstname"),
        F.col("customer.lastname").alias("lastname"),
        F.col("customer.address").alias("address"),
    )
    fields = {"firstname": "firstname", "lastname": "lastname", "address": "address"}
    return outcomes, _patch(db.customers, "customerid", accepted, fields)


def delete_customers(db: Lodging, changes: DataFrame):
    """Delete customers who never stayed; a repeated delete finds nothing.

    Reasons: customer_not_found, has_activity.  Returns ``(outcomes, customers)``.
    """
    req = requests_for(changes, "customer", "delete").select("seq", "customer_id")
    req = _exists(req, "customer_id", db.customers.select("customerid"), "_stored")
    req = _exists(req, "customer_id", stay_keys(db, "customerid"), "_active")
    req = _first_pass(req, "customer_id", F.col("_stored") & ~F.col("_active"))
    reason = _first_reason(
        (~F.col("_stored") | (~F.col("_active") & ~F.col("_first")), "customer_not_found"),
        (F.col("_active"), HAS_ACTIVITY),
    )
    checked = cut_lineage(req.withColumn("reason", reason))
    gone = checked.where(F.col("reason").isNull()).select(F.col("customer_id").alias("customerid"))
    return (
        checked.select("seq", F.col("reason").isNull().alias("accepted"), "reason"),
        db.customers.join(gone, "customerid", "left_anti"),
    )


# ------------------------------------------------------------------ hotels

HOTEL_FIELDS = {
    "chainid": "chain_id",
    "haddress": "address",
    "num_of_rooms": "num_of_rooms",
    "hemail": "email",
    "hphone": "phone",
    "managerid": "manager_id",
}


def update_hotels(db: Lodging, changes: DataFrame):
    """Patch hotels.  Reasons: hotel_not_found, chain_not_found,
    employee_not_found, has_activity (only when the chain changes),
    manager_taken.  A NULL hotel struct is accepted and changes nothing.
    Returns ``(outcomes, hotels)``."""
    h = F.col("hotel")
    req = requests_for(changes, "hotel", "update").select(
        "seq", "hotel_id", "hotel",
        F.col("hotel.chain_id").alias("_chain"), F.col("hotel.manager_id").alias("_mgr"),
    )
    req = _exists(req, "hotel_id", db.hotels.select("hotelid"), "_stored")
    req = _exists(req.withColumnRenamed("_chain", "chainid"), "chainid", db.hotelchains.select("chainid"), "_chain_ok")
    req = _exists(req.withColumnRenamed("_mgr", "managerid"), "managerid", db.employees.select("employeeid"), "_emp_ok")
    req = _exists(req, "hotel_id", active_hotels(db), "_active")
    # Stored managers of hotels: a manager id held by a hotel other than this one.
    holders = db.hotels.where(F.col("managerid").isNotNull()).select(
        F.col("managerid").alias("_m"), F.col("hotelid").alias("_holder")
    ).distinct()
    taken_stored = (
        req.join(holders, (F.col("managerid") == F.col("_m")) & (F.col("_holder") != F.col("hotel_id")))
        .select("seq").distinct().withColumn("_taken_stored", F.lit(True))
    )
    req = req.join(taken_stored, "seq", "left")
    base = _first_reason(
        (~F.col("_stored"), "hotel_not_found"),
        (F.col("chainid").isNotNull() & ~F.col("_chain_ok"), "chain_not_found"),
        (F.col("managerid").isNotNull() & ~F.col("_emp_ok"), "employee_not_found"),
        (F.col("chainid").isNotNull() & F.col("_active"), HAS_ACTIVITY),
        (F.col("managerid").isNotNull() & F.col("_taken_stored").isNotNull(), MANAGER_TAKEN),
    )
    req = req.withColumn("_base", base)
    # The first otherwise valid request asking for a manager id claims it; later
    # requests of other hotels for the same id find it taken.
    claims = (
        req.where(F.col("_base").isNull() & F.col("managerid").isNotNull())
        .groupBy("managerid")
        .agg(F.min_by("hotel_id", "seq").alias("_claimer"))
    )
    req = req.join(claims, "managerid", "left")
    lost = F.col("managerid").isNotNull() & (F.col("_claimer") != F.col("hotel_id"))
    reason = F.coalesce(F.col("_base"), F.when(lost, F.lit(MANAGER_TAKEN)))
    checked = cut_lineage(req.withColumn("reason", reason))
    outcomes = checked.select("seq", F.col("reason").isNull().alias("accepted"), "reason")
    accepted = checked.where(F.col("reason").isNull() & h.isNotNull()).select(
        "seq", F.col("hotel_id").alias("_key"), *[F.col(f"hotel.{src}").alias(src) for src in HOTEL_FIELDS.values()]
    )
    return outcomes, _patch(db.hotels, "hotelid", accepted, HOTEL_FIELDS)


def delete_hotels(db: Lodging, changes: DataFrame):
    """Delete hotels with no stays and no staff, with their rooms.

    Reasons: hotel_not_found, has_activity, has_employees.  Returns
    ``(outcomes, hotels, rooms)``."""
    req = requests_for(changes, "hotel", "delete").select("seq", "hotel_id")
    req = _exists(req, "hotel_id", db.hotels.select("hotelid"), "_stored")
    req = _exists(req, "hotel_id", active_hotels(db), "_active")
    req = _exists(req, "hotel_id", db.employees.select("hotelid"), "_staffed")
    req = _first_pass(req, "hotel_id", F.col("_stored") & ~F.col("_active") & ~F.col("_staffed"))
    passes = ~F.col("_active") & ~F.col("_staffed")
    reason = _first_reason(
        (~F.col("_stored") | (passes & ~F.col("_first")), "hotel_not_found"),
        (F.col("_active"), HAS_ACTIVITY),
        (F.col("_staffed"), HAS_EMPLOYEES),
    )
    checked = cut_lineage(req.withColumn("reason", reason))
    gone = checked.where(F.col("reason").isNull()).select(F.col("hotel_id").alias("hotelid"))
    return (
        checked.select("seq", F.col("reason").isNull().alias("accepted"), "reason"),
        db.hotels.join(gone, "hotelid", "left_anti"),
        db.rooms.join(gone, "hotelid", "left_anti"),
    )


# ------------------------------------------------------------------- rooms

ROOM_FIELDS = {
    "hotelid": "hotel_id",
    "price": "price",
    "capacity": "capacity",
    "view": "view",
    "extendable": "extendable",
    "problems": "problems",
}


def update_rooms(db: Lodging, changes: DataFrame):
    """Patch rooms; moving a room needs an existing hotel and a room without
    stays.  Reasons: room_not_found, hotel_not_found, has_activity.
    ``problems`` is replaced whole; amenities never change.  Returns
    ``(outcomes, rooms)``."""
    req = requests_for(changes, "room", "update").select(
        "seq", "room_id", "room", F.col("room.hotel_id").alias("_to_hotel")
    )
    req = _exists(req, "room_id", db.rooms.select("roomid"), "_stored")
    req = _exists(req.withColumnRenamed("_to_hotel", "to_hotel"), "to_hotel", db.hotels.select("hotelid"), "_hotel_ok")
    req = _exists(req, "room_id", stay_keys(db, "roomid"), "_active")
    moving = F.col("to_hotel").isNotNull()
    reason = _first_reason(
        (~F.col("_stored"), "room_not_found"),
        (moving & ~F.col("_hotel_ok"), "hotel_not_found"),
        (moving & F.col("_active"), HAS_ACTIVITY),
    )
    checked = cut_lineage(req.withColumn("reason", reason))
    outcomes = checked.select("seq", F.col("reason").isNull().alias("accepted"), "reason")
    accepted = checked.where(F.col("reason").isNull() & F.col("room").isNotNull()).select(
        "seq", F.col("room_id").alias("_key"), *[F.col(f"room.{src}").alias(src) for src in ROOM_FIELDS.values()]
    )
    return outcomes, _patch(db.rooms, "roomid", accepted, ROOM_FIELDS)


def delete_rooms(db: Lodging, changes: DataFrame):
    """Delete rooms never booked or rented.  Reasons: room_not_found,
    has_activity.  Returns ``(outcomes, rooms)``."""
    req = requests_for(changes, "room", "delete").select("seq", "room_id")
    req = _exists(req, "room_id", db.rooms.select("roomid"), "_stored")
    req = _exists(req, "room_id", stay_keys(db, "roomid"), "_active")
    req = _first_pass(req, "room_id", F.col("_stored") & ~F.col("_active"))
    reason = _first_reason(
        (~F.col("_stored") | (~F.col("_active") & ~F.col("_first")), "room_not_found"),
        (F.col("_active"), HAS_ACTIVITY),
    )
    checked = cut_lineage(req.withColumn("reason", reason))
    gone = checked.where(F.col("reason").isNull()).select(F.col("room_id").alias("roomid"))
    return (
        checked.select("seq", F.col("reason").isNull().alias("accepted"), "reason"),
        db.rooms.join(gone, "roomid", "left_anti"),
    )


# --------------------------------------------------------------- employees

EMPLOYEE_FIELDS = {
    "efirstname": "firstname",
    "elastname": "lastname",
    "eaddress": "address",
    "hotelid": "hotel_id",
    "erole": "role",
    "ephone": "phone",
    "eemail": "email",
    "ssnsin": "sin",
}


def update_employees(db: Lodging, changes: DataFrame):
    """Patch employees; moving one to another hotel is refused for managers
    and for staff who handled rentings.  Reasons: employee_not_found,
    hotel_not_found, is_manager, has_activity.  Returns ``(outcomes, employees)``."""
    req = requests_for(changes, "employee", "update").select(
        "seq", "employee_id", "employee", F.col("employee.hotel_id").alias("to_hotel")
    )
    req = _exists(req, "employee_id", db.employees.select("employeeid"), "_stored")
    req = _exists(req, "to_hotel", db.hotels.select("hotelid"), "_hotel_ok")
    req = _exists(req, "employee_id", manager_ids(db), "_manager")
    req = _exists(req, "employee_id", renting_staff(db), "_active")
    moving = F.col("to_hotel").isNotNull()
    reason = _first_reason(
        (~F.col("_stored"), "employee_not_found"),
        (moving & ~F.col("_hotel_ok"), "hotel_not_found"),
        (moving & F.col("_manager"), IS_MANAGER),
        (moving & F.col("_active"), HAS_ACTIVITY),
    )
    checked = cut_lineage(req.withColumn("reason", reason))
    outcomes = checked.select("seq", F.col("reason").isNull().alias("accepted"), "reason")
    accepted = checked.where(F.col("reason").isNull() & F.col("employee").isNotNull()).select(
        "seq", F.col("employee_id").alias("_key"),
        *[F.col(f"employee.{src}").alias(src) for src in EMPLOYEE_FIELDS.values()],
    )
    return outcomes, _patch(db.employees, "employeeid", accepted, EMPLOYEE_FIELDS)


def delete_employees(db: Lodging, changes: DataFrame):
    """Delete employees who manage no hotel and handled no renting.
    Reasons: employee_not_found, is_manager, has_activity.  Returns
    ``(outcomes, employees)``."""
    req = requests_for(changes, "employee", "delete").select("seq", "employee_id")
    req = _exists(req, "employee_id", db.employees.select("employeeid"), "_stored")
    req = _exists(req, "employee_id", manager_ids(db), "_manager")
    req = _exists(req, "employee_id", renting_staff(db), "_active")
    passes = ~F.col("_manager") & ~F.col("_active")
    req = _first_pass(req, "employee_id", F.col("_stored") & passes)
    reason = _first_reason(
        (~F.col("_stored") | (passes & ~F.col("_first")), "employee_not_found"),
        (F.col("_manager"), IS_MANAGER),
        (F.col("_active"), HAS_ACTIVITY),
    )
    checked = cut_lineage(req.withColumn("reason", reason))
    gone = checked.where(F.col("reason").isNull()).select(F.col("employee_id").alias("employeeid"))
    return (
        checked.select("seq", F.col("reason").isNull().alias("accepted"), "reason"),
        db.employees.join(gone, "employeeid", "left_anti"),
    )
