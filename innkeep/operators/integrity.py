"""Integrity audits and referential actions over the stored tables.

Parquet enforces no constraints, so these jobs report what a relational
schema would have refused: duplicate keys, orphan references, NULL keys,
out-of-domain values and overlong text.  Each audit returns
``(table_name, rule, row_key)`` rows, ``row_key`` being the violating row's
key as text (composite keys joined by ':').

Every audit is a grouped count or an anti join against the distinct parent
keys; checks on one table are evaluated in one scan by exploding an array of
the failed rule names, so no table is read once per rule.  Keys of large
tables are dealt over tasks by their number, so a task's memory does not grow
with the tables.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.schema import PRIMARY_KEYS, TABLES
from innkeep.session import spread
from innkeep.sources.tables import Lodging

# Reference columns: (child table, child columns, parent table, parent columns).
FOREIGN_KEYS = [
    ("bookings", ["customerid"], "customers", ["customerid"]),
    ("bookings", ["roomid", "hotelid"], "rooms", ["roomid", "hotelid"]),
    ("rentings", ["customerid"], "customers", ["customerid"]),
    ("rentings", ["employeeid"], "employees", ["employeeid"]),
    ("rentings", ["roomid", "hotelid"], "rooms", ["roomid", "hotelid"]),
    ("rooms", ["hotelid"], "hotels", ["hotelid"]),
    ("employees", ["hotelid"], "hotels", ["hotelid"]),
    ("hotels", ["chainid"], "hotelchains", ["chainid"]),
    ("hotels", ["managerid"], "employees", ["employeeid"]),
]

# Columns that must not be NULL besides the primary keys.
NOT_NULL_EXTRA = {
    "bookings": ["startdate", "enddate"],
    "rentings": ["startdate", "enddate"],
    "hotelchains": ["cname"],
}

# Allowed status values per profile; view and price rules are shared.
STATUS_DOMAINS = {
    "canonical": {
        "bookings": ["Booked", "Cancelled", "CheckedIn"],
        "rentings": ["Active", "CheckedIn", "CheckedOut"],
    },
    "dump": {
        "bookings": ["Booked", "Cancelled"],
        "rentings": ["CheckedIn", "CheckedOut"],
    },
}
VIEWS = ["sea", "mountain"]

# Declared maximum text lengths per profile: canonical layout and legacy dump.
LENGTH_LIMITS = {
    "canonical": {
        "hotelchains": {"cname": 100, "cemail": 100, "caddress": 200, "cphone": 20},
        "hotels": {"hname": 100, "hemail": 100, "haddress": 200, "hphone": 20},
        "customers": {"firstname": 100, "lastname": 100, "address": 200},
        "employees": {"efirstname": 100, "elastname": 100, "eaddress": 200, "erole": 50},
        "rooms": {"view": 50},
        "bookings": {"status": 20},
        "rentings": {"status": 20},
    },
    "dump": {
        "hotelchains": {"cname": 30, "caddress": 50, "cemail": 50},
        "hotels": {"hname": 30, "haddress": 50, "hemail": 50},
        "customers": {"firstname": 20, "lastname": 20, "address": 20},
        "employees": {"efirstname": 20, "elastname": 20, "eaddress": 20, "erole": 30},
        "rooms": {"view": 20},
        "bookings": {"status": 20},
        "rentings": {"status": 20},
    },
}

AUDIT_COLUMNS = ["table_name", "rule", "row_key"]


def key_text(cols: list[str]) -> F.Column:
    """A key as text: decimal digits, composite parts joined by ':'."""
    return F.concat_ws(":", *[F.col(c).cast("string") for c in cols])


def row_key(table: str) -> F.Column:
    """A row's primary key as text, 'NULL' if a part of it is missing."""
    cols = PRIMARY_KEYS[table]
    any_null = functools.reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return F.when(any_null, F.lit("NULL")).otherwise(key_text(cols))


def _union(frames: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, frames)


def _rule_rows(df: DataFrame, table: str, checks: list[tuple[str, F.Column]]) -> DataFrame:
    """Evaluate named checks in one pass; one row per (row, failed rule)."""
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks]))
    return (
        df.select(row_key(table).alias("row_key"), F.explode(failed).alias("rule"))
        .select(F.lit(table).alias("table_name"), "rule", "row_key")
        .distinct()
    )


def _row_counts(db: Lodging) -> dict[str, int]:
    return {t: db.table(t).count() for t in TABLES}


def check_keys(db: Lodging, sizes: dict[str, int] | None = None) -> DataFrame:
    """Key values held by more than one row, with ``row_count``.

    ``sizes``: rows per table, counted if not given."""
    sizes = sizes or _row_counts(db)
    frames = []
    for t in TABLES:
        cols = PRIMARY_KEYS[t]
        frames.append(_dups(db.table(t), sizes[t], t, "duplicate_key", cols))
    frames.append(_dups(db.rooms, sizes["rooms"], "rooms", "duplicate_roomid", ["roomid"]))
    managed = db.hotels.where(F.col("managerid").isNotNull())
    frames.append(_dups(managed, sizes["hotels"], "hotels", "duplicate_manager", ["managerid"]))
    return _union(frames)


def _dups(df: DataFrame, rows: int, table: str, rule: str, cols: list[str]) -> DataFrame:
    return (
        spread(df.select(*cols), rows, *cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), key_text(cols).alias("row_key"), "row_count")
    )


def check_foreign_keys(db: Lodging, sizes: dict[str, int] | None = None) -> DataFrame:
    """Rows whose reference names no parent row; NULL in any part exempts.

    ``sizes``: rows per table, counted if not given."""
    sizes = sizes or _row_counts(db)
    frames = []
    for child, ccols, parent, pcols in FOREIGN_KEYS:
        rows = max(sizes[child], sizes[parent])
        c = db.table(child).dropna(subset=ccols).select(*dict.fromkeys(PRIMARY_KEYS[child] + ccols))
        p = db.table(parent).select(*[F.col(pc).alias(cc) for pc, cc in zip(pcols, ccols)])
        orphans = spread(c, rows, *ccols).join(spread(p, rows, *ccols).distinct(), ccols, "left_anti")
        frames.append(
            orphans.select(
                F.lit(child).alias("table_name"),
                F.lit("fk:" + ",".join(ccols)).alias("rule"),
                row_key(child).alias("row_key"),
            )
        )
    return _union(frames).distinct()


def _not_null_checks(t: str) -> list[tuple[str, F.Column]]:
    cols = PRIMARY_KEYS[t] + NOT_NULL_EXTRA.get(t, [])
    return [(f"not_null:{c}", F.col(c).isNull()) for c in cols]


def _domain_checks(t: str, profile: str) -> list[tuple[str, F.Column]]:
    if t == "rooms":
        return [("domain:price", F.col("price") <= 0), ("domain:view", ~F.col("view").isin(VIEWS))]
    if t in ("bookings", "rentings"):
        return [("domain:status", ~F.col("status").isin(STATUS_DOMAINS[profile][t]))]
    return []


def _length_checks(t: str, profile: str) -> list[tuple[str, F.Column]]:
    limits = LENGTH_LIMITS[profile].get(t, {})
    return [(f"length:{c}", F.char_length(F.rtrim(F.col(c))) > n) for c, n in limits.items()]


def row_checks(t: str) -> list[tuple[str, F.Column]]:
    """All rules (canonical profile) that a row of a table can break by itself."""
    return _not_null_checks(t) + _domain_checks(t, "canonical") + _length_checks(t, "canonical")


def check_not_null(db: Lodging) -> DataFrame:
    """NULL keys, stay dates and chain names."""
    return _union([_rule_rows(db.table(t), t, _not_null_checks(t)) for t in TABLES])


def check_domains(db: Lodging, profile: str = "canonical") -> DataFrame:
    """Out-of-domain prices, views and statuses; NULL passes."""
    return _union(
        [_rule_rows(db.table(t), t, _domain_checks(t, profile)) for t in ("rooms", "bookings", "rentings")]
    )


def check_lengths(db: Lodging, profile: str = "canonical") -> DataFrame:
    """Text longer than its declared limit, counted in characters after
    removing trailing spaces."""
    return _union([_rule_rows(db.table(t), t, _length_checks(t, profile)) for t in LENGTH_LIMITS[profile]])


def integrity_audit(db: Lodging) -> DataFrame:
    """Every violation of the five audits (canonical profile), each once.

    The row-level rules (not-null, domain, length) of a table are evaluated
    together in one scan of that table.
    """
    sizes = _row_counts(db)
    keys = check_keys(db, sizes).select(*AUDIT_COLUMNS)
    rows = [_rule_rows(db.table(t), t, row_checks(t)) for t in TABLES]
    return _union([keys, check_foreign_keys(db, sizes), *rows]).distinct()


def _deleted(changes: DataFrame, target: str, id_col: str) -> DataFrame:
    return (
        changes.where((F.col("target") == target) & (F.col("action") == "delete") & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("key"))
        .distinct()
    )


def delete_cascade(db: Lodging, changes: DataFrame) -> DataFrame:
    """Rows removed by unguarded hotel and customer deletes and their cascades.

    Hotels go with their rooms; bookings and rentings of a removed room go;
    rentings of a deleted customer go; bookings of a deleted customer stay
    (their reference is cleared instead, see :func:`delete_set_null`).
    """
    hotels = _deleted(changes, "hotel", "hotel_id")
    custs = _deleted(changes, "customer", "customer_id")
    gone_hotels = db.hotels.join(hotels.withColumnRenamed("key", "hotelid"), "hotelid", "left_semi")
    gone_rooms = db.rooms.join(hotels.withColumnRenamed("key", "hotelid"), "hotelid", "left_semi")
    room_keys = gone_rooms.select("roomid", "hotelid").distinct()
    gone_bookings = db.bookings.join(room_keys, ["roomid", "hotelid"], "left_semi")
    gone_rentings = db.rentings.join(room_keys, ["roomid", "hotelid"], "left_semi").unionByName(
        db.rentings.join(custs.withColumnRenamed("key", "customerid"), "customerid", "left_semi")
    )
    gone_custs = db.customers.join(custs.withColumnRenamed("key", "customerid"), "customerid", "left_semi")
    frames = [
        gone_hotels.select(F.lit("hotels").alias("table_name"), row_key("hotels").alias("row_key")),
        gone_rooms.select(F.lit("rooms").alias("table_name"), row_key("rooms").alias("row_key")),
        gone_bookings.select(F.lit("bookings").alias("table_name"), row_key("bookings").alias("row_key")),
        gone_rentings.select(F.lit("rentings").alias("table_name"), row_key("rentings").alias("row_key")),
        gone_custs.select(F.lit("customers").alias("table_name"), row_key("customers").alias("row_key")),
    ]
    return _union(frames).distinct()


def delete_set_null(db: Lodging, changes: DataFrame):
    """Clear references to deleted customers (bookings) and employees (rentings).

    Returns ``(changed, bookings, rentings)``: the changed rows as
    ``table_name, row_key, column_name`` and the two rewritten tables.
    """
    custs = _deleted(changes, "customer", "customer_id").withColumn("_gone", F.lit(True))
    emps = _deleted(changes, "employee", "employee_id").withColumn("_gone", F.lit(True))
    b = db.bookings.join(custs.withColumnRenamed("key", "customerid"), "customerid", "left")
    r = db.rentings.join(emps.withColumnRenamed("key", "employeeid"), "employeeid", "left")
    changed = _union(
        [
            b.where("_gone").select(
                F.lit("bookings").alias("table_name"), row_key("bookings").alias("row_key"),
                F.lit("customerid").alias("column_name"),
            ),
            r.where("_gone").select(
                F.lit("rentings").alias("table_name"), row_key("rentings").alias("row_key"),
                F.lit("employeeid").alias("column_name"),
            ),
        ]
    ).distinct()
    bookings = b.withColumn("customerid", F.when(F.col("_gone").isNull(), F.col("customerid"))).drop("_gone")
    rentings = r.withColumn("employeeid", F.when(F.col("_gone").isNull(), F.col("employeeid"))).drop("_gone")
    return changed, bookings, rentings


def delete_blockers(db: Lodging, changes: DataFrame) -> DataFrame:
    """Requested deletes that stored references forbid: hotels with staff
    ('has_employees') and employees managing a hotel ('is_manager')."""
    hotels = _deleted(changes, "hotel", "hotel_id")
    emps = _deleted(changes, "employee", "employee_id")
    staffed = hotels.join(
        db.employees.select(F.col("hotelid").alias("key")), "key", "left_semi"
    ).select(F.lit("hotel").alias("target"), F.col("key").alias("id"), F.lit("has_employees").alias("blocker"))
    managing = emps.join(
        db.hotels.select(F.col("managerid").alias("key")), "key", "left_semi"
    ).select(F.lit("employee").alias("target"), F.col("key").alias("id"), F.lit("is_manager").alias("blocker"))
    return staffed.unionByName(managing)


CHECK_KEYS_SQL = """
SELECT 'hotelchains' AS table_name, 'duplicate_key' AS rule, CAST(chainid AS VARCHAR) AS row_key, count(*) AS row_count FROM hotelchains GROUP BY chainid HAVING count(*) > 1
UNION ALL SELECT 'hotels', 'duplicate_key', CAST(hotelid AS VARCHAR), count(*) FROM hotels GROUP BY hotelid HAVING count(*) > 1
UNION ALL SELECT 'rooms', 'duplicate_key', CAST(roomid AS VARCHAR) || ':' || CAST(hotelid AS VARCHAR), count(*) FROM rooms GROUP BY roomid, hotelid HAVING count(*) > 1
UNION ALL SELECT 'customers', 'duplicate_key', CAST(customerid AS VARCHAR), count(*) FROM customers GROUP BY customerid HAVING count(*) > 1
UNION ALL SELECT 'employees', 'duplicate_key', CAST(employeeid AS VARCHAR), count(*) FROM employees GROUP BY employeeid HAVING count(*) > 1
UNION ALL SELECT 'bookings', 'duplicate_key', CAST(bookingid AS VARCHAR), count(*) FROM bookings GROUP BY bookingid HAVING count(*) > 1
UNION ALL SELECT 'rentings', 'duplicate_key', CAST(rentingid AS VARCHAR), count(*) FROM rentings GROUP BY rentingid HAVING count(*) > 1
UNION ALL SELECT 'rooms', 'duplicate_roomid', CAST(roomid AS VARCHAR), count(*) FROM rooms GROUP BY roomid HAVING count(*) > 1
UNION ALL SELECT 'hotels', 'duplicate_manager', CAST(managerid AS VARCHAR), count(*) FROM hotels WHERE managerid IS NOT NULL GROUP BY managerid HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT * FROM (
SELECT 'bookings' AS table_name, 'fk:customerid' AS rule, CAST(bookingid AS VARCHAR) AS row_key FROM bookings b
 WHERE customerid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customerid = b.customerid)
UNION ALL SELECT 'bookings', 'fk:roomid,hotelid', CAST(bookingid AS VARCHAR) FROM bookings b
 WHERE roomid IS NOT NULL AND hotelid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rooms p WHERE p.roomid = b.roomid AND p.hotelid = b.hotelid)
UNION ALL SELECT 'rentings', 'fk:customerid', CAST(rentingid AS VARCHAR) FROM rentings b
 WHERE customerid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customerid = b.customerid)
UNION ALL SELECT 'rentings', 'fk:employeeid', CAST(rentingid AS VARCHAR) FROM rentings b
 WHERE employeeid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employeeid = b.employeeid)
UNION ALL SELECT 'rentings', 'fk:roomid,hotelid', CAST(rentingid AS VARCHAR) FROM rentings b
 WHERE roomid IS NOT NULL AND hotelid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rooms p WHERE p.roomid = b.roomid AND p.hotelid = b.hotelid)
UNION ALL SELECT 'rooms', 'fk:hotelid', CAST(roomid AS VARCHAR) || ':' || CAST(hotelid AS VARCHAR) FROM rooms b
 WHERE hotelid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hotels p WHERE p.hotelid = b.hotelid)
UNION ALL SELECT 'employees', 'fk:hotelid', CAST(employeeid AS VARCHAR) FROM employees b
 WHERE hotelid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hotels p WHERE p.hotelid = b.hotelid)
UNION ALL SELECT 'hotels', 'fk:chainid', CAST(hotelid AS VARCHAR) FROM hotels b
 WHERE chainid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hotelchains p WHERE p.chainid = b.chainid)
UNION ALL SELECT 'hotels', 'fk:managerid', CAST(hotelid AS VARCHAR) FROM hotels b
 WHERE managerid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employeeid = b.managerid)
)
"""


def _nn_sql(table: str, cols: list[str]) -> str:
    key = PRIMARY_KEYS[table]
    null_any = " OR ".join(f"{k} IS NULL" for k in key)
    text = " || ':' || ".join(f"CAST({k} AS VARCHAR)" for k in key)
    parts = [
        f"SELECT '{table}' AS table_name, 'not_null:{c}' AS rule, "
        f"CASE WHEN {null_any} THEN 'NULL' ELSE {text} END AS row_key FROM {table} WHERE {c} IS NULL"
        for c in cols
    ]
    return " UNION ALL ".join(parts)


CHECK_NOT_NULL_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    _nn_sql(t, PRIMARY_KEYS[t] + NOT_NULL_EXTRA.get(t, [])) for t in TABLES
) + ")"

CHECK_DOMAINS_SQL = """
SELECT DISTINCT * FROM (
SELECT 'rooms' AS table_name, 'domain:price' AS rule, CAST(roomid AS VARCHAR) || ':' || CAST(hotelid AS VARCHAR) AS row_key
  FROM rooms WHERE price <= 0
UNION ALL SELECT 'rooms', 'domain:view', CAST(roomid AS VARCHAR) || ':' || CAST(hotelid AS VARCHAR)
  FROM rooms WHERE "view" NOT IN ('sea', 'mountain')
UNION ALL SELECT 'bookings', 'domain:status', CAST(bookingid AS VARCHAR)
  FROM bookings WHERE status NOT IN ('Booked', 'Cancelled', 'CheckedIn')
UNION ALL SELECT 'rentings', 'domain:status', CAST(rentingid AS VARCHAR)
  FROM rentings WHERE status NOT IN ('Active', 'CheckedIn', 'CheckedOut')
)
"""


def _len_sql(profile: str) -> str:
    parts = []
    for t, limits in LENGTH_LIMITS[profile].items():
        key = " || ':' || ".join(f"CAST({k} AS VARCHAR)" for k in PRIMARY_KEYS[t])
        for c, n in limits.items():
            parts.append(
                f"SELECT '{t}' AS table_name, 'length:{c}' AS rule, {key} AS row_key FROM {t} "
                f"WHERE length(rtrim(\"{c}\", ' ')) > {n}"
            )
    return "SELECT DISTINCT * FROM (" + " UNION ALL ".join(parts) + ")"


CHECK_LENGTHS_SQL = _len_sql("canonical")

INTEGRITY_AUDIT_SQL = (
    "SELECT DISTINCT * FROM ("
    "SELECT table_name, rule, row_key FROM (" + CHECK_KEYS_SQL + ") "
    "UNION ALL " + CHECK_FOREIGN_KEYS_SQL
    + " UNION ALL " + CHECK_NOT_NULL_SQL
    + " UNION ALL " + CHECK_DOMAINS_SQL
    + " UNION ALL " + CHECK_LENGTHS_SQL + ")"
)

DELETE_CASCADE_SQL = """
WITH dh AS (SELECT DISTINCT hotel_id AS k FROM change_requests WHERE target = 'hotel' AND action = 'delete' AND hotel_id IS NOT NULL),
dc AS (SELECT DISTINCT customer_id AS k FROM change_requests WHERE target = 'customer' AND action = 'delete' AND customer_id IS NOT NULL),
gr AS (SELECT DISTINCT roomid, hotelid FROM rooms WHERE hotelid IN (SELECT k FROM dh))
SELECT DISTINCT * FROM (
  SELECT 'hotels' AS table_name, CAST(hotelid AS VARCHAR) AS row_key FROM hotels WHERE hotelid IN (SELECT k FROM dh)
  UNION ALL SELECT 'rooms', CAST(roomid AS VARCHAR) || ':' || CAST(hotelid AS VARCHAR) FROM gr
  UNION ALL SELECT 'bookings', CAST(bookingid AS VARCHAR) FROM bookings b WHERE EXISTS (SELECT 1 FROM gr WHERE gr.roomid = b.roomid AND gr.hotelid = b.hotelid)
  UNION ALL SELECT 'rentings', CAST(rentingid AS VARCHAR) FROM rentings b WHERE EXISTS (SELECT 1 FROM gr WHERE gr.roomid = b.roomid AND gr.hotelid = b.hotelid)
     OR customerid IN (SELECT k FROM dc)
  UNION ALL SELECT 'customers', CAST(customerid AS VARCHAR) FROM customers WHERE customerid IN (SELECT k FROM dc)
)
"""

DELETE_SET_NULL_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'bookings' AS table_name, CAST(bookingid AS VARCHAR) AS row_key, 'customerid' AS column_name FROM bookings
   WHERE customerid IN (SELECT customer_id FROM change_requests WHERE target = 'customer' AND action = 'delete')
  UNION ALL SELECT 'rentings', CAST(rentingid AS VARCHAR), 'employeeid' FROM rentings
   WHERE employeeid IN (SELECT employee_id FROM change_requests WHERE target = 'employee' AND action = 'delete')
)
"""

DELETE_BLOCKERS_SQL = """
SELECT DISTINCT 'hotel' AS target, hotel_id AS id, 'has_employees' AS blocker FROM change_requests c
 WHERE target = 'hotel' AND action = 'delete' AND EXISTS (SELECT 1 FROM employees e WHERE e.hotelid = c.hotel_id)
UNION
SELECT DISTINCT 'employee', employee_id, 'is_manager' FROM change_requests c
 WHERE target = 'employee' AND action = 'delete' AND EXISTS (SELECT 1 FROM hotels h WHERE h.managerid = c.employee_id)
"""
