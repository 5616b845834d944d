"""Bulk load of the legacy tab-separated export into typed tables.

Each input row is one line of an export file named ``hotels``, ``rooms`` or
``employees``.  Fields follow that table's column order (without the columns
the legacy layout lacks); ``\\N`` is NULL, booleans are ``t``/``f`` and text
arrays are written ``{a,"b c"}`` with ``{}`` the empty array.  A line is
rejected when its field count is wrong or a numeric, decimal, boolean or
array field does not parse; rejected lines go to a quarantine table with
the reason.  Parsing is column expressions only, so it runs in the scan's
tasks without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.schema import TABLE_DDL
from innkeep.sources.tables import conform

NULL_TOKEN = r"\N"

# Field layout per export file: (column, kind); kinds are text, long, int,
# decimal, bool and array.
LAYOUTS = {
    "hotels": [
        ("hotelid", "long"), ("chainid", "long"), ("haddress", "text"), ("hname", "text"),
        ("num_of_rooms", "int"), ("hemail", "text"), ("hphone", "text"), ("managerid", "long"),
    ],
    "rooms": [
        ("roomid", "long"), ("hotelid", "long"), ("price", "decimal"), ("view", "text"),
        ("amenities", "array"), ("problems", "array"), ("extendable", "bool"), ("capacity", "int"),
    ],
    "employees": [
        ("employeeid", "long"), ("efirstname", "text"), ("elastname", "text"), ("ssnsin", "int"),
        ("eaddress", "text"), ("hotelid", "long"), ("erole", "text"),
    ],
}

_QUOTED = r'"(?:[^"\\]|\\.)*"'
_BARE = r'[^,{}"\\]+'
_ELEMENT = f"(?:{_QUOTED}|{_BARE})"
ARRAY_PATTERN = rf"^\{{(?:{_ELEMENT}(?:,{_ELEMENT})*)?\}}$"


def text_array(raw: Column) -> Column:
    """``{a,"b c"}`` to an array of strings; quoted elements lose their quotes
    and escapes, an unquoted NULL is a NULL element, ``{}`` is empty.  NULL
    when the text is not an array literal."""
    inner = F.regexp_extract(raw, r"^\{(.*)\}$", 1)
    tokens = F.regexp_extract_all(inner, F.lit(f"({_QUOTED}|{_BARE})"), 1)

    def element(t: Column) -> Column:
        unquoted = F.regexp_replace(F.regexp_replace(t, r'^"|"$', ""), r"\\(.)", "$1")
        return F.when(t.startswith('"'), unquoted).when(F.upper(t) == "NULL", F.lit(None)).otherwise(t)

    return F.when(raw.rlike(ARRAY_PATTERN), F.transform(tokens, element))


def _parse(raw: Column, kind: str) -> Column:
    if kind == "text":
        return raw
    if kind == "long":
        return raw.try_cast("bigint")
    if kind == "int":
        return raw.try_cast("int")
    if kind == "decimal":
        return raw.try_cast("decimal(10,2)")
    if kind == "bool":
        return F.when(raw == "t", F.lit(True)).when(raw == "f", F.lit(False))
    if kind == "array":
        return text_array(raw)
    raise ValueError(kind)


def load_dump_lines(lines: DataFrame) -> dict[str, DataFrame]:
    """Parse export lines.

    Returns ``status`` (``line_no, file_name, status``), ``quarantine``
    (rejected lines with ``reason``) and one typed DataFrame per table.
    """
    clean = F.regexp_replace(F.regexp_replace(F.col("line"), r" +$", ""), "\r$", "")
    clean = F.regexp_replace(clean, r" +$", "")
    base = lines.select("line_no", "file_name", "line", F.split(clean, "\t", -1).alias("_f"))
    parsed = {}
    checks = []
    for file_name, layout in LAYOUTS.items():
        mine = F.col("file_name") == file_name
        count_ok = F.size("_f") == len(layout)
        for i, (col, kind) in enumerate(layout):
            raw = F.col("_f")[i]
            value = F.when(raw == NULL_TOKEN, F.lit(None)).otherwise(_parse(raw, kind))
            parsed[(file_name, col)] = value
            if kind != "text":
                bad = mine & count_ok & (raw != NULL_TOKEN) & value.isNull()
                checks.append((bad, f"bad_{col}"))
        checks.insert(0, (mine & ~count_ok, "field_count"))
    known = F.col("file_name").isin(list(LAYOUTS))
    reason = F.when(~known, F.lit("unknown_file"))
    for cond, name in checks:
        reason = reason.when(cond, F.lit(name))
    judged = base.withColumn("reason", reason)
    status = judged.select(
        "line_no", "file_name", F.when(F.col("reason").isNull(), "loaded").otherwise("rejected").alias("status")
    )
    out = {
        "status": status,
        "quarantine": judged.where(F.col("reason").isNotNull()).select("line_no", "file_name", "line", "reason"),
    }
    loaded = judged.where(F.col("reason").isNull())
    for file_name, layout in LAYOUTS.items():
        rows = loaded.where(F.col("file_name") == file_name).select(
            *[parsed[(file_name, col)].alias(col) for col, _ in layout]
        )
        out[file_name] = conform(rows, TABLE_DDL[file_name])
    return out
