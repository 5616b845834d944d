"""Loading, exporting and publishing: parsers against plain Python, exact
round trips, JSON with nulls kept."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import os
import re

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from innkeep.operators import history
from innkeep.schema import TABLES
from innkeep.sources.dump import LAYOUTS, load_dump_lines
from innkeep.sources.publish import CLUSTERING, publish_clustered_tables
from innkeep.sources.tables import Lodging
from tests.compare import assert_same, spark_rows

ELEMENT = re.compile(r'"((?:[^"\\]|\\.)*)"|([^,{}"\\]+)')


def _array(raw):
    if not (raw.startswith("{") and raw.endswith("}")):
        return None
    inner = raw[1:-1]
    if inner == "":
        return []
    out, pos = [], 0
    while True:
        m = ELEMENT.match(inner, pos)
        if not m:
            return None
        if m.group(1) is not None:
            out.append(re.sub(r"\\(.)", r"\1", m.group(1)))
        else:
            out.append(None if m.group(2).upper() == "NULL" else m.group(2))
        pos = m.end()
        if pos == len(inner):
            return out
        if inner[pos] != ",":
            return None
        pos += 1


def _parse(value, kind):
    if value == "\\N":
        return True, None
    try:
        if kind == "text":
            return True, value
        if kind in ("long", "int"):
            v = int(value.strip())
            if kind == "int" and not -(2**31) <= v < 2**31:
                return False, None
            return True, v
        if kind == "decimal":
            return True, decimal.Decimal(value.strip()).quantize(decimal.Decimal("0.01"))
        if kind == "bool":
            return (value in ("t", "f")), value == "t"
        if kind == "array":
            a = _array(value)
            return a is not None, a
    except (ValueError, decimal.InvalidOperation):
        return False, None
    raise ValueError(kind)


def _expected(folder):
    rows = duckdb.sql(f"SELECT line_no, file_name, line FROM '{folder}/dump_lines.parquet'").fetchall()
    status = {}
    for line_no, name, line in rows:
        text = re.sub(" +$", "", line)
        text = re.sub("\r$", "", text)
        text = re.sub(" +$", "", text)
        fields = text.split("\t")
        layout = LAYOUTS.get(name)
        ok = layout is not None and len(fields) == len(layout)
        if ok:
            ok = all(_parse(f, kind)[0] for f, (_, kind) in zip(fields, layout))
        status[line_no] = "loaded" if ok else "rejected"
    return status


def test_dump_values_and_arrays(spark):
    # Lines made up for the test, in the legacy export layout.
    lines = spark.createDataFrame(
        [
            (1, "rooms", '5\t7\t12.50\tsea\t{a,"b c","d\\"e",NULL}\t{}\tt\t2'),
            (2, "rooms", "6\t7\tn/a\tsea\t{}\t{}\tt\t2"),
            (3, "rooms", "6\t7\t10\tsea\t{}\t{}\tyes\t2"),
            (4, "hotels", "9\t\\N\t1 Main St\tInn\t10\tinn@example.com\t555\t\\N\r"),
            (5, "employees", "3\tAna\tLi\t77\t2 Side St\t9"),
            (6, "rooms", "8\t7\t10\tsea\t{a,b\t{}\tf\t2  "),
        ],
        "line_no bigint, file_name string, line string",
    )
    out = load_dump_lines(lines)
    status = {r.line_no: r.status for r in out["status"].collect()}
    assert status == {1: "loaded", 2: "rejected", 3: "rejected", 4: "loaded", 5: "rejected", 6: "rejected"}
    room = out["rooms"].collect()[0]
    assert room.amenities == ["a", "b c", 'd"e', None] and room.problems == [] and room.extendable is True
    assert room.price == decimal.Decimal("12.50") and room.area is None
    hotel = out["hotels"].collect()[0]
    assert hotel.chainid is None and hotel.managerid is None and hotel.hphone == "555"
    reasons = {r.line_no: r.reason for r in out["quarantine"].collect()}
    assert reasons == {2: "bad_price", 3: "bad_extendable", 5: "field_count", 6: "bad_amenities"}


def test_json_keeps_nulls(spark, tmp_path):
    from innkeep.sources.sinks import write_json_lines

    df = spark.createDataFrame([(1, None, [])], "a bigint, b string, c array<string>")
    write_json_lines(df, str(tmp_path / "j"))
    files = [f for f in os.listdir(tmp_path / "j") if f.endswith(".json")]
    text = "".join(open(tmp_path / "j" / f).read() for f in files)
    assert json.loads(text.strip()) == {"a": 1, "b": None, "c": []}


def test_histories_keep_customers_together_and_in_order(spark):
    """Made-up stays, half of them of one customer."""
    day = dt.date(2026, 1, 1)
    rows = [(i, 7 if i % 2 else i % 20, None if i % 50 == 1 else day + dt.timedelta(i * 37 % 400)) for i in range(2000)]
    stays = spark.createDataFrame(rows, "stay_id long, customerid long, startdate date").repartition(6)
    grouped = history.grouped_by_customer(stays, 8)
    got = [tuple(r) for r in grouped.collect()]
    assert got == sorted(rows, key=lambda r: (r[1], r[2] is not None, -r[2].toordinal() if r[2] else 0, r[0]))
    assert grouped.where("customerid = 7").select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("size", ["odd"])
def test_published_tables_hold_the_same_rows_in_order(spark, tables_root, tmp_path, size):
    db = Lodging(spark, f"{tables_root}/{size}")
    counts = {r.table_name: r.row_count for r in publish_clustered_tables(db, str(tmp_path)).collect()}
    published = Lodging(spark, str(tmp_path))
    for name in TABLES:
        got, want = published.table(name), db.table(name)
        assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in want.schema]
        assert_same(spark_rows(got), spark_rows(want), label=name)
        assert counts[name] == want.count()
    for name, columns in CLUSTERING.items():
        for file in glob.glob(f"{tmp_path}/{name}*/*.parquet"):
            keys = [tuple(r.values()) for r in pq.read_table(file, columns=columns).to_pylist() if None not in r.values()]
            assert keys == sorted(keys)
