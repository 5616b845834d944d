"""Clusters against a union-find over all links; labels against plain Python."""

from __future__ import annotations

import decimal
import re

import duckdb
import pytest

from innkeep.operators import identity
from innkeep.plans import inventory, stays


def _norm(s):
    if s is None:
        return None
    return re.sub(r"\s+", " ", s).strip().lower()


def _clusters(folder):
    rows = duckdb.sql(f"SELECT DISTINCT customerid, firstname, lastname, address FROM '{folder}/customers.parquet'").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by_key = {}
    for cid, fn, ln, ad in rows:
        parent.setdefault(cid, cid)
        keys = []
        if ad is not None:
            keys.append(("a", _norm(ad)))
        f, l = _norm(fn), _norm(ln)
        if f and l:
            keys.append(("n", f, l))
        for k in keys:
            if k in first_by_key:
                union(cid, first_by_key[k])
            else:
                first_by_key[k] = cid
    comps = {}
    for cid in parent:
        comps.setdefault(find(cid), []).append(cid)
    out = {}
    for members in comps.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


@pytest.mark.parametrize("size", ["sf0.001", "odd", "sf0.01"])
def test_linked_clusters_match_union_find(spark, tables_root, size):
    folder = f"{tables_root}/{size}"
    got = {r.customerid: (r.cluster_id, r.size) for r in stays.linked_customer_clusters(spark, folder).collect()}
    assert got == _clusters(folder)


def _price_label(p):
    if p is None or p == 0:
        return "$null/night"
    text = format(decimal.Decimal(p), "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return f"${text}/night"


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_room_labels(spark, tables_root, size):
    folder = f"{tables_root}/{size}"
    rows = duckdb.sql(
        f"SELECT DISTINCT roomid, hotelid, amenities, price, \"view\" FROM '{folder}/rooms.parquet'"
    ).fetchall()
    want = {}
    for roomid, hotelid, amenities, price, view in rows:
        label = None if amenities is None else ", ".join(a for a in amenities if a is not None)
        want[(roomid, hotelid)] = (label, _price_label(price), "Not specified" if not view else view)
    got = {
        (r.roomid, r.hotelid): (r.amenities_label, r.price_label, r.view_label)
        for r in inventory.room_labels(spark, folder).collect()
    }
    assert got == want


def test_price_label_examples(spark):
    from pyspark.sql import functions as F

    from innkeep.functions import price_label

    df = spark.createDataFrame(
        [(decimal.Decimal("140.50"),), (decimal.Decimal("99.00"),), (decimal.Decimal("-45.00"),), (None,),
         (decimal.Decimal("0.00"),), (decimal.Decimal("100.00"),)],
        "p decimal(10,2)",
    )
    got = [r[0] for r in df.select(price_label(F.col("p"))).collect()]
    assert got == ["$140.5/night", "$99/night", "$-45/night", "$null/night", "$null/night", "$100/night"]


def test_labels_cross_a_long_chain(spark):
    """Made-up links: each customer shares one key with the next, in two chains."""
    edges = [(i, f"k{i + d}") for i in range(1, 121) for d in (0, 1) if (i, d) != (60, 1)]
    got = {r.customerid: r.label for r in identity.connected_labels(spark.createDataFrame(edges, "customerid long, key string")).collect()}
    assert got == {i: 1 if i <= 60 else 61 for i in range(1, 121)}
