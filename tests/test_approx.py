"""Approximate statistics within their stated error bounds of exact values."""

from __future__ import annotations

import duckdb
import pytest

from innkeep.operators import approx
from innkeep.sources.tables import Lodging

SIZES = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("size", SIZES)
def test_distinct_guests_within_five_percent(spark, tables_root, size):
    folder = f"{tables_root}/{size}"
    got = {(r.hotelid, r.month): r.guests_estimate for r in approx.approx_distinct_guests_by_hotel_month(Lodging(spark, folder)).collect()}
    exact = duckdb.sql(
        f"""SELECT hotelid, CAST(date_trunc('month', startdate) AS DATE), count(DISTINCT customerid) FROM (
              SELECT hotelid, customerid, startdate FROM '{folder}/bookings.parquet'
              UNION ALL SELECT hotelid, customerid, startdate FROM '{folder}/rentings.parquet')
            WHERE customerid IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    assert set(got) == {(h, m) for h, m, _ in exact}
    for h, m, n in exact:
        assert abs(got[(h, m)] - n) <= 0.05 * n


@pytest.mark.parametrize("size", SIZES)
def test_stay_length_quantile_ranks(spark, tables_root, size):
    folder = f"{tables_root}/{size}"
    got = {r.chainid: (r.p50, r.p90, r.p99) for r in approx.approx_stay_length_quantiles(Lodging(spark, folder)).collect()}
    rows = duckdb.sql(
        f"""SELECT h.chainid, r.enddate - r.startdate FROM '{folder}/rentings.parquet' r
            JOIN '{folder}/hotels.parquet' h ON r.hotelid = h.hotelid
            WHERE h.chainid IS NOT NULL AND r.enddate - r.startdate > 0"""
    ).fetchall()
    by_chain = {}
    for c, n in rows:
        by_chain.setdefault(c, []).append(n)
    assert set(got) == set(by_chain)
    for c, lengths in by_chain.items():
        lengths.sort()
        n = len(lengths)
        for q, v in zip((0.5, 0.9, 0.99), got[c]):
            assert v in lengths
            ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


@pytest.mark.parametrize("size", SIZES)
def test_heavy_rooms(spark, tables_root, size):
    folder = f"{tables_root}/{size}"
    db = Lodging(spark, folder)
    got = {r.room_id: (r.requests_estimate, r.share) for r in approx.approx_top_requested_rooms(db.feed("booking_requests")).collect()}
    counts = dict(duckdb.sql(
        f"SELECT room_id, count(DISTINCT seq) FROM '{folder}/booking_requests.parquet' WHERE room_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    n = sum(counts.values())
    for room, c in counts.items():
        if c >= 0.01 * n:
            assert room in got
        if c < 0.005 * n:
            assert room not in got
    for room, (est, share) in got.items():
        assert abs(est - counts[room]) <= 0.001 * n
        assert abs(share - est / n) < 1e-12
