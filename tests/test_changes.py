"""Change-request jobs against one-at-a-time models, and patch semantics."""

from __future__ import annotations

import pytest

from innkeep.plans import changes as jobs
from tests import sequential

SIZES = ["sf0.001", "odd", "sf0.01"]
JOBS = [
    "update_customers", "delete_customers", "update_hotels", "delete_hotels",
    "update_rooms", "delete_rooms", "update_employees", "delete_employees",
]


def _outcomes(df):
    return {r.seq: tuple(v for k, v in r.asDict().items() if k != "seq") for r in df.collect()}


@pytest.mark.parametrize("size", SIZES)
@pytest.mark.parametrize("name", JOBS)
def test_change_job_matches_sequential(spark, tables_root, name, size):
    folder = f"{tables_root}/{size}"
    got = _outcomes(getattr(jobs, name)(spark, folder))
    assert got == getattr(sequential, name)(folder)


@pytest.mark.parametrize("size", SIZES)
def test_create_customers_matches_sequential(spark, tables_root, size):
    folder = f"{tables_root}/{size}"
    got = _outcomes(jobs.create_customers(spark, folder))
    assert got == sequential.create_customers(folder)
