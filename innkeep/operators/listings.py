"""Listings and small derived views of the inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions import price_label, skip_empty, view_label
from innkeep.operators.search import distinct_rooms
from innkeep.sources.tables import Lodging


def list_chains(db: Lodging) -> DataFrame:
    """All chains with contact details (every column but ``rating``)."""
    return db.hotelchains.select("chainid", "cname", "num_of_hotels", "caddress", "cemail", "cphone")


def list_hotels(db: Lodging, chain_id=None) -> DataFrame:
    """Hotels, optionally of one chain; every column but ``hname``."""
    h = db.hotels
    if not skip_empty(chain_id):
        h = h.where(F.col("chainid") == F.lit(chain_id))
    return h.select("hotelid", "haddress", "num_of_rooms", "hemail", "hphone", "chainid", "managerid")


def list_employees(db: Lodging, hotel_id=None) -> DataFrame:
    """Employees, optionally of one hotel, with all nine columns."""
    e = db.employees
    if not skip_empty(hotel_id):
        e = e.where(F.col("hotelid") == F.lit(hotel_id))
    return e.select(
        "employeeid", "efirstname", "elastname", "ssnsin", "eaddress", "hotelid", "erole", "ephone", "eemail"
    )


def room_count(db: Lodging) -> DataFrame:
    """Number of room rows, copies included; one row."""
    return db.rooms.agg(F.count(F.lit(1)).alias("rooms"))


def room_labels(db: Lodging) -> DataFrame:
    """Display labels per room: amenity list, nightly price and view."""
    return distinct_rooms(db.rooms).select(
        "roomid",
        "hotelid",
        F.array_join("amenities", ", ").alias("amenities_label"),
        price_label("price").alias("price_label"),
        view_label("view").alias("view_label"),
    )


LIST_CHAINS_SQL = "SELECT chainid, cname, num_of_hotels, caddress, cemail, cphone FROM hotelchains"

LIST_HOTELS_SQL = "SELECT hotelid, haddress, num_of_rooms, hemail, hphone, chainid, managerid FROM hotels"

LIST_EMPLOYEES_SQL = (
    "SELECT employeeid, efirstname, elastname, ssnsin, eaddress, hotelid, erole, ephone, eemail FROM employees"
)

ROOM_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS rooms FROM rooms"
