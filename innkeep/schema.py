"""Canonical schemas, keys and vocabularies of the lodging tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Stored tables, in canonical column order.
TABLE_DDL: dict[str, str] = {
    "hotelchains": (
        "chainid bigint, cname string, num_of_hotels int, caddress string, "
        "rating int, cemail string, cphone string"
    ),
    "hotels": (
        "hotelid bigint, chainid bigint, haddress string, hname string, "
        "num_of_rooms int, hemail string, hphone string, managerid bigint"
    ),
    "rooms": (
        "roomid bigint, hotelid bigint, price decimal(10,2), view string, "
        "amenities array<string>, problems array<string>, extendable boolean, "
        "capacity int, area string"
    ),
    "customers": (
        "customerid bigint, firstname string, lastname string, address string, "
        "dateofregistration date"
    ),
    "employees": (
        "employeeid bigint, efirstname string, elastname string, ssnsin int, "
        "eaddress string, hotelid bigint, erole string, ephone string, eemail string"
    ),
    "bookings": (
        "bookingid bigint, roomid bigint, hotelid bigint, customerid bigint, "
        "startdate date, enddate date, status string"
    ),
    "rentings": (
        "rentingid bigint, roomid bigint, hotelid bigint, customerid bigint, "
        "employeeid bigint, startdate date, enddate date, status string"
    ),
}

# Request feeds; `seq` is arrival order and `ts` the client's UTC instant.
FEED_DDL: dict[str, str] = {
    "booking_requests": (
        "seq bigint, ts timestamp, room_id bigint, customer_id bigint, "
        "start_date string, end_date string, "
        "guest struct<firstname:string,lastname:string,address:string>"
    ),
    "renting_requests": (
        "seq bigint, ts timestamp, room_id bigint, customer_id bigint, "
        "employee_id bigint, booking_id bigint, start_date string, end_date string"
    ),
    "change_requests": (
        "seq bigint, ts timestamp, target string, action string, customer_id bigint, "
        "hotel_id bigint, room_id bigint, employee_id bigint, "
        "customer struct<firstname:string,lastname:string,address:string>, "
        "hotel struct<chain_id:bigint,address:string,num_of_rooms:int,email:string,"
        "phone:string,manager_id:bigint>, "
        "room struct<hotel_id:bigint,price:decimal(10,2),capacity:int,view:string,"
        "extendable:boolean,problems:array<string>>, "
        "employee struct<firstname:string,lastname:string,address:string,hotel_id:bigint,"
        "role:string,phone:string,email:string,sin:int>"
    ),
    "search_requests": (
        "seq bigint, ts timestamp, start_date string, end_date string, capacity int, "
        "area string, hotel_chain string, max_price double, view string, hotel_category int"
    ),
    "dump_lines": "line_no bigint, file_name string, line string",
}

# Primary keys.  Rooms are keyed by (roomid, hotelid) although lookups use
# roomid alone; the audits report room ids used under two hotels.
PRIMARY_KEYS: dict[str, list[str]] = {
    "hotelchains": ["chainid"],
    "hotels": ["hotelid"],
    "rooms": ["roomid", "hotelid"],
    "customers": ["customerid"],
    "employees": ["employeeid"],
    "bookings": ["bookingid"],
    "rentings": ["rentingid"],
}

TABLES = list(TABLE_DDL)

# Status values.
BOOKED = "Booked"
CANCELLED = "Cancelled"
CHECKED_IN = "CheckedIn"
CHECKED_OUT = "CheckedOut"
ACTIVE = "Active"


def struct_type(ddl: str) -> T.StructType:
    """Parse a DDL column list into a StructType."""
    return T._parse_datatype_string(ddl)


def table_schema(name: str) -> T.StructType:
    return struct_type(TABLE_DDL[name])


def feed_schema(name: str) -> T.StructType:
    return struct_type(FEED_DDL[name])
