"""Plain sequential models of the order-dependent jobs, one request at a time.

They read the Parquet tables through DuckDB and follow the rules literally,
so the Spark jobs can be compared with them.
"""

from __future__ import annotations

import datetime as dt
import re

import duckdb

DAY = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")


def parse_day(s):
    if s is None or not DAY.match(s):
        return None
    y, m, d = (int(x) for x in s.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql.replace("{f}", folder)).fetchall()


def _clash(start, end, s, e):
    a = start is not None and end is not None and start <= e and end >= s
    b = start is not None and s <= start <= e
    return a or b


def _room_hotels(folder):
    return dict(rows(folder, "SELECT roomid, min(hotelid) FROM '{f}/rooms.parquet' GROUP BY roomid"))


def admit_bookings(folder, requests=None, customer_ids=None, guest=False):
    """Outcomes {seq: (accepted, reason, bookingid)} for booking admission."""
    if requests is None:
        requests = rows(
            folder,
            "SELECT DISTINCT seq, room_id, customer_id, start_date, end_date FROM "
            "'{f}/booking_requests.parquet' WHERE guest IS NULL ORDER BY seq",
        )
    custs = customer_ids
    if custs is None:
        custs = {r[0] for r in rows(folder, "SELECT DISTINCT customerid FROM '{f}/customers.parquet'")}
    room_hotel = _room_hotels(folder)
    stored = {}
    for roomid, s, e in rows(folder, "SELECT roomid, startdate, enddate FROM '{f}/bookings.parquet' WHERE status = 'Booked'"):
        stored.setdefault(roomid, []).append((s, e))
    next_id = rows(folder, "SELECT coalesce(max(bookingid), 0) FROM '{f}/bookings.parquet'")[0][0]
    accepted = {}
    out = {}
    for seq, room, cust, sd, ed in requests:
        s, e = parse_day(sd), parse_day(ed)
        if room is None or cust is None:
            reason = "missing_field"
        elif s is None or e is None:
            reason = "bad_date"
        elif e <= s:
            reason = "bad_range"
        elif cust not in custs:
            reason = "customer_not_found"
        elif room not in room_hotel:
            reason = "room_not_found"
        elif any(_clash(a, b, s, e) for a, b in stored.get(room, [])) or any(
            a <= e and b >= s for a, b in accepted.get(room, [])
        ):
            reason = "room_unavailable"
        else:
            reason = None
        if reason is None:
            next_id += 1
            accepted.setdefault(room, []).append((s, e))
            out[seq] = (True, None, next_id)
        else:
            out[seq] = (False, reason, None)
    return out


def admit_rentings(folder):
    requests = rows(
        folder,
        "SELECT DISTINCT seq, room_id, customer_id, employee_id, start_date, end_date FROM "
        "'{f}/renting_requests.parquet' ORDER BY seq",
    )
    custs = {r[0] for r in rows(folder, "SELECT DISTINCT customerid FROM '{f}/customers.parquet'")}
    emps = {r[0] for r in rows(folder, "SELECT DISTINCT employeeid FROM '{f}/employees.parquet'")}
    room_hotel = _room_hotels(folder)
    stored = {}
    for roomid, s, e in rows(folder, "SELECT roomid, startdate, enddate FROM '{f}/rentings.parquet'"):
        stored.setdefault(roomid, []).append((s, e))
    next_id = rows(folder, "SELECT coalesce(max(rentingid), 0) FROM '{f}/rentings.parquet'")[0][0]
    accepted = {}
    out = {}
    for seq, room, cust, emp, sd, ed in requests:
        s, e = parse_day(sd), parse_day(ed)
        if room is None or cust is None or emp is None:
            reason = "missing_field"
        elif s is None or e is None:
            reason = "bad_date"
        elif e <= s:
            reason = "bad_range"
        elif room not in room_hotel:
            reason = "room_not_found"
        elif emp not in emps:
            reason = "employee_not_found"
        elif any(_clash(a, b, s, e) for a, b in stored.get(room, [])) or any(
            a <= e and b >= s for a, b in accepted.get(room, [])
        ):
            reason = "room_unavailable"
        elif cust not in custs:
            reason = "customer_not_found"
        else:
            reason = None
        if reason is None:
            next_id += 1
            accepted.setdefault(room, []).append((s, e))
            out[seq] = (True, None, next_id)
        else:
            out[seq] = (False, reason, None)
    return out


def register_and_book(folder):
    reqs = rows(
        folder,
        "SELECT DISTINCT seq, room_id, start_date, end_date, guest.firstname, guest.lastname, guest.address "
        "FROM '{f}/booking_requests.parquet' WHERE guest IS NOT NULL ORDER BY seq",
    )
    next_cust = rows(folder, "SELECT coalesce(max(customerid), 0) FROM '{f}/customers.parquet'")[0][0]
    made = {}
    booking_reqs = []
    for seq, room, sd, ed, fn, ln, ad in reqs:
        if fn is None or ln is None or ad is None:
            made[seq] = None
        else:
            next_cust += 1
            made[seq] = next_cust
            booking_reqs.append((seq, room, next_cust, sd, ed))
    booked = admit_bookings(folder, booking_reqs, customer_ids=set(v for v in made.values() if v))
    out = {}
    for seq, *_ in reqs:
        cid = made[seq]
        if cid is None:
            out[seq] = (None, "missing_field", False, "customer_not_created", None)
        else:
            acc, reason, bid = booked[seq]
            out[seq] = (cid, None, acc, reason, bid)
    return out


def create_customers(folder, as_of=None):
    reqs = rows(
        folder,
        "SELECT seq, customer_id, customer.firstname, customer.lastname, customer.address "
        "FROM '{f}/change_requests.parquet' WHERE target = 'customer' AND action = 'create' ORDER BY seq",
    )
    stored = {r[0] for r in rows(folder, "SELECT DISTINCT customerid FROM '{f}/customers.parquet'")}
    m = max(stored) if stored else 0
    used = set(stored)
    out = {}
    for seq, cid, fn, ln, ad in reqs:
        if fn is None or ln is None or ad is None:
            out[seq] = (False, "missing_field", None)
        elif cid is not None and cid != 0:
            if cid in used:
                out[seq] = (False, "duplicate_id", None)
            else:
                used.add(cid)
                m = max(m, cid)
                out[seq] = (True, None, cid)
        else:
            m += 1
            used.add(m)
            out[seq] = (True, None, m)
    return out


def _set(folder, sql):
    return {r[0] for r in rows(folder, sql)}


def _changes(folder, target, action, cols):
    return rows(
        folder,
        f"SELECT seq, {cols} FROM '{{f}}/change_requests.parquet' "
        f"WHERE target = '{target}' AND action = '{action}' ORDER BY seq",
    )


def _active(folder, col):
    return _set(folder, f"SELECT {col} FROM '{{f}}/bookings.parquet' UNION SELECT {col} FROM '{{f}}/rentings.parquet'")


def update_customers(folder):
    stored = _set(folder, "SELECT customerid FROM '{f}/customers.parquet'")
    active = _active(folder, "customerid")
    out = {}
    for seq, cid, fn, ln, ad, has in _changes(folder, "customer", "update",
                                               "customer_id, customer.firstname, customer.lastname, customer.address, customer IS NOT NULL"):
        if cid is None or not has or fn is None or ln is None or ad is None:
            out[seq] = (False, "missing_field")
        elif cid not in stored:
            out[seq] = (False, "customer_not_found")
        elif cid in active:
            out[seq] = (False, "has_activity")
        else:
            out[seq] = (True, None)
    return out


def delete_customers(folder):
    stored = _set(folder, "SELECT customerid FROM '{f}/customers.parquet'")
    active = _active(folder, "customerid")
    out = {}
    for seq, cid in _changes(folder, "customer", "delete", "customer_id"):
        if cid is None or cid not in stored:
            out[seq] = (False, "customer_not_found")
        elif cid in active:
            out[seq] = (False, "has_activity")
        else:
            stored.discard(cid)
            out[seq] = (True, None)
    return out


def update_hotels(folder):
    hotels = dict(rows(folder, "SELECT hotelid, managerid FROM '{f}/hotels.parquet'"))
    stored_mgr = {}
    for hid, m in hotels.items():
        if m is not None:
            stored_mgr.setdefault(m, set()).add(hid)
    chains = _set(folder, "SELECT chainid FROM '{f}/hotelchains.parquet'")
    emps = _set(folder, "SELECT employeeid FROM '{f}/employees.parquet'")
    used_rooms = _active(folder, "roomid")
    active = _set(folder, "SELECT DISTINCT hotelid FROM '{f}/rooms.parquet'")
    active = {h for h, r in rows(folder, "SELECT hotelid, roomid FROM '{f}/rooms.parquet'") if r in used_rooms}
    claimed = {}
    out = {}
    for seq, hid, chain, mgr in _changes(folder, "hotel", "update", "hotel_id, hotel.chain_id, hotel.manager_id"):
        if hid is None or hid not in hotels:
            r = "hotel_not_found"
        elif chain is not None and chain not in chains:
            r = "chain_not_found"
        elif mgr is not None and mgr not in emps:
            r = "employee_not_found"
        elif chain is not None and hid in active:
            r = "has_activity"
        elif mgr is not None and (stored_mgr.get(mgr, set()) - {hid} or (mgr in claimed and claimed[mgr] != hid)):
            r = "manager_taken"
        else:
            r = None
            if mgr is not None:
                claimed.setdefault(mgr, hid)
        out[seq] = (r is None, r)
    return out


def delete_hotels(folder):
    hotels = _set(folder, "SELECT hotelid FROM '{f}/hotels.parquet'")
    used_rooms = _active(folder, "roomid")
    active = {h for h, r in rows(folder, "SELECT hotelid, roomid FROM '{f}/rooms.parquet'") if r in used_rooms}
    staffed = _set(folder, "SELECT hotelid FROM '{f}/employees.parquet'")
    out = {}
    for seq, hid in _changes(folder, "hotel", "delete", "hotel_id"):
        if hid is None or hid not in hotels:
            r = "hotel_not_found"
        elif hid in active:
            r = "has_activity"
        elif hid in staffed:
            r = "has_employees"
        else:
            r = None
            hotels.discard(hid)
        out[seq] = (r is None, r)
    return out


def update_rooms(folder):
    rooms = _set(folder, "SELECT roomid FROM '{f}/rooms.parquet'")
    hotels = _set(folder, "SELECT hotelid FROM '{f}/hotels.parquet'")
    active = _active(folder, "roomid")
    out = {}
    for seq, rid, to in _changes(folder, "room", "update", "room_id, room.hotel_id"):
        if rid is None or rid not in rooms:
            r = "room_not_found"
        elif to is not None and to not in hotels:
            r = "hotel_not_found"
        elif to is not None and rid in active:
            r = "has_activity"
        else:
            r = None
        out[seq] = (r is None, r)
    return out


def delete_rooms(folder):
    rooms = _set(folder, "SELECT roomid FROM '{f}/rooms.parquet'")
    active = _active(folder, "roomid")
    out = {}
    for seq, rid in _changes(folder, "room", "delete", "room_id"):
        if rid is None or rid not in rooms:
            r = "room_not_found"
        elif rid in active:
            r = "has_activity"
        else:
            r = None
            rooms.discard(rid)
        out[seq] = (r is None, r)
    return out


def update_employees(folder):
    emps = _set(folder, "SELECT employeeid FROM '{f}/employees.parquet'")
    hotels = _set(folder, "SELECT hotelid FROM '{f}/hotels.parquet'")
    managers = _set(folder, "SELECT managerid FROM '{f}/hotels.parquet'")
    active = _set(folder, "SELECT employeeid FROM '{f}/rentings.parquet'")
    out = {}
    for seq, eid, to in _changes(folder, "employee", "update", "employee_id, employee.hotel_id"):
        if eid is None or eid not in emps:
            r = "employee_not_found"
        elif to is not None and to not in hotels:
            r = "hotel_not_found"
        elif to is not None and eid in managers:
            r = "is_manager"
        elif to is not None and eid in active:
            r = "has_activity"
        else:
            r = None
        out[seq] = (r is None, r)
    return out


def delete_employees(folder):
    emps = _set(folder, "SELECT employeeid FROM '{f}/employees.parquet'")
    managers = _set(folder, "SELECT managerid FROM '{f}/hotels.parquet'")
    active = _set(folder, "SELECT employeeid FROM '{f}/rentings.parquet'")
    out = {}
    for seq, eid in _changes(folder, "employee", "delete", "employee_id"):
        if eid is None or eid not in emps:
            r = "employee_not_found"
        elif eid in managers:
            r = "is_manager"
        elif eid in active:
            r = "has_activity"
        else:
            r = None
            emps.discard(eid)
        out[seq] = (r is None, r)
    return out


def apply_change_feed(folder):
    """The whole change feed, one request at a time against changing tables.

    Returns (outcomes, customers ids, hotels {id: (chainid, managerid)},
    room rows {(roomid, hotelid)}, employees {id: hotelid})."""
    customers = _set(folder, "SELECT customerid FROM '{f}/customers.parquet'")
    hotels = {h: (c, m) for h, c, m in rows(folder, "SELECT hotelid, chainid, managerid FROM '{f}/hotels.parquet'")}
    room_rows = set(rows(folder, "SELECT roomid, hotelid FROM '{f}/rooms.parquet'"))
    employees = dict(rows(folder, "SELECT employeeid, hotelid FROM '{f}/employees.parquet'"))
    chains = _set(folder, "SELECT chainid FROM '{f}/hotelchains.parquet'")
    active_c = _active(folder, "customerid")
    active_r = _active(folder, "roomid")
    active_h = {h for r, h in room_rows if r in active_r}
    staff_active = _set(folder, "SELECT employeeid FROM '{f}/rentings.parquet'")
    feed = rows(
        folder,
        "SELECT seq, target, action, customer_id, hotel_id, room_id, employee_id, "
        "customer IS NOT NULL, customer.firstname, customer.lastname, customer.address, "
        "hotel IS NOT NULL, hotel.chain_id, hotel.manager_id, room.hotel_id, employee.hotel_id "
        "FROM '{f}/change_requests.parquet' ORDER BY seq",
    )
    out = {}
    for (seq, target, action, cid, hid, rid, eid, has_c, fn, ln, ad, has_h, chain, mgr, r_to, e_to) in feed:
        kind = (target, action)
        r = None
        oid = {"customer": cid, "hotel": hid, "room": rid, "employee": eid}.get(target)
        if kind == ("customer", "create"):
            if not has_c or fn is None or ln is None or ad is None:
                r = "missing_field"
            elif cid and cid in customers:
                r = "duplicate_id"
            else:
                oid = cid or max(customers, default=0) + 1
                customers.add(oid)
        elif kind == ("customer", "update"):
            if cid is None or not has_c or fn is None or ln is None or ad is None:
                r = "missing_field"
            elif cid not in customers:
                r = "customer_not_found"
            elif cid in active_c:
                r = "has_activity"
        elif kind == ("customer", "delete"):
            if cid is None or cid not in customers:
                r = "customer_not_found"
            elif cid in active_c:
                r = "has_activity"
            else:
                customers.discard(cid)
        elif kind == ("hotel", "update"):
            if hid is None or hid not in hotels:
                r = "hotel_not_found"
            elif chain is not None and chain not in chains:
                r = "chain_not_found"
            elif mgr is not None and mgr not in employees:
                r = "employee_not_found"
            elif chain is not None and hid in active_h:
                r = "has_activity"
            elif mgr is not None and any(m == mgr and h != hid for h, (_, m) in hotels.items()):
                r = "manager_taken"
            elif has_h:
                c0, m0 = hotels[hid]
                hotels[hid] = (chain if chain is not None else c0, mgr if mgr is not None else m0)
        elif kind == ("hotel", "delete"):
            if hid is None or hid not in hotels:
                r = "hotel_not_found"
            elif hid in active_h:
                r = "has_activity"
            elif hid in set(employees.values()):
                r = "has_employees"
            else:
                del hotels[hid]
                room_rows = {(x, h) for x, h in room_rows if h != hid}
        elif kind == ("room", "update"):
            if rid is None or rid not in {x for x, _ in room_rows}:
                r = "room_not_found"
            elif r_to is not None and r_to not in hotels:
                r = "hotel_not_found"
            elif r_to is not None and rid in active_r:
                r = "has_activity"
            elif r_to is not None:
                room_rows = {(x, r_to if x == rid else h) for x, h in room_rows}
        elif kind == ("room", "delete"):
            if rid is None or rid not in {x for x, _ in room_rows}:
                r = "room_not_found"
            elif rid in active_r:
                r = "has_activity"
            else:
                room_rows = {(x, h) for x, h in room_rows if x != rid}
        elif kind == ("employee", "update"):
            managers = {m for _, m in hotels.values()}
            if eid is None or eid not in employees:
                r = "employee_not_found"
            elif e_to is not None and e_to not in hotels:
                r = "hotel_not_found"
            elif e_to is not None and eid in managers:
                r = "is_manager"
            elif e_to is not None and eid in staff_active:
                r = "has_activity"
            elif e_to is not None:
                employees[eid] = e_to
        elif kind == ("employee", "delete"):
            managers = {m for _, m in hotels.values()}
            if eid is None or eid not in employees:
                r = "employee_not_found"
            elif eid in managers:
                r = "is_manager"
            elif eid in staff_active:
                r = "has_activity"
            else:
                del employees[eid]
        else:
            oid = cid if cid is not None else hid if hid is not None else rid if rid is not None else eid
            r = "unsupported"
        out[seq] = (target, action, r is None, r, oid)
    return out, customers, hotels, room_rows, employees
