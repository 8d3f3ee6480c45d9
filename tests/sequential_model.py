"""A plain-Python model of the operations, deciding calls strictly one at a time.

It is the slow, obviously-sequential statement of what every batch operator
must return, used by the tests as the expected result. Tables are small
Python lists and dicts; nothing here is meant to scale.
"""

from __future__ import annotations

import datetime
import json
import math
import re

import duckdb

from depotline.schema import OPERATIONS

STATE_TABLES = (
    "users employees locations businesses delivery_services vans products contain fund work_for".split()
)


def read_rows(folder: str, table: str) -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(f"select * from read_parquet('{folder}/{table}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def intake(folder: str) -> list[dict]:
    """Distinct calls with problem, valid and typed parameters."""
    seen = {}
    for row in read_rows(folder, "calls"):
        seen.setdefault(row["call_id"], row)
    out = []
    for row in seen.values():
        problem, params = check(row["proc"], row["args"])
        out.append(dict(row, problem=problem, valid=problem is None, params=params))
    return out


def check(proc, args):
    if proc not in OPERATIONS:
        return "unknown_proc", None
    if args is None:
        return "bad_json", None
    try:
        obj = json.loads(args)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    for name, _ in OPERATIONS[proc]:
        if name not in obj:
            return "missing_argument", None
    params = {}
    for name, kind in OPERATIONS[proc]:
        v = obj[name]
        if v is None:
            params[name] = None
            continue
        if kind == "text":
            if not isinstance(v, str):
                return "bad_type", None
        elif kind == "int":
            if isinstance(v, bool) or not isinstance(v, int):
                return "bad_type", None
        else:
            if not isinstance(v, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
                return "bad_type", None
            try:
                v = datetime.date.fromisoformat(v)
            except ValueError:
                return "bad_type", None
        params[name] = v
    return None, params


def _long(value, limit):
    return value is not None and len(value) > limit


def fuel(locations, a, b):
    if a is not None and a == b:
        return 0
    pa, pb = locations.get(a), locations.get(b)
    if pa is None or pb is None:
        return None
    return 1 + math.floor(math.sqrt((pb["x_coord"] - pa["x_coord"]) ** 2 + (pb["y_coord"] - pa["y_coord"]) ** 2))


class Model:
    """The state as plain rows, changed only by `apply`."""

    def __init__(self, folder: str):
        t = {name: read_rows(folder, name) for name in STATE_TABLES}
        self.users = t["users"]
        self.employees = t["employees"]
        self.locations = t["locations"]
        self.businesses = t["businesses"]
        self.services = t["delivery_services"]
        self.vans = t["vans"]
        self.products = t["products"]
        self.contain = t["contain"]
        self.fund = t["fund"]
        self.work_for = t["work_for"]

    def tables(self) -> dict[str, list[dict]]:
        return {
            "users": self.users,
            "employees": self.employees,
            "locations": self.locations,
            "businesses": self.businesses,
            "delivery_services": self.services,
            "vans": self.vans,
            "products": self.products,
            "contain": self.contain,
            "fund": self.fund,
            "work_for": self.work_for,
        }

    # lookups ---------------------------------------------------------------
    def _emp(self, username):
        return [e for e in self.employees if e["username"] == username]

    def _van(self, vid, tag):
        for v in self.vans:
            if v["id"] == vid and v["tag"] == tag:
                return v
        return None

    def _service(self, sid):
        for s in self.services:
            if s["id"] == sid:
                return s
        return None

    def _loc_index(self):
        return {l["label"]: l for l in self.locations}

    # operations --------------------------------------------------------------
    def apply(self, op: str, p: dict):
        """Decide one call; apply it if accepted. Returns (reason, extra)."""
        return getattr(self, op)(p)

    def add_owner(self, p):
        if p["username"] is None:
            return "null_argument", None
        if _long(p["username"], 40) or _long(p["first_name"], 100) or _long(p["last_name"], 100) or _long(p["address"], 500):
            return "value_too_long", None
        if any(u["username"] == p["username"] for u in self.users):
            return "username_taken", None
        if self._emp(p["username"]):
            return "is_employee", None
        self.users.append(dict(username=p["username"], first_name=p["first_name"], last_name=p["last_name"],
                               address=p["address"], birthdate=p["birthdate"], is_owner=True))
        return None, None

    def add_employee(self, p):
        if p["username"] is None or p["taxID"] is None:
            return "null_argument", None
        if (_long(p["username"], 40) or _long(p["taxID"], 40) or _long(p["first_name"], 100)
                or _long(p["last_name"], 100) or _long(p["address"], 500)):
            return "value_too_long", None
        if any(u["username"] == p["username"] for u in self.users):
            return "username_taken", None
        if any(e["taxID"] == p["taxID"] for e in self.employees):
            return "tax_id_taken", None
        self.users.append(dict(username=p["username"], first_name=p["first_name"], last_name=p["last_name"],
                               address=p["address"], birthdate=p["birthdate"], is_owner=False))
        self.employees.append(dict(username=p["username"], taxID=p["taxID"], hired=p["hired"],
                                   experience=p["employee_experience"], salary=p["salary"], worker=False,
                                   driver=None, certifications=None))
        return None, None

    def add_driver_role(self, p):
        if p["username"] is None or p["licenseID"] is None or p["driver_experience"] is None:
            return "null_argument", None
        if _long(p["username"], 40) or _long(p["licenseID"], 40) or _long(p["license_type"], 40):
            return "value_too_long", None
        emps = self._emp(p["username"])
        if not emps:
            return "not_employee", None
        if any(e["worker"] for e in emps):
            return "is_worker", None
        if any(e["driver"] is not None for e in emps):
            return "is_driver", None
        if any(e["driver"] is not None and e["driver"]["licenseID"] == p["licenseID"] for e in self.employees):
            return "license_taken", None
        for e in emps:
            e["driver"] = dict(licenseID=p["licenseID"], license_type=p["license_type"],
                               successful_trips=p["driver_experience"])
        return None, None

    def add_worker_role(self, p):
        if p["username"] is None:
            return "null_argument", None
        if _long(p["username"], 40):
            return "value_too_long", None
        emps = self._emp(p["username"])
        if not emps:
            return "not_employee", None
        if any(e["driver"] is not None for e in emps):
            return "is_driver", None
        if any(e["worker"] for e in emps):
            return "is_worker", None
        for e in emps:
            e["worker"] = True
        return None, None

    def add_product(self, p):
        if p["barcode"] is None:
            return "null_argument", None
        if _long(p["barcode"], 40) or _long(p["name"], 100):
            return "value_too_long", None
        if any(x["barcode"] == p["barcode"] for x in self.products):
            return "barcode_taken", None
        self.products.append(dict(barcode=p["barcode"], iname=p["name"], weight=p["weight"]))
        return None, None

    def add_van(self, p):
        if any(p[k] is None for k in ("id", "tag", "fuel", "capacity", "sales")):
            return "null_argument", None
        if _long(p["id"], 40) or _long(p["driven_by"], 40):
            return "value_too_long", None
        if self._van(p["id"], p["tag"]):
            return "van_exists", None
        svc = self._service(p["id"])
        if svc is None:
            return "unknown_service", None
        if p["driven_by"] is None:
            return "null_driver", None
        if not any(e["driver"] is not None for e in self._emp(p["driven_by"])):
            return "not_driver", None
        if any(v["driven_by"] == p["driven_by"] and v["id"] != p["id"] for v in self.vans):
            return "drives_elsewhere", None
        self.vans.append(dict(id=p["id"], tag=p["tag"], fuel=p["fuel"], capacity=p["capacity"], sales=p["sales"],
                              driven_by=p["driven_by"], located_at=svc["home_base"]))
        return None, None

    def add_business(self, p):
        if any(p[k] is None for k in ("long_name", "rating", "spent", "location")):
            return "null_argument", None
        if _long(p["long_name"], 40) or _long(p["location"], 40):
            return "value_too_long", None
        if any(b["long_name"] == p["long_name"] for b in self.businesses):
            return "name_taken", None
        if not any(l["label"] == p["location"] for l in self.locations):
            return "unknown_location", None
        if p["rating"] < 1 or p["rating"] > 5:
            return "bad_rating", None
        self.businesses.append(dict(long_name=p["long_name"], rating=p["rating"], spent=p["spent"],
                                    location=p["location"]))
        return None, None

    def add_service(self, p):
        if p["id"] is None or p["home_base"] is None:
            return "null_argument", None
        if _long(p["id"], 40) or _long(p["home_base"], 40) or _long(p["manager"], 40) or _long(p["long_name"], 100):
            return "value_too_long", None
        if self._service(p["id"]):
            return "id_taken", None
        if not any(l["label"] == p["home_base"] for l in self.locations):
            return "unknown_location", None
        if p["manager"] is not None and not any(e["worker"] for e in self._emp(p["manager"])):
            return "not_worker", None
        if p["manager"] is not None and any(s["manager"] == p["manager"] for s in self.services):
            return "already_manager", None
        self.services.append(dict(id=p["id"], long_name=p["long_name"], home_base=p["home_base"],
                                  manager=p["manager"]))
        return None, None

    def add_location(self, p):
        if p["label"] is None or p["x_coord"] is None or p["y_coord"] is None:
            return "null_argument", None
        if _long(p["label"], 40):
            return "value_too_long", None
        if any(l["label"] == p["label"] for l in self.locations):
            return "label_taken", None
        if any(l["x_coord"] == p["x_coord"] and l["y_coord"] == p["y_coord"] for l in self.locations):
            return "coords_taken", None
        self.locations.append(dict(label=p["label"], x_coord=p["x_coord"], y_coord=p["y_coord"], space=p["space"]))
        return None, None

    def start_funding(self, p):
        if p["owner"] is None or p["long_name"] is None:
            return "null_argument", None
        if _long(p["owner"], 40) or _long(p["long_name"], 40):
            return "value_too_long", None
        if not any(u["username"] == p["owner"] and u["is_owner"] for u in self.users):
            return "not_owner", None
        if not any(b["long_name"] == p["long_name"] for b in self.businesses):
            return "unknown_business", None
        if any(f["username"] == p["owner"] and f["business"] == p["long_name"] for f in self.fund):
            return "already_funding", None
        self.fund.append(dict(username=p["owner"], invested=p["amount"], invested_date=p["fund_date"],
                              business=p["long_name"]))
        return None, None

    def hire_employee(self, p):
        if p["username"] is None or p["id"] is None:
            return "null_argument", None
        if _long(p["username"], 40) or _long(p["id"], 40):
            return "value_too_long", None
        if not any(e["worker"] for e in self._emp(p["username"])):
            return "not_worker", None
        if not self._service(p["id"]):
            return "unknown_service", None
        if any(w["username"] == p["username"] and w["id"] == p["id"] for w in self.work_for):
            return "already_hired", None
        if any(s["manager"] == p["username"] and s["id"] != p["id"] for s in self.services):
            return "manages_elsewhere", None
        self.work_for.append(dict(username=p["username"], id=p["id"]))
        return None, None

    def fire_employee(self, p):
        if p["username"] is None or p["id"] is None:
            return "null_argument", None
        if _long(p["username"], 40) or _long(p["id"], 40):
            return "value_too_long", None
        if not any(w["username"] == p["username"] and w["id"] == p["id"] for w in self.work_for):
            return "not_hired", None
        if any(s["manager"] == p["username"] and s["id"] == p["id"] for s in self.services):
            return "is_manager", None
        self.work_for = [w for w in self.work_for if not (w["username"] == p["username"] and w["id"] == p["id"])]
        return None, None

    def manage_service(self, p):
        if p["username"] is None or p["id"] is None:
            return "null_argument", None
        if _long(p["username"], 40) or _long(p["id"], 40):
            return "value_too_long", None
        if not any(w["username"] == p["username"] and w["id"] == p["id"] for w in self.work_for):
            return "not_hired", None
        if any(w["username"] == p["username"] and w["id"] != p["id"] for w in self.work_for):
            return "works_elsewhere", None
        for s in self.services:
            if s["id"] == p["id"]:
                s["manager"] = p["username"]
        return None, None

    def takeover_van(self, p):
        if any(p[k] is None for k in ("username", "id", "tag")):
            return "null_argument", None
        if _long(p["username"], 40) or _long(p["id"], 40):
            return "value_too_long", None
        if not any(e["driver"] is not None for e in self._emp(p["username"])):
            return "not_driver", None
        van = self._van(p["id"], p["tag"])
        if van is None:
            return "unknown_van", None
        if any(v["driven_by"] == p["username"] and v["id"] != p["id"] for v in self.vans):
            return "drives_elsewhere", None
        van["driven_by"] = p["username"]
        return None, None

    def load_van(self, p):
        if any(p[k] is None for k in ("id", "tag", "barcode", "more_packages", "price")):
            return "null_argument", None
        if _long(p["id"], 40) or _long(p["barcode"], 40):
            return "value_too_long", None
        van = self._van(p["id"], p["tag"])
        if van is None:
            return "unknown_van", None
        if not any(x["barcode"] == p["barcode"] for x in self.products):
            return "unknown_product", None
        if p["more_packages"] <= 0:
            return "bad_quantity", None
        svc = self._service(p["id"])
        home = svc["home_base"] if svc else None
        if van["located_at"] is not None and home is not None and van["located_at"] != home:
            return "not_at_base", None
        aboard = sum(c["quantity"] for c in self.contain if c["id"] == p["id"] and c["tag"] == p["tag"])
        if aboard + p["more_packages"] > van["capacity"]:
            return "over_capacity", None
        for c in self.contain:
            if c["id"] == p["id"] and c["tag"] == p["tag"] and c["barcode"] == p["barcode"]:
                c["quantity"] += p["more_packages"]
                break
        else:
            self.contain.append(dict(id=p["id"], tag=p["tag"], barcode=p["barcode"], quantity=p["more_packages"],
                                     price=p["price"]))
        return None, None

    def refuel_van(self, p):
        if any(p[k] is None for k in ("id", "tag", "more_fuel")):
            return "null_argument", None
        if _long(p["id"], 40):
            return "value_too_long", None
        van = self._van(p["id"], p["tag"])
        if van is None:
            return "unknown_van", None
        if p["more_fuel"] <= 0:
            return "bad_amount", None
        svc = self._service(p["id"])
        home = svc["home_base"] if svc else None
        if van["located_at"] is not None and home is not None and van["located_at"] != home:
            return "not_at_base", None
        van["fuel"] += p["more_fuel"]
        return None, None

    def drive_van(self, p):
        if any(p[k] is None for k in ("id", "tag", "destination")):
            return "null_argument", None
        if _long(p["id"], 40) or _long(p["destination"], 40):
            return "value_too_long", None
        locs = self._loc_index()
        if p["destination"] not in locs:
            return "unknown_location", None
        van = self._van(p["id"], p["tag"])
        if van is None:
            return "unknown_van", None
        if van["located_at"] == p["destination"]:
            return "already_there", None
        svc = self._service(p["id"])
        home = svc["home_base"] if svc else None
        out = fuel(locs, van["located_at"], p["destination"])
        back = fuel(locs, p["destination"], home)
        if out is None or back is None or van["fuel"] < out + back:
            return "low_fuel", None
        space = locs[p["destination"]]["space"]
        if space is not None and sum(1 for v in self.vans if v["located_at"] == p["destination"]) >= space:
            return "no_space", None
        van["located_at"] = p["destination"]
        van["fuel"] -= out
        if van["driven_by"] is not None:
            for e in self._emp(van["driven_by"]):
                if e["driver"] is not None:
                    e["driver"] = dict(e["driver"], successful_trips=e["driver"]["successful_trips"] + 1)
        return None, out

    def purchase_product(self, p):
        if any(p[k] is None for k in ("long_name", "id", "tag", "barcode", "quantity")):
            return "null_argument", None
        if _long(p["long_name"], 40) or _long(p["id"], 40) or _long(p["barcode"], 40):
            return "value_too_long", None
        biz = next((b for b in self.businesses if b["long_name"] == p["long_name"]), None)
        if biz is None:
            return "unknown_business", None
        van = self._van(p["id"], p["tag"])
        if van is None:
            return "unknown_van", None
        if p["quantity"] <= 0:
            return "bad_quantity", None
        if biz["location"] != van["located_at"]:
            return "not_colocated", None
        row = next((c for c in self.contain if c["id"] == p["id"] and c["tag"] == p["tag"]
                    and c["barcode"] == p["barcode"]), None)
        if row is None or row["quantity"] < p["quantity"]:
            return "low_stock", None
        amount = p["quantity"] * row["price"]
        row["quantity"] -= p["quantity"]
        if row["quantity"] == 0:
            self.contain = [c for c in self.contain if c is not row]
        van["sales"] += amount
        biz["spent"] += amount
        return None, amount

    def remove_product(self, p):
        if p["barcode"] is None:
            return "null_argument", None
        if _long(p["barcode"], 40):
            return "value_too_long", None
        if not any(x["barcode"] == p["barcode"] for x in self.products):
            return "unknown_product", None
        if any(c["barcode"] == p["barcode"] for c in self.contain):
            return "is_carried", None
        self.products = [x for x in self.products if x["barcode"] != p["barcode"]]
        return None, None

    def remove_van(self, p):
        if p["id"] is None or p["tag"] is None:
            return "null_argument", None
        if _long(p["id"], 40):
            return "value_too_long", None
        if self._van(p["id"], p["tag"]) is None:
            return "unknown_van", None
        if any(c["id"] == p["id"] and c["tag"] == p["tag"] for c in self.contain):
            return "has_payload", None
        self.vans = [v for v in self.vans if not (v["id"] == p["id"] and v["tag"] == p["tag"])]
        return None, None

    def remove_driver_role(self, p):
        if p["username"] is None:
            return "null_argument", None
        if _long(p["username"], 40):
            return "value_too_long", None
        emps = [e for e in self._emp(p["username"]) if e["driver"] is not None]
        if not emps:
            return "not_driver", None
        if any(v["driven_by"] == p["username"] for v in self.vans):
            return "controls_van", None
        for e in emps:
            e["driver"] = None
        return None, None


def run(folder: str, procs: set[str] | None = None):
    """Decide valid calls (of `procs`, or all) in order; returns (model, outcomes)."""
    calls = [c for c in intake(folder) if c["valid"] and (procs is None or c["proc"] in procs)]
    calls.sort(key=lambda c: (c["ts"], c["call_id"]))
    model = Model(folder)
    outcomes = {}
    for c in calls:
        reason, extra = model.apply(c["proc"], c["params"])
        outcomes[c["call_id"]] = (c["proc"], reason is None, reason, extra)
    return model, outcomes
