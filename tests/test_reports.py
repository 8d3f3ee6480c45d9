"""Reports are SQL views under their own names; three are checked against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from depotline import jobs
from depotline.sources.state import load_state

REPORTS = ["service", "owner", "employee", "driver", "location", "product", "worker_training"]


@pytest.mark.parametrize("name", [f"{r}_report" if r != "worker_training" else "worker_training_report" for r in REPORTS])
def test_reports_are_registered_as_views(spark, data_root, name):
    rows = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")).count()
    assert spark.sql(f"select count(*) from {name}").collect()[0][0] == rows > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_report(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    state = {k: v.collect() for k, v in load_state(spark, data, ("contain", "products", "vans")).items()}
    names, places = defaultdict(list), defaultdict(list)
    for p in state["products"]:
        names[p.barcode].append(p.iname)
    for v in state["vans"]:
        places[v.id, v.tag].append(v.located_at)
    groups = defaultdict(list)
    for c in state["contain"]:
        for name in names[c.barcode] if c.barcode is not None else ():
            for place in places[c.id, c.tag] if None not in (c.id, c.tag) else ():
                groups[name, place].append(c)

    def known(values):
        return [v for v in values if v is not None]

    expected = [
        (*key, sum(q) if (q := known(c.quantity for c in g)) else None, min(known(c.price for c in g), default=None), max(known(c.price for c in g), default=None))
        for key, g in groups.items()
    ]
    found = [tuple(r) for r in jobs.product_report(spark, data).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    full = [r[:2] for r in found if None not in r[:2]]
    assert full == sorted(full, key=lambda r: tuple(x.encode() for x in r))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_location_report(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    state = {k: v.collect() for k, v in load_state(spark, data, ("locations", "vans", "businesses", "delivery_services")).items()}
    parked, shops, services = defaultdict(list), defaultdict(list), defaultdict(list)
    for v in state["vans"]:
        parked[v.located_at].append((v.tag, v.id))
    for b in state["businesses"]:
        shops[b.location].append(b.long_name)
    for s in state["delivery_services"]:
        services[s.home_base].append(s.long_name)
    expected = []
    for place in state["locations"]:
        vans = sorted(parked[place.label]) if place.label is not None else []
        if not vans:
            continue
        based = services[place.label]
        copies = {name: max(len(based), 1) for name in shops[place.label]} or {name: based.count(name) for name in based} or {None: 1}
        for name, times in copies.items():
            count = len(vans) * times
            listed = ",".join(f"{i}{tag}" for tag, i in vans for _ in range(times))
            expected.append((place.label, name, place.x_coord, place.y_coord, place.space, count, listed, None if place.space is None else place.space - count))
    found = [tuple(r) for r in jobs.location_report(spark, data).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_employee_report(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    state = {k: v.collect() for k, v in load_state(spark, data, ("employees", "delivery_services")).items()}
    managers = [s.manager for s in state["delivery_services"]]
    expected = []
    for e in state["employees"]:
        services = managers.count(e.username) if e.username is not None else 0
        known = [e.driver[field] if e.driver else None for field in ("licenseID", "successful_trips")]
        texts = ["n/a" if value is None else str(value) for value in known]
        row = (e.username, e.taxID, e.salary, e.hired, e.experience, *texts, "yes" if services else "no")
        expected += [row] * max(services, 1)
    found = [tuple(r) for r in jobs.employee_report(spark, data).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
