"""Batch operators that move goods, fuel and vans: load, refuel, drive, purchase."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from depotline.functions.arrow_values import python_values
from depotline.functions.fuel import with_coordinates
from depotline.operators.batch import (
    BatchResult,
    first_failing,
    flag,
    fold_levels,
    is_true,
    lookup,
    null_argument,
    too_long,
)
from depotline.operators.registry import _accepted, _decided, _outcomes
from depotline.schema import NAME_LIMIT
from depotline.sources.state import State, collate_text, cut_lineage, one_spelling, work_folder


def _van_place(b: DataFrame, vans: DataFrame, **more: str) -> DataFrame:
    """Look up where the call's van is, and `more` columns of `vans` by their new names."""
    values = {"_van": F.lit(True), "_at": F.col("located_at"), **{name: F.col(column) for name, column in more.items()}}
    b = lookup(b, vans, [("id", "id"), ("tag", "tag")], values)
    return b.withColumn("_van", F.coalesce("_van", F.lit(False)))


def _based_vans(state: State) -> DataFrame:
    """The vans with their service's home base, so that calls need one lookup for both."""
    homes = state["delivery_services"].groupBy("id").agg(F.min("home_base").alias("home"))
    return state["vans"].join(homes, "id", "left")


def _screened(b: DataFrame, static: Column, *kept: str) -> DataFrame:
    """Save the first failed check of each call as `_static`, and the `kept` columns of calls that passed.

    Only these calls have to be looked up and moved again for the checks that depend on other calls.
    """
    passed = [F.when(F.col("_static").isNull(), F.col(name)).alias(name) for name in kept]
    return cut_lineage(b.withColumn("_static", static).select("call_id", "_static", *passed))


def _all_outcomes(screened: DataFrame, decided: DataFrame, *more: str) -> DataFrame:
    """The outcomes of `decided` calls and of those that failed a check before."""
    failed = screened.where(F.col("_static").isNotNull())
    failed = failed.select("call_id", F.lit(False).alias("accepted"), F.col("_static").alias("reason"))
    return decided.select("call_id", "accepted", "reason", *more).unionByName(failed, allowMissingColumns=True)


def refuel_van(state: State, batch: DataFrame) -> BatchResult:
    """Add fuel to vans standing at their service's home base.

    Refuelling never moves a van, so each call's checks read only the snapshot
    and all accepted amounts are summed per van.
    """
    b = _van_place(batch, _based_vans(state), _home="home")
    decided = _decided(
        b,
        first_failing(
            [
                ("null_argument", null_argument("id", "tag", "more_fuel")),
                ("value_too_long", too_long({"id": NAME_LIMIT})),
                ("unknown_van", ~F.col("_van")),
                ("bad_amount", F.col("more_fuel") <= 0),
                ("not_at_base", F.col("_at") != F.col("_home")),
            ]
        ),
    )
    added = _accepted(decided).groupBy("id", "tag").agg(F.sum("more_fuel").alias("_added"))
    vans = state["vans"]
    updated = (
        vans.join(added, ["id", "tag"], "left")
        .withColumn("fuel", F.col("fuel") + F.coalesce("_added", F.lit(0)))
        .select(*vans.columns)
    )
    return BatchResult(state.replace(vans=updated), _outcomes(decided))


def load_van(state: State, batch: DataFrame) -> BatchResult:
    """Load deliveries onto vans at their home base, within each van's capacity.

    Only the capacity check depends on earlier loads: per van, packages
    aboard start at the payload sum and each accepted load adds to it, so the
    calls that passed every other check are folded per van in order. An
    existing payload row keeps its price; a new one takes the price of its
    first accepted load.
    """
    aboard = state["contain"].groupBy("id", "tag").agg(F.sum("quantity").alias("aboard"))
    vans = _based_vans(state).join(aboard, ["id", "tag"], "left")
    b = _van_place(batch, vans, _home="home", _capacity="capacity", _aboard="aboard")
    b = flag(b, state["products"], [("barcode", "barcode")], "_product")
    static = first_failing(
        [
            ("null_argument", null_argument("id", "tag", "barcode", "more_packages", "price")),
            ("value_too_long", too_long({"id": NAME_LIMIT, "barcode": NAME_LIMIT})),
            ("unknown_van", ~F.col("_van")),
            ("unknown_product", ~F.col("_product")),
            ("bad_quantity", F.col("more_packages") <= 0),
            ("not_at_base", F.col("_at") != F.col("_home")),
        ]
    )
    calls = _screened(b, static, "ts", "ord", "id", "tag", "barcode", "more_packages", "price", "_capacity", "_aboard")
    candidates = calls.where(F.col("_static").isNull()).withColumn("_aboard", F.coalesce("_aboard", F.lit(0)))
    fits = fold_levels(candidates, ["id", "tag"], "_aboard", "more_packages", None, "_capacity")
    decided = _decided(candidates.join(fits, "call_id", "left"), F.when(~is_true(F.col("fits")), F.lit("over_capacity")))
    loads = _accepted(decided).groupBy("id", "tag", "barcode").agg(
        F.sum("more_packages").alias("_more"), F.min_by("price", "ord").alias("_price")
    )
    contain = state["contain"]
    merged = contain.join(loads, ["id", "tag", "barcode"], "full_outer").select(
        "id",
        "tag",
        "barcode",
        (F.coalesce("quantity", F.lit(0)) + F.coalesce("_more", F.lit(0))).alias("quantity"),
        F.coalesce("price", "_price").alias("price"),
    )
    return BatchResult(state.replace(contain=merged), _all_outcomes(calls, decided))


def purchase_product(state: State, batch: DataFrame) -> BatchResult:
    """Sell packages from vans to businesses at the same location.

    Only the stock check depends on earlier sales: per (van, barcode) the stock
    starts at the payload row's quantity (0 when there is none) and each
    accepted sale lowers it, so the calls that passed every other check are
    folded per payload row in order. A row sold down to exactly 0 is deleted;
    van sales and business spending each rise by quantity times the row's price.
    """
    b = _van_place(batch, state["vans"])
    b = lookup(b, state["businesses"], [("long_name", "long_name")], {"_business": F.lit(True), "_bloc": F.col("location")})
    static = first_failing(
        [
            ("null_argument", null_argument("long_name", "id", "tag", "barcode", "quantity")),
            ("value_too_long", too_long({"long_name": NAME_LIMIT, "id": NAME_LIMIT, "barcode": NAME_LIMIT})),
            ("unknown_business", F.col("_business").isNull()),
            ("unknown_van", ~F.col("_van")),
            ("bad_quantity", F.col("quantity") <= 0),
            ("not_colocated", F.col("_bloc") != F.col("_at")),
        ]
    )
    calls = _screened(b, static, "ts", "long_name", "id", "tag", "barcode", "quantity")
    stocked = lookup(
        calls.where(F.col("_static").isNull()),
        state["contain"],
        [("id", "id"), ("tag", "tag"), ("barcode", "barcode")],
        {"_stock": F.col("quantity"), "_row_price": F.col("price")},
    )
    candidates = cut_lineage(
        stocked.withColumn("_start", F.coalesce("_stock", F.lit(0)))
        .withColumn("_take", -F.col("quantity"))
        .withColumn("_floor", F.lit(0).cast("bigint"))
    )
    fits = fold_levels(candidates, ["id", "tag", "barcode"], "_start", "_take", "_floor", None)
    decided = _decided(
        candidates.join(fits, "call_id", "left"), F.when(~is_true(F.col("fits")), F.lit("low_stock"))
    ).withColumn("amount", F.when(F.col("accepted"), F.col("quantity") * F.col("_row_price")))
    sold = _accepted(decided)
    taken = sold.groupBy("id", "tag", "barcode").agg(F.sum("quantity").alias("_sold"))
    contain = state["contain"]
    new_contain = (
        contain.join(taken, ["id", "tag", "barcode"], "left")
        .withColumn("quantity", F.col("quantity") - F.coalesce("_sold", F.lit(0)))
        .where(F.col("_sold").isNull() | (F.col("quantity") != 0))
        .select(*contain.columns)
    )
    van_sales = sold.groupBy("id", "tag").agg(F.sum("amount").alias("_amount"))
    vans = state["vans"]
    new_vans = (
        vans.join(van_sales, ["id", "tag"], "left")
        .withColumn("sales", F.col("sales") + F.coalesce("_amount", F.lit(0)))
        .select(*vans.columns)
    )
    spending = sold.groupBy("long_name").agg(F.sum("amount").alias("_amount"))
    businesses = state["businesses"]
    new_businesses = (
        businesses.join(spending, "long_name", "left")
        .withColumn("spent", F.col("spent") + F.coalesce("_amount", F.lit(0)))
        .select(*businesses.columns)
    )
    outcomes = _all_outcomes(calls, decided, "amount")
    return BatchResult(state.replace(contain=new_contain, vans=new_vans, businesses=new_businesses), outcomes)


def _leg(from_label, to_label, fx, fy, tx, ty):
    """Fuel between two points in plain Python; None when a point is unknown."""
    if from_label is not None and from_label == to_label:
        return 0
    if fx is None or tx is None:
        return None
    return 1 + math.floor(math.sqrt(float(tx - fx) ** 2 + float(ty - fy) ** 2))


#: Kinds of rows in a service's stream: its vans come first, and the room for a call comes before the call.
_VAN, _ROOM, _NEW_CALL, _DECIDED_CALL = range(4)

_MOVE_SCHEMA = (
    "call_id bigint, ts timestamp_ntz, id string, tag bigint, destination string, _x bigint, _y bigint, _space bigint, "
    "amount bigint, _refuel boolean, _dyn string, fuel_used bigint, _left array<string>, _stale array<string>"
)


def _move_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide the drive (and refuel) calls of whole services in order, given how many vans of other services came to each place.

    Rows arrive sorted by service and time. Only the places and fuel of one service's
    vans, and how many of them came to or left each place, are held at a time.
    `_left` lists the limited places that a moving van leaves or has waited for, `_stale` those
    for which the call means something else than when it was decided before.
    """
    names = [
        "_kind", "id", "tag", "call_id", "destination", "_x", "_y", "_space", "amount", "_refuel",
        "_home", "_hx", "_hy", "others", "_dyn", "_left",
    ]
    service, vans, moved, told = None, {}, {}, (None, 0)
    for batch in batches:
        kept, reasons, used, left, stale = [], [], [], [], []
        for row, (kind, sid, tag, call, dest, x, y, space, amount, refuel, home, hx, hy, others, was, had_left) in enumerate(
            zip(*(python_values(batch.column(name)) for name in names))
        ):
            if sid != service:
                service, vans, moved = sid, {}, {}
            if kind == _VAN:
                vans[tag] = dest, x, y, amount, home, hx, hy, {} if space is None else {dest: True}
                continue
            if kind == _ROOM:
                told = call, others
                continue
            pos, px, py, fuel, home, hx, hy, wanted = vans[tag]
            reason = leg = leaves = None
            if refuel:
                if pos is not None and home is not None and pos != home:
                    reason = "not_at_base"
                else:
                    vans[tag] = pos, px, py, fuel + amount, home, hx, hy, wanted
            elif pos == dest:
                reason = "already_there"
            else:
                leg, back = _leg(pos, dest, px, py, x, y), _leg(dest, home, x, y, hx, hy)
                if leg is None or back is None or fuel < leg + back:
                    reason = "low_fuel"
                elif space is not None and moved.get(dest, 0) + (told[1] if told[0] == call else 0) >= space:
                    reason = "no_space"
                    wanted[dest] = True
                else:
                    leaves = [place for place in wanted if place != dest] or None
                    vans[tag] = dest, x, y, fuel - leg, home, hx, hy, {} if space is None else {dest: True}
                    moved[dest] = moved.get(dest, 0) + 1
                    moved[pos] = moved.get(pos, 0) - 1
            changed = None
            if kind == _DECIDED_CALL and (reason != was or leaves != had_left):
                changed = list(set(leaves or ()) ^ set(had_left or ()))
                if space is not None and reason != was and not {reason, was}.isdisjoint((None, "no_space")):
                    changed.append(dest)
            kept.append(row)
            reasons.append(reason)
            used.append(None if reason else leg)
            left.append(leaves)
            stale.append(changed or None)
        fields = [field.split()[0] for field in _MOVE_SCHEMA.split(", ")]
        calls = batch.select(fields[:10]).take(pa.array(kept, pa.int64()))
        places = pa.list_(pa.string())
        made = [pa.array(reasons, pa.string()), pa.array(used, pa.int64()), pa.array(left, places), pa.array(stale, places)]
        yield pa.RecordBatch.from_arrays(calls.columns + made, fields)


#: What happens at a place: a van stands there at first, leaves, is asked to come but cannot, comes, or finds the place full.
_STANDS, _LEAVES, _STAYS_AWAY, _COMES, _REFUSED = range(5)

_ROOM_SCHEMA = "place string, ts timestamp_ntz, call_id bigint, id string, others bigint, wrong boolean"


def _parking_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Let vans into whole places in order while there is room, and tell each call how many vans of other services came so far.

    Rows arrive sorted by place and time. A van that is let in stays until it moves on. Only the vans
    at one place are held at a time. `wrong` marks calls that were decided otherwise than here.
    """
    place, here, came, total = None, set(), {}, 0
    for batch in batches:
        kept, others, wrong = [], [], []
        rows = zip(*(python_values(batch.column(name)) for name in ("place", "id", "tag", "space", "event")))
        for row, (at, sid, tag, space, event) in enumerate(rows):
            if at != place:
                place, here, came, total = at, set(), {}, 0
            van = sid, tag
            if event == _STANDS:
                here.add(van)
                continue
            if event != _STAYS_AWAY and van in here:
                here.remove(van)
                total -= 1
                came[sid] = came.get(sid, 0) - 1
            if event == _LEAVES:
                continue
            full = total >= space
            kept.append(row)
            others.append(total - came.get(sid, 0))
            wrong.append(event != _STAYS_AWAY and full != (event == _REFUSED))
            if event != _STAYS_AWAY and not full:
                here.add(van)
                total += 1
                came[sid] = came.get(sid, 0) + 1
        fields = [field.split()[0] for field in _ROOM_SCHEMA.split(", ")]
        calls = batch.select(fields[:4]).take(pa.array(kept, pa.int64()))
        yield pa.RecordBatch.from_arrays(calls.columns + [pa.array(others, pa.int64()), pa.array(wrong, pa.bool_())], fields)


def _static_drive_checks(state: State, batch: DataFrame) -> DataFrame:
    b = flag(batch, state["locations"], [("destination", "label")], "_known")
    b = flag(b, state["vans"], [("id", "id"), ("tag", "tag")], "_van")
    return b.withColumn(
        "_static",
        first_failing(
            [
                ("null_argument", null_argument("id", "tag", "destination")),
                ("value_too_long", too_long({"id": NAME_LIMIT, "destination": NAME_LIMIT})),
                ("unknown_location", ~F.col("_known")),
                ("unknown_van", ~F.col("_van")),
            ]
        ),
    ).transform(cut_lineage)


def _static_refuel_checks(state: State, batch: DataFrame) -> DataFrame:
    b = flag(batch, state["vans"], [("id", "id"), ("tag", "tag")], "_van")
    return b.withColumn(
        "_static",
        first_failing(
            [
                ("null_argument", null_argument("id", "tag", "more_fuel")),
                ("value_too_long", too_long({"id": NAME_LIMIT})),
                ("unknown_van", ~F.col("_van")),
                ("bad_amount", F.col("more_fuel") <= 0),
            ]
        ),
    ).transform(cut_lineage)


def _parking_events(decided: DataFrame) -> DataFrame:
    """What decided calls mean for places with limited space."""
    event = F.when(F.col("_dyn").isNull(), _COMES).when(F.col("_dyn") == "no_space", _REFUSED).otherwise(_STAYS_AWAY)
    call = ["ts", "call_id", "id", "tag"]
    asked = decided.where("_space is not null").select(
        F.col("destination").alias("place"), *call, F.col("_space").alias("space"), event.alias("event")
    )
    left = decided.where("_left is not null").select(F.explode("_left").alias("place"), *call, F.lit(_LEAVES).alias("event"))
    return asked.unionByName(left, allowMissingColumns=True)


class _Versions:
    """Rows written pass by pass, where a later pass replaces all rows of the keys that it names."""

    def __init__(self, folder: str, first: DataFrame, key: str):
        self.folder, self.key, self.passes = folder, key, 0
        self.add(first)

    def _write(self, kind: str, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{kind}/pass={self.passes}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def _read(self, kind: str, like: DataFrame, first: int) -> DataFrame:
        paths = [f"{self.folder}/{kind}/pass={n}" for n in range(first, self.passes)]
        schema = StructType([*like.schema.fields, StructField("pass", IntegerType())])
        return like.sparkSession.read.schema(schema).option("basePath", f"{self.folder}/{kind}").parquet(*paths)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write and return the keys in `rows`, which the next pass replaces."""
        self.keys = self._write("keys", rows.select(self.key).distinct())
        return self.keys

    def add(self, rows: DataFrame) -> DataFrame:
        """Write and return the rows of one pass."""
        self.latest = self._write("rows", rows)
        self.passes += 1
        return self.latest

    def newest(self) -> DataFrame:
        """The rows that no pass so far has replaced."""
        if self.passes == 1:
            return self.latest
        # The keys take little room, so the rows are filtered where they lie.
        last = self._read("keys", self.keys, 1).groupBy(self.key).agg(F.max("pass").alias("_last"))
        rows = self._read("rows", self.latest, 0).join(last, self.key, "left")
        return rows.where(F.col("pass") == F.coalesce("_last", F.lit(0))).drop("_last", "pass")


def decide_moves(state: State, drives: DataFrame, refuels: DataFrame | None) -> DataFrame:
    """Decide drive calls (and optionally refuel calls) that passed their static
    checks; returns (call_id, _dyn, fuel_used) per call.

    A van's own calls depend on each other through its place and fuel, and
    vans depend on each other only through parking at locations with limited
    space. So calls are decided from two sides in turn. Each service is decided in one sorted
    stream, given how many vans of other services are at a place. Each place then lets the vans that
    want to come in, one after the other, while there is room. Where the two disagree,
    the service is decided again, and then the places for which its calls changed.

    The earliest wrongly decided call is corrected in every pass and stays correct, so the passes
    reach the one-at-a-time result and stop when services and places agree. As places
    settle their whole queue at once, few passes are needed, also at busy places.
    """
    vans = state["vans"]
    parked = vans.groupBy(F.col("located_at").alias("label")).agg(F.count(F.lit(1)).alias("_snap"))
    free = F.col("space") - F.coalesce("_snap", F.lit(0))
    locations = state["locations"].join(parked, "label", "left").withColumn("space", free).drop("_snap")

    def point(df: DataFrame, label: str, prefix: str) -> DataFrame:
        df = with_coordinates(df, label, locations, prefix)
        return df.withColumns({f"{prefix}_{c}": F.col(f"{prefix}_{c}").cast("bigint") for c in ("x", "y", "space")})

    homes = state["delivery_services"].groupBy("id").agg(F.min("home_base").alias("_home"))
    fleet = vans.groupBy("id", "tag").agg(F.min("located_at").alias("destination"), F.min("fuel").cast("bigint").alias("amount"))
    fleet = point(point(fleet.join(homes, "id", "left"), "destination", ""), "_home", "_h")
    fleet = fleet.withColumnsRenamed({"_h_x": "_hx", "_h_y": "_hy"}).drop("_h_space").withColumn("_kind", F.lit(_VAN))
    calls = point(drives.select("call_id", "ts", "id", "tag", "destination"), "destination", "").withColumn("_refuel", F.lit(False))
    if refuels is not None:
        added = refuels.select("call_id", "ts", "id", "tag", F.col("more_fuel").alias("amount"), F.lit(True).alias("_refuel"))
        calls = calls.unionByName(added, allowMissingColumns=True)
    stream = fleet.unionByName(calls.withColumn("_kind", F.lit(_NEW_CALL)), allowMissingColumns=True)
    # Equal texts are spelt the same from here on.
    stream = collate_text(one_spelling(stream, ["id"], ["destination", "_home"]), "UTF8_BINARY")
    fleet = cut_lineage(stream.where(F.col("_kind") == _VAN))
    standing = fleet.where("_space is not null").select(F.col("destination").alias("place"), "id", "tag", F.lit(_STANDS).alias("event"))

    def decide(rows: DataFrame) -> DataFrame:
        missing = {"others": "bigint", "_dyn": "string", "_left": "array<string>"}
        rows = rows.withColumns({c: F.lit(None).cast(kind) for c, kind in missing.items() if c not in rows.columns})
        return rows.repartition("id").sortWithinPartitions("id", "ts", "call_id", "_kind").mapInArrow(_move_scan, _MOVE_SCHEMA)

    def let_in(events: DataFrame) -> DataFrame:
        return events.repartition("place").sortWithinPartitions("place", "ts", "call_id").mapInArrow(_parking_scan, _ROOM_SCHEMA)

    def events(decided: DataFrame) -> DataFrame:
        return _parking_events(decided).unionByName(standing, allowMissingColumns=True)

    folder = work_folder(vans.sparkSession, "moves")
    decisions = _Versions(f"{folder}/decisions", decide(stream), "id")
    rooms = _Versions(f"{folder}/rooms", let_in(events(decisions.latest)), "place")
    while True:
        affected = decisions.replace(rooms.newest().where("wrong"))
        if affected.isEmpty():
            return decisions.newest().select("call_id", "_dyn", "fuel_used")
        told = rooms.newest().select("id", "ts", "call_id", "others", F.lit(_ROOM).alias("_kind"))
        former = decisions.newest().drop("fuel_used", "_stale").withColumn("_kind", F.lit(_DECIDED_CALL))
        rows = fleet.unionByName(former, allowMissingColumns=True).unionByName(told, allowMissingColumns=True)
        again = decisions.add(decide(rows.join(affected, "id", "left_semi")))
        places = rooms.replace(again.select(F.explode("_stale").alias("place")))
        rooms.add(let_in(events(decisions.newest()).join(places, "place", "left_semi")))


def apply_moves(state: State, decided: DataFrame) -> State:
    """New vans (place, fuel) and drivers (trips) from decided drive and refuel calls.

    `decided` holds id, tag, ord, accepted, destination, fuel_used and more_fuel
    (NULL on the other kind of call).
    """
    vans = state["vans"]
    done = decided.where(F.col("accepted"))
    per_van = done.groupBy("id", "tag").agg(
        F.max_by("destination", F.when(F.col("destination").isNotNull(), F.col("ord"))).alias("_to"),
        F.sum(F.coalesce("fuel_used", F.lit(0))).alias("_burnt"),
        F.sum(F.coalesce("more_fuel", F.lit(0))).alias("_added"),
        F.count(F.col("destination")).alias("_trips"),
    )
    new_vans = (
        vans.join(per_van, ["id", "tag"], "left")
        .withColumn("located_at", F.coalesce("_to", "located_at"))
        .withColumn("fuel", F.col("fuel") - F.coalesce("_burnt", F.lit(0)) + F.coalesce("_added", F.lit(0)))
        .select(*vans.columns)
    )
    credits = (
        per_van.where(F.col("_trips") > 0)
        .join(vans.select("id", "tag", "driven_by"), ["id", "tag"])
        .where(F.col("driven_by").isNotNull())
        .groupBy(F.col("driven_by").alias("username"))
        .agg(F.sum("_trips").alias("_credit"))
    )
    employees = state["employees"]
    new_employees = (
        employees.join(credits, "username", "left")
        .withColumn(
            "driver",
            F.when(
                F.col("driver").isNotNull() & F.col("_credit").isNotNull(),
                F.col("driver").withField("successful_trips", F.col("driver.successful_trips") + F.col("_credit")),
            ).otherwise(F.col("driver")),
        )
        .select(*employees.columns)
    )
    return state.replace(vans=new_vans, employees=new_employees)


def drive_van(state: State, batch: DataFrame) -> BatchResult:
    """Move vans when fuel covers the trip and the way home and parking is free.

    Static checks run once; the rest is decided by `decide_moves`. An accepted
    trip moves the van, charges the outbound leg only, and credits one trip to
    its driver, if any.
    """
    b = _static_drive_checks(state, batch)
    passes = decide_moves(state, b.where(F.col("_static").isNull()), None)
    decided = _decided(
        b.join(passes.select("call_id", "_dyn", "fuel_used"), "call_id", "left"),
        F.coalesce(F.col("_static"), F.col("_dyn")),
    )
    new_state = apply_moves(state, decided.withColumn("more_fuel", F.lit(None).cast("bigint")))
    outcomes = decided.select("call_id", "accepted", "reason", "fuel_used")
    return BatchResult(new_state, outcomes)


def drive_and_refuel(state: State, drives: DataFrame, refuels: DataFrame) -> BatchResult:
    """Decide drive and refuel calls together, one at a time in (ts, call_id) order.

    Refuelling is allowed only at the home base, which a van may leave or reach
    by driving, so both kinds are folded per van in one scan.
    """
    d = _static_drive_checks(state, drives).withColumn("more_fuel", F.lit(None).cast("bigint"))
    r = _static_refuel_checks(state, refuels).withColumn("destination", F.lit(None).cast("string"))
    passes = decide_moves(
        state, d.where(F.col("_static").isNull()), r.where(F.col("_static").isNull())
    )
    cols = ["call_id", "ts", "ord", "id", "tag", "destination", "more_fuel", "_static"]
    both = d.select(*cols).unionByName(r.select(*cols))
    decided = _decided(
        both.join(passes.select("call_id", "_dyn", "fuel_used"), "call_id", "left"),
        F.coalesce(F.col("_static"), F.col("_dyn")),
    )
    new_state = apply_moves(state, decided)
    return BatchResult(new_state, decided.select("call_id", "accepted", "reason", "fuel_used"))
