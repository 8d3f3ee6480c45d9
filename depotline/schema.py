"""Declared schemas, keys and operation signatures of a delivery network.

Every table is read with the schema declared here, never an inferred one, so a
missing or retyped column fails at the scan instead of deep inside a query.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
I = LongType()
D = DateType()
B = BooleanType()

DRIVER_TYPE = StructType(
    [
        StructField("licenseID", S),
        StructField("license_type", S),
        StructField("successful_trips", I),
    ]
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, StructType] = {
    "users": _schema(
        ("username", S),
        ("first_name", S),
        ("last_name", S),
        ("address", S),
        ("birthdate", D),
        ("is_owner", B),
    ),
    "employees": _schema(
        ("username", S),
        ("taxID", S),
        ("hired", D),
        ("experience", I),
        ("salary", I),
        ("worker", B),
        ("driver", DRIVER_TYPE),
        ("certifications", ArrayType(S, True)),
    ),
    "locations": _schema(("label", S), ("x_coord", I), ("y_coord", I), ("space", I)),
    "businesses": _schema(("long_name", S), ("rating", I), ("spent", I), ("location", S)),
    "delivery_services": _schema(("id", S), ("long_name", S), ("home_base", S), ("manager", S)),
    "vans": _schema(
        ("id", S),
        ("tag", I),
        ("fuel", I),
        ("capacity", I),
        ("sales", I),
        ("driven_by", S),
        ("located_at", S),
    ),
    "products": _schema(("barcode", S), ("iname", S), ("weight", I)),
    "contain": _schema(("id", S), ("tag", I), ("barcode", S), ("quantity", I), ("price", I)),
    "fund": _schema(("username", S), ("invested", I), ("invested_date", D), ("business", S)),
    "work_for": _schema(("username", S), ("id", S)),
    "trains": _schema(("trainer", S), ("trainee", S)),
}

CALLS_SCHEMA = _schema(
    ("call_id", I),
    ("ts", TimestampNTZType()),
    ("received", TimestampNTZType()),
    ("proc", S),
    ("args", S),
)

# The state tables that operations may change, in the order reports list them.
STATE_TABLES = (
    "users",
    "employees",
    "locations",
    "businesses",
    "delivery_services",
    "vans",
    "products",
    "contain",
    "fund",
    "work_for",
)

# All snapshot tables, including the load-only training graph.
SNAPSHOT_TABLES = STATE_TABLES + ("trains",)

# Primary key of each table.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "users": ("username",),
    "employees": ("username",),
    "locations": ("label",),
    "businesses": ("long_name",),
    "delivery_services": ("id",),
    "vans": ("id", "tag"),
    "products": ("barcode",),
    "contain": ("id", "tag", "barcode"),
    "fund": ("username", "business"),
    "work_for": ("username", "id"),
    "trains": ("trainer", "trainee"),
}

# Longest text each kind of argument may hold, in characters.
NAME_LIMIT = 40
LONG_NAME_LIMIT = 100
ADDRESS_LIMIT = 500

# Parameters of the 21 operations, in signature order, with their JSON kinds:
# "text" needs a JSON string, "int" a JSON integer, "date" a "YYYY-MM-DD" string.
OPERATIONS: dict[str, tuple[tuple[str, str], ...]] = {
    "add_owner": (
        ("username", "text"),
        ("first_name", "text"),
        ("last_name", "text"),
        ("address", "text"),
        ("birthdate", "date"),
    ),
    "add_employee": (
        ("username", "text"),
        ("first_name", "text"),
        ("last_name", "text"),
        ("address", "text"),
        ("birthdate", "date"),
        ("taxID", "text"),
        ("hired", "date"),
        ("employee_experience", "int"),
        ("salary", "int"),
    ),
    "add_driver_role": (
        ("username", "text"),
        ("licenseID", "text"),
        ("license_type", "text"),
        ("driver_experience", "int"),
    ),
    "add_worker_role": (("username", "text"),),
    "add_product": (("barcode", "text"), ("name", "text"), ("weight", "int")),
    "add_van": (
        ("id", "text"),
        ("tag", "int"),
        ("fuel", "int"),
        ("capacity", "int"),
        ("sales", "int"),
        ("driven_by", "text"),
    ),
    "add_business": (
        ("long_name", "text"),
        ("rating", "int"),
        ("spent", "int"),
        ("location", "text"),
    ),
    "add_service": (
        ("id", "text"),
        ("long_name", "text"),
        ("home_base", "text"),
        ("manager", "text"),
    ),
    "add_location": (
        ("label", "text"),
        ("x_coord", "int"),
        ("y_coord", "int"),
        ("space", "int"),
    ),
    "start_funding": (
        ("owner", "text"),
        ("amount", "int"),
        ("long_name", "text"),
        ("fund_date", "date"),
    ),
    "hire_employee": (("username", "text"), ("id", "text")),
    "fire_employee": (("username", "text"), ("id", "text")),
    "manage_service": (("username", "text"), ("id", "text")),
    "takeover_van": (("username", "text"), ("id", "text"), ("tag", "int")),
    "load_van": (
        ("id", "text"),
        ("tag", "int"),
        ("barcode", "text"),
        ("more_packages", "int"),
        ("price", "int"),
    ),
    "refuel_van": (("id", "text"), ("tag", "int"), ("more_fuel", "int")),
    "drive_van": (("id", "text"), ("tag", "int"), ("destination", "text")),
    "purchase_product": (
        ("long_name", "text"),
        ("id", "text"),
        ("tag", "int"),
        ("barcode", "text"),
        ("quantity", "int"),
    ),
    "remove_product": (("barcode", "text"),),
    "remove_van": (("id", "text"), ("tag", "int")),
    "remove_driver_role": (("username", "text"),),
}


def parameter_kinds() -> dict[str, str]:
    """Every parameter name with its kind; a name has one kind in all operations."""
    kinds: dict[str, str] = {}
    for params in OPERATIONS.values():
        for name, kind in params:
            if kinds.setdefault(name, kind) != kind:
                raise ValueError(f"parameter {name} has two kinds")
    return kinds


# Operations whose parameters name a van by (id, tag).
VAN_OPERATIONS = (
    "drive_van",
    "purchase_product",
    "load_van",
    "refuel_van",
    "takeover_van",
    "remove_van",
)
