"""Declared schemas of the source, staging, core and report tables.

Nothing is inferred: every table is read and written with one of these
``StructType`` values, so a source file with an extra or re-typed column
cannot silently change the warehouse.  Ids and money are widened on the core
side (ids to ``bigint``, money to ``decimal(18,2)``) because the declared
database widths (``int2`` keys, ``numeric(7,2)`` totals) overflow on real
volumes; :mod:`starweave.operators.checks` can still enforce the narrow
widths as data-quality rules.
"""

from __future__ import annotations

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
SMALLINT = T.ShortType()
TEXT = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()
BOOL = T.BooleanType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# --- Source tables, as the operational database exposes them -----------------

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "film": _schema(
        ("film_id", BIGINT), ("title", TEXT), ("description", TEXT),
        ("release_year", SMALLINT), ("language_id", SMALLINT),
        ("rental_duration", SMALLINT), ("rental_rate", T.DecimalType(4, 2)),
        ("length", SMALLINT), ("replacement_cost", T.DecimalType(5, 2)),
        ("rating", TEXT), ("last_update", TS),
        ("special_features", T.ArrayType(TEXT)), ("fulltext", TEXT),
    ),
    "inventory": _schema(
        ("inventory_id", BIGINT), ("film_id", BIGINT), ("store_id", BIGINT),
        ("last_update", TS), ("deleted", TS),
    ),
    "inventory_edits": _schema(
        ("edit_id", BIGINT), ("inventory_id", BIGINT), ("film_id", BIGINT),
        ("store_id", BIGINT), ("last_update", TS), ("deleted", TS),
        ("op", TEXT), ("committed_at", TS),
    ),
    "staff": _schema(
        ("staff_id", BIGINT), ("first_name", TEXT), ("last_name", TEXT),
        ("store_id", BIGINT), ("deleted", TS), ("last_update", TS),
    ),
    "staff_edits": _schema(
        ("edit_id", BIGINT), ("staff_id", BIGINT), ("first_name", TEXT),
        ("last_name", TEXT), ("store_id", BIGINT), ("last_update", TS),
        ("deleted", TS), ("op", TEXT), ("committed_at", TS),
    ),
    "rental": _schema(
        ("rental_id", BIGINT), ("rental_date", TS), ("inventory_id", BIGINT),
        ("customer_id", BIGINT), ("return_date", TS), ("staff_id", BIGINT),
    ),
    "payment": _schema(
        ("payment_id", BIGINT), ("customer_id", BIGINT), ("staff_id", BIGINT),
        ("rental_id", BIGINT), ("amount", T.DecimalType(5, 2)),
        ("payment_date", TS),
    ),
    "address": _schema(
        ("address_id", BIGINT), ("address", TEXT), ("district", TEXT),
        ("city_id", BIGINT),
    ),
    "city": _schema(("city_id", BIGINT), ("city", TEXT)),
    "store": _schema(("store_id", BIGINT), ("address_id", BIGINT)),
    "load_log": _schema(("table_name", TEXT), ("update_dt", TS)),
    "inventory_changes": _schema(
        ("change_id", BIGINT), ("inventory_id", BIGINT), ("film_id", BIGINT),
        ("store_id", BIGINT), ("last_update", TS), ("deleted", TS),
        ("op", TEXT), ("committed_at", TS),
    ),
    "load_runs": _schema(("run_id", BIGINT), ("run_ts", TS), ("status", TEXT)),
    "run_watermarks": _schema(("run_id", BIGINT), ("table_name", TEXT), ("update_dt", TS)),
}

# --- Warehouse tables ----------------------------------------------------------

WATERMARK_LOG = "staging.last_update"

CALENDAR_SCHEMA = _schema(
    ("date_dim_pk", INT), ("date_actual", DATE), ("epoch", BIGINT),
    ("day_suffix", TEXT), ("day_name", TEXT), ("day_of_week", INT),
    ("day_of_month", INT), ("day_of_quarter", INT), ("day_of_year", INT),
    ("week_of_month", INT), ("week_of_year", INT), ("week_of_year_iso", TEXT),
    ("month_actual", INT), ("month_name", TEXT), ("month_name_abbreviated", TEXT),
    ("quarter_actual", INT), ("quarter_name", TEXT), ("year_actual", INT),
    ("first_day_of_week", DATE), ("last_day_of_week", DATE),
    ("first_day_of_month", DATE), ("last_day_of_month", DATE),
    ("first_day_of_quarter", DATE), ("last_day_of_quarter", DATE),
    ("first_day_of_year", DATE), ("last_day_of_year", DATE),
    ("mmyyyy", TEXT), ("mmddyyyy", TEXT), ("weekend_indr", BOOL),
)

VALIDITY = (("effective_date_from", TS), ("effective_date_to", TS), ("is_active", BOOL))

INVENTORY_ATTRS = ("film_id", "title", "rental_duration", "rental_rate", "length", "rating")
STAFF_ATTRS = ("first_name", "last_name", "address", "district", "city_name")

_DIM_INVENTORY = (
    ("inventory_pk", BIGINT), ("inventory_id", BIGINT), ("film_id", BIGINT),
    ("title", TEXT), ("rental_duration", SMALLINT),
    ("rental_rate", T.DecimalType(4, 2)), ("length", SMALLINT), ("rating", TEXT),
)
_DIM_STAFF = (
    ("staff_pk", BIGINT), ("staff_id", BIGINT), ("first_name", TEXT),
    ("last_name", TEXT), ("address", TEXT), ("district", TEXT), ("city_name", TEXT),
)

FACT_PAYMENT_SCHEMA = _schema(
    ("payment_pk", BIGINT), ("payment_id", BIGINT), ("amount", MONEY),
    ("payment_date_fk", INT), ("inventory_fk", BIGINT), ("staff_fk", BIGINT),
)
FACT_RENTAL_SCHEMA = _schema(
    ("rental_pk", BIGINT), ("rental_id", BIGINT), ("inventory_fk", BIGINT),
    ("staff_fk", BIGINT), ("rental_date_fk", INT), ("return_date_fk", INT),
    ("cnt", BIGINT), ("amount", MONEY),
)
SALES_DATE_SCHEMA = _schema(("date_title", TEXT), ("amount", MONEY), ("date_sort", INT))
SALES_FILM_SCHEMA = _schema(("film_title", TEXT), ("amount", MONEY))
OVERDUE_CITY_MONTH_SCHEMA = _schema(("city_name", TEXT), ("year_actual", INT), ("month_actual", INT),
                                    ("returned", T.LongType()), ("overdue", T.LongType()))
SALES_CITY_MONTH_SCHEMA = _schema(("city_name", TEXT), ("year_actual", INT), ("month_actual", INT),
                                  ("amount", MONEY))


def _staging(variant: str) -> dict[str, T.StructType]:
    src = SOURCE_SCHEMAS
    tables = {
        WATERMARK_LOG: src["load_log"],
        "staging.film": src["film"],
        "staging.inventory": src["inventory"],
        "staging.rental": src["rental"],
        "staging.payment": src["payment"],
        "staging.staff": src["staff"],
        "staging.address": src["address"],
        "staging.city": src["city"],
        "staging.store": src["store"],
    }
    if variant == "current":
        tables["staging.inventory"] = _schema(
            ("inventory_id", BIGINT), ("film_id", BIGINT), ("store_id", BIGINT), ("deleted", TS))
        tables["staging.staff"] = _schema(
            ("staff_id", BIGINT), ("first_name", TEXT), ("last_name", TEXT), ("store_id", BIGINT))
    return tables


def warehouse_schemas(variant: str = "history") -> dict[str, T.StructType]:
    """The sixteen warehouse tables of one variant, in load order."""
    if variant not in ("history", "current"):
        raise ValueError(f"unknown variant {variant!r}")
    extra = VALIDITY if variant == "history" else ()
    tables = _staging(variant)
    tables.update({
        "core.dim_date": CALENDAR_SCHEMA,
        "core.dim_inventory": _schema(*_DIM_INVENTORY, *extra),
        "core.dim_staff": _schema(*_DIM_STAFF, *extra),
        "core.fact_payment": FACT_PAYMENT_SCHEMA,
        "core.fact_rental": FACT_RENTAL_SCHEMA,
        "report.sales_date": SALES_DATE_SCHEMA,
        "report.sales_film": SALES_FILM_SCHEMA,
    })
    return tables


DIM_INVENTORY_HISTORY = warehouse_schemas("history")["core.dim_inventory"]
DIM_STAFF_HISTORY = warehouse_schemas("history")["core.dim_staff"]
DIM_INVENTORY_CURRENT = warehouse_schemas("current")["core.dim_inventory"]
DIM_STAFF_CURRENT = warehouse_schemas("current")["core.dim_staff"]

# Columns declared NOT NULL in the staging layer: everything except these.
NULLABLE_STAGING = {
    "film": ("description", "release_year", "length", "rating", "special_features"),
    "inventory": ("deleted",),
    "staff": ("deleted",),
    "rental": ("return_date",),
}
STAGED_SOURCES = ("film", "inventory", "rental", "payment", "staff", "address", "city", "store")


def required_columns(table: str) -> list[str]:
    """Columns of a source table that staging declares NOT NULL."""
    optional = set(NULLABLE_STAGING.get(table, ()))
    return [f.name for f in SOURCE_SCHEMAS[table].fields if f.name not in optional]


# Primary keys of the core layer, checked before a load publishes.
PRIMARY_KEYS = {
    "core.dim_date": "date_dim_pk",
    "core.dim_inventory": "inventory_pk",
    "core.dim_staff": "staff_pk",
    "core.fact_payment": "payment_pk",
    "core.fact_rental": "rental_pk",
}

# Fact-to-dimension references: (fact, column, dimension, key).
FACT_REFERENCES = (
    ("core.fact_payment", "payment_date_fk", "core.dim_date", "date_dim_pk"),
    ("core.fact_payment", "inventory_fk", "core.dim_inventory", "inventory_pk"),
    ("core.fact_payment", "staff_fk", "core.dim_staff", "staff_pk"),
    ("core.fact_rental", "inventory_fk", "core.dim_inventory", "inventory_pk"),
    ("core.fact_rental", "staff_fk", "core.dim_staff", "staff_pk"),
    ("core.fact_rental", "rental_date_fk", "core.dim_date", "date_dim_pk"),
    ("core.fact_rental", "return_date_fk", "core.dim_date", "date_dim_pk"),
)
