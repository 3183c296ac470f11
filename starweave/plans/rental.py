"""The film-rental star schema: dimensions, facts and sales marts.

Dimensions come in two variants.  *history* keeps every version of an
inventory copy and a staff member (type 2) and resolves facts to the version
valid at the fact's time; *current* keeps one row per key (type 1) and
resolves facts on the business key only.  Facts and marts are rebuilt in
full from the staged activity on every load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keys import assign_surrogate_keys, row_identity
from ..operators.lookups import join_date_key, join_point_in_time
from ..operators.scd import LOOKUP, scd1_apply, scd2_apply
from ..sources.schemas import (FACT_PAYMENT_SCHEMA, FACT_RENTAL_SCHEMA, INVENTORY_ATTRS, MONEY,
                               OVERDUE_CITY_MONTH_SCHEMA, SALES_CITY_MONTH_SCHEMA, SALES_DATE_SCHEMA, SALES_FILM_SCHEMA,
                               STAFF_ATTRS)

FILM_ATTRS = ("title", "rental_duration", "rental_rate", "length", "rating")


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# --- lookups ---------------------------------------------------------------------

def with_film(batch: DataFrame, film: DataFrame) -> DataFrame:
    """Inventory rows with their film's attributes and a ``_lookup`` match flag.

    ``film_id`` stays the inventory row's own; the film's attributes are
    copied unchanged.
    """
    films = film.select("film_id", *FILM_ATTRS, F.lit(True).alias("_film"))
    return (batch.join(films, "film_id", "left")
            .withColumn(LOOKUP, F.coalesce(F.col("_film"), F.lit(False))).drop("_film"))


def with_location(staff: DataFrame, store: DataFrame, address: DataFrame,
                  city: DataFrame) -> DataFrame:
    """Staff rows with the address, district and city of their store.

    ``_lookup`` is true only when the store, its address and that address's
    city all exist; text is copied as is.
    """
    stores = store.select("store_id", F.col("address_id").alias("_address_id"))
    addresses = address.select(F.col("address_id").alias("_address_id"), "address", "district",
                               F.col("city_id").alias("_city_id"))
    cities = city.select(F.col("city_id").alias("_city_id"), F.col("city").alias("city_name"),
                         F.lit(True).alias("_city"))
    located = (staff.join(stores, "store_id", "left")
               .join(addresses, "_address_id", "left")
               .join(cities, "_city_id", "left"))
    return (located.withColumn(LOOKUP, F.coalesce(F.col("_city"), F.lit(False)))
            .drop("_address_id", "_city_id", "_city"))


# --- dimensions --------------------------------------------------------------------

def dim_inventory_history(prior: DataFrame | None, batch: DataFrame, film: DataFrame,
                          start_key: int = 0, order=None) -> tuple[DataFrame, int]:
    """Merge an inventory change batch into the versioned inventory dimension."""
    changes = with_film(batch.select("inventory_id", "film_id", "last_update", "deleted",
                                     *_extra(batch, order)), film)
    return scd2_apply(prior, changes, key="inventory_id", pk="inventory_pk",
                      attrs=INVENTORY_ATTRS, order=order, start_key=start_key)


def dim_staff_history(prior: DataFrame | None, batch: DataFrame, store: DataFrame,
                      address: DataFrame, city: DataFrame, start_key: int = 0,
                      order=None) -> tuple[DataFrame, int]:
    """Merge a staff change batch into the versioned staff dimension."""
    changes = with_location(batch.select("staff_id", "first_name", "last_name", "store_id",
                                         "last_update", "deleted", *_extra(batch, order)),
                            store, address, city)
    return scd2_apply(prior, changes, key="staff_id", pk="staff_pk", attrs=STAFF_ATTRS,
                      order=order, start_key=start_key)


def _extra(batch: DataFrame, order) -> list[str]:
    names = [c for c in (order or []) if isinstance(c, str)]
    return [c for c in names if c in batch.columns and c not in
            ("inventory_id", "film_id", "last_update", "deleted", "staff_id", "first_name",
             "last_name", "store_id")]


def dim_inventory_current(prior: DataFrame | None, batch: DataFrame, film: DataFrame,
                          start_key: int = 0) -> tuple[DataFrame, int]:
    """Delete flagged copies, then upsert live ones that have a film (type 1)."""
    changes = with_film(batch.select("inventory_id", "film_id", "deleted"), film)
    return scd1_apply(prior, changes, key="inventory_id", pk="inventory_pk",
                      attrs=INVENTORY_ATTRS, start_key=start_key)


def dim_staff_current(staff: DataFrame, store: DataFrame, address: DataFrame, city: DataFrame,
                      start_key: int = 0) -> tuple[DataFrame, int]:
    """Rebuild the current staff dimension with fresh keys above ``start_key``.

    Deleted staff are kept; staff whose store, address or city is missing
    are left out.
    """
    located = with_location(staff.select("staff_id", "first_name", "last_name", "store_id"),
                            store, address, city).filter(F.col(LOOKUP))
    keyed, high = assign_surrogate_keys(located.select("staff_id", *STAFF_ATTRS), "staff_pk",
                                        start_key, order=["staff_id"])
    return keyed.select("staff_pk", "staff_id", *STAFF_ATTRS), high


# --- facts --------------------------------------------------------------------------

def _inventory_keys(dim: DataFrame, history: bool) -> DataFrame:
    cols = [F.col("inventory_pk").alias("inventory_fk"), F.col("inventory_id").alias("_inv_id")]
    if history:
        cols += [F.col("effective_date_from").alias("_inv_from"),
                 F.col("effective_date_to").alias("_inv_to")]
    return dim.select(*cols)


def _staff_keys(dim: DataFrame, history: bool) -> DataFrame:
    cols = [F.col("staff_pk").alias("staff_fk"), F.col("staff_id").alias("_staff_id")]
    if history:
        cols += [F.col("effective_date_from").alias("_staff_from"),
                 F.col("effective_date_to").alias("_staff_to")]
    return dim.select(*cols)


def _resolve(facts: DataFrame, dim_inventory: DataFrame, dim_staff: DataFrame, ts: str,
             history: bool, bounds: str) -> DataFrame:
    """Resolve ``inventory_id``/``staff_id`` of fact rows to dimension keys."""
    inv = _inventory_keys(dim_inventory, history)
    stf = _staff_keys(dim_staff, history)
    if history:
        inv = inv.withColumnRenamed("_inv_from", "effective_date_from").withColumnRenamed(
            "_inv_to", "effective_date_to")
        out = join_point_in_time(facts, inv, "inventory_id", "_inv_id", ts, bounds)
        out = out.drop("effective_date_from", "effective_date_to", "_inv_id")
        stf = stf.withColumnRenamed("_staff_from", "effective_date_from").withColumnRenamed(
            "_staff_to", "effective_date_to")
        out = join_point_in_time(out, stf, "staff_id", "_staff_id", ts, bounds)
        return out.drop("effective_date_from", "effective_date_to", "_staff_id")
    out = facts.join(inv, facts["inventory_id"] == inv["_inv_id"]).drop("_inv_id")
    return out.join(stf, out["staff_id"] == stf["_staff_id"]).drop("_staff_id")


def fact_payment(payment: DataFrame, rental: DataFrame, dim_inventory: DataFrame,
                 dim_staff: DataFrame, calendar: DataFrame, history: bool = True,
                 bounds: str = "closed") -> DataFrame:
    """One row per payment and matching item version, staff version and day.

    The payment finds its copy through its rental (a shuffle join on
    ``rental_id``); the copy and the payment's own staff member resolve to
    the dimension keys valid at ``payment_date`` (history) or to the current
    keys (current).  Payments without a full match drop; repeated payment
    rows repeat.
    """
    pays = payment.select("payment_id", "staff_id", "rental_id", "amount", "payment_date")
    rents = rental.select("rental_id", "inventory_id")
    joined = pays.join(rents, "rental_id")
    resolved = _resolve(joined, dim_inventory, dim_staff, "payment_date", history, bounds)
    dated = join_date_key(resolved, calendar, "payment_date", "payment_date_fk")
    out = dated.select(row_identity().alias("payment_pk"), "payment_id",
                       F.col("amount").cast(MONEY).alias("amount"), "payment_date_fk",
                       "inventory_fk", "staff_fk")
    return _conform(out, FACT_PAYMENT_SCHEMA)


def fact_rental(rental: DataFrame, payment: DataFrame, dim_inventory: DataFrame,
                dim_staff: DataFrame, calendar: DataFrame, history: bool = True,
                bounds: str = "closed") -> DataFrame:
    """One row per rental, item version, staff version and the two date keys.

    ``cnt`` counts the payment rows of the rental (repeats included), or 1
    for an unpaid rental, and ``amount`` sums them (NULL when unpaid).
    Payments are pre-aggregated per ``rental_id`` before the join, which is
    equal to joining every payment and grouping afterwards; the final group
    runs on the join's ``rental_id`` partitioning, without another shuffle.
    """
    # The day's key takes less room than the time in the shuffles that follow.
    rents = join_date_key(rental.select("rental_id", "rental_date", "inventory_id", "return_date", "staff_id"),
                          calendar, "return_date", "return_date_fk", how="left").drop("return_date")
    resolved = _resolve(rents, dim_inventory, dim_staff, "rental_date", history, bounds)
    dated = join_date_key(resolved, calendar, "rental_date", "rental_date_fk")
    paid = payment.groupBy("rental_id").agg(F.sum("amount").alias("_amount"),
                                            F.count(F.lit(1)).alias("_payments"))
    grouped = dated.join(paid, "rental_id", "left").groupBy("rental_id", "inventory_fk", "staff_fk", "rental_date_fk",
                               "return_date_fk").agg(
        F.sum(F.coalesce(F.col("_payments"), F.lit(1))).alias("cnt"),
        F.sum("_amount").alias("amount"))
    out = grouped.select(row_identity().alias("rental_pk"), "rental_id", "inventory_fk",
                         "staff_fk", "rental_date_fk", "return_date_fk",
                         F.col("cnt").cast("long").alias("cnt"),
                         F.col("amount").cast(MONEY).alias("amount"))
    return _conform(out, FACT_RENTAL_SCHEMA)


# --- marts --------------------------------------------------------------------------

def date_title(calendar: DataFrame) -> F.Column:
    """Day of month, month name and year joined by blanks, e.g. '1 Сентябрь 2022'."""
    return F.concat(F.col("day_of_month").cast("string"), F.lit(" "), F.col("month_name"),
                    F.lit(" "), F.col("year_actual").cast("string"))


def sales_by_date(fact_payment: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily revenue: every fact row counted, days without facts absent.

    Facts are summed per day key first (partial aggregation before the
    shuffle), then labelled from the broadcast calendar.
    """
    daily = fact_payment.groupBy("payment_date_fk").agg(F.sum("amount").alias("amount"))
    labels = F.broadcast(calendar.select("date_dim_pk", date_title(calendar).alias("date_title")))
    out = daily.join(labels, daily["payment_date_fk"] == labels["date_dim_pk"]).select(
        "date_title", F.col("amount").cast(MONEY).alias("amount"),
        F.col("date_dim_pk").alias("date_sort"))
    return _conform(out, SALES_DATE_SCHEMA)


def sales_by_film(fact_payment: DataFrame, dim_inventory: DataFrame) -> DataFrame:
    """Revenue per title of the inventory versions the facts reference.

    Titles compare exactly; films sharing a title merge and a retitled copy
    splits by version.  Facts are summed per version key before the join.
    """
    per_version = fact_payment.groupBy("inventory_fk").agg(F.sum("amount").alias("_amount"))
    titles = dim_inventory.select(F.col("inventory_pk").alias("inventory_fk"), "title")
    out = (per_version.join(titles, "inventory_fk").groupBy("title")
           .agg(F.sum("_amount").alias("amount"))
           .select(F.col("title").alias("film_title"), F.col("amount").cast(MONEY).alias("amount")))
    return _conform(out, SALES_FILM_SCHEMA)


def sales_by_city_month(fact_payment: DataFrame, dim_staff: DataFrame,
                        calendar: DataFrame) -> DataFrame:
    """Monthly revenue per city of the store of the staff member who took each payment.

    Each fact already points at the staff version valid at payment time
    (history) or at the current row (current), so a staff member who moves to
    another store takes later revenue to the new city and leaves earlier
    revenue where it was.  Facts are summed per staff version and day before
    any join; the calendar is broadcast (one row per day it covers) and the
    staff dimension is joined as Spark sizes it.
    """
    per_day = fact_payment.groupBy("staff_fk", "payment_date_fk").agg(
        F.sum("amount").alias("_amount"))
    days = F.broadcast(calendar.select(F.col("date_dim_pk").alias("payment_date_fk"),
                                       "year_actual", "month_actual"))
    cities = dim_staff.select(F.col("staff_pk").alias("staff_fk"), "city_name")
    out = (per_day.join(days, "payment_date_fk").join(cities, "staff_fk")
           .groupBy("city_name", "year_actual", "month_actual")
           .agg(F.sum("_amount").cast(MONEY).alias("amount")))
    return _conform(out, SALES_CITY_MONTH_SCHEMA)


def overdue_rentals_by_city_month(fact_rental: DataFrame, dim_inventory: DataFrame,
                                  dim_staff: DataFrame, calendar: DataFrame) -> DataFrame:
    """Returned rentals and those kept longer than their film's rental duration.

    Per city of the renting staff member's store and month of the rental
    day, counted over rental-fact rows with a return day in the calendar.  A
    rental is overdue when the days from rental day to return day exceed the
    ``rental_duration`` of the item version it resolved to.  Both day keys are
    labelled from the broadcast calendar (one row per day it covers); the
    item and staff versions are joined as Spark sizes them.
    """
    days = calendar.select("date_dim_pk", "date_actual", "year_actual", "month_actual")
    rented = F.broadcast(days.select(F.col("date_dim_pk").alias("rental_date_fk"),
                                     F.col("date_actual").alias("_rent_day"),
                                     "year_actual", "month_actual"))
    returned = F.broadcast(days.select(F.col("date_dim_pk").alias("return_date_fk"),
                                       F.col("date_actual").alias("_return_day")))
    items = dim_inventory.select(F.col("inventory_pk").alias("inventory_fk"), "rental_duration")
    cities = dim_staff.select(F.col("staff_pk").alias("staff_fk"), "city_name")
    late = F.datediff("_return_day", "_rent_day") > F.col("rental_duration")
    out = (fact_rental.filter(F.col("return_date_fk").isNotNull())
           .select("inventory_fk", "staff_fk", "rental_date_fk", "return_date_fk")
           .join(rented, "rental_date_fk").join(returned, "return_date_fk")
           .join(items, "inventory_fk").join(cities, "staff_fk")
           .groupBy("city_name", "year_actual", "month_actual")
           .agg(F.count(F.lit(1)).alias("returned"),
                F.sum(F.when(late, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("overdue")))
    return _conform(out, OVERDUE_CITY_MONTH_SCHEMA)
