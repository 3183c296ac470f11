"""Slowly changing dimensions: type-2 history and type-1 current state.

Type 2 (:func:`scd2_apply`).  Each change row carries a business key, its
``last_update`` and ``deleted`` times, a flag telling whether its lookups
(such as the film of an inventory copy) matched, and the looked-up
attributes.  Against the dimension as it stood before:

=================  =========  ===========================  =========================
key in dimension   deleted    existing active version      version added (lookups ok)
=================  =========  ===========================  =========================
no                 NULL       none                         1900-01-01 .. 9999-01-01
no                 set        none                         1900-01-01 .. deleted
yes                NULL       ends at last_update          last_update .. 9999-01-01
yes                set        ends at deleted              none
=================  =========  ===========================  =========================

Added versions are active, even one that already ends at its ``deleted``
time.  Attributes are never compared, so an unchanged row still opens a
version.  Inactive versions and keys without a change are left as they are.

Several ordered changes of one key (successive loads, or a change log
applied edit by edit) fold in a single pass: the version opened by one change
is closed by the next change of the key.  The changes are numbered in one
global (key, order) sequence and each finds its successor by position
(:mod:`starweave.operators.sequence`), so replaying any number of batches
costs a fixed number of shuffles, no key is gathered in one task, and the
result equals applying the batches one at a time.

Type 1 (:func:`scd1_apply`) removes keys whose change is a deletion, then
overwrites the attributes of known live keys (NULL overwrites a value) and
inserts unknown ones with new surrogate keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .extract import END_OF_TIME, START_OF_TIME, ts_lit
from .keys import assign_surrogate_keys
from .lookups import present_keys
from .sequence import POS, number_in_order, with_next

LOOKUP = "_lookup"


class DuplicateKeyError(ValueError):
    """A change batch that must hold one row per key holds several."""


def scd2_apply(prior: DataFrame | None, changes: DataFrame, *, key: str, pk: str,
               attrs: Sequence[str], order: Sequence[str] | None = None,
               start_key: int = 0) -> tuple[DataFrame, int]:
    """Next state of a type-2 dimension after ``changes``; also the new high key.

    ``changes`` holds ``key``, ``last_update``, ``deleted``, the boolean
    ``_lookup`` and ``attrs``.  Without ``order`` it must hold one row per key
    (a single batch); with ``order`` (column names) the rows of each key apply
    in that order.
    """
    attrs = list(attrs)
    close_at = F.coalesce(F.col("deleted"), F.col("last_update"))

    if prior is not None:
        known = present_keys(prior, changes, key).withColumn("_prior", F.lit(True))
        ch = changes.join(known, key, "left")
    else:
        ch = changes.withColumn("_prior", F.lit(None).cast("boolean"))
    ch = ch.withColumn("_close_at", close_at)
    prior_seen = F.coalesce(F.col("_prior"), F.lit(False))

    if order:
        # Ordered changes fold per key; the sequence numbering keeps a heavily
        # edited key spread over many tasks.
        seq = number_in_order(ch, key, list(order))
        per_key = seq.groupBy(key).agg(F.min(POS).alias("_first_pos"),
                                       F.min(F.when(F.col(LOOKUP), F.col(POS))).alias("_first_lookup"))
        seq = with_next(seq, key, ["_close_at"]).join(per_key, key)
        present = prior_seen | F.coalesce(F.col("_first_lookup") < F.col(POS), F.lit(False))
        folded = seq.select(
            key, *attrs, "last_update", "deleted", F.col(LOOKUP), "_close_at",
            present.alias("_present"),
            F.col("_next__close_at").alias("_next_close"),
            F.col("_next_found").alias("_has_next"),
            (F.col(POS) == F.col("_first_pos")).alias("_first"))
    else:
        folded = ch.select(
            key, *attrs, "last_update", "deleted", F.col(LOOKUP), "_close_at",
            prior_seen.alias("_present"),
            F.lit(None).cast(ch.schema["_close_at"].dataType).alias("_next_close"),
            F.lit(False).alias("_has_next"),
            F.lit(True).alias("_first"))
    has_next = F.coalesce(F.col("_has_next"), F.lit(False))
    created = F.col(LOOKUP) & (~F.col("_present") | F.col("deleted").isNull())
    initial_end = F.when(F.col("_present"), ts_lit(END_OF_TIME)).otherwise(
        F.coalesce(F.col("deleted"), ts_lit(END_OF_TIME)))
    added = folded.filter(created).select(
        key, *attrs,
        F.when(F.col("_present"), F.col("last_update")).otherwise(ts_lit(START_OF_TIME))
        .alias("effective_date_from"),
        F.when(has_next, F.col("_next_close")).otherwise(initial_end).alias("effective_date_to"),
        (~has_next).alias("is_active"),
    )
    added, high = assign_surrogate_keys(
        added, pk, start_key, order=[key, "effective_date_from", "effective_date_to"])
    columns = [pk, key, *attrs, "effective_date_from", "effective_date_to", "is_active"]
    if prior is None:
        return added.select(*columns), high

    first = folded.filter(F.col("_first")).select(
        key, F.col("_close_at").alias("_first_close"), F.lit(True).alias("_hit"))
    hit = F.coalesce(F.col("_hit"), F.lit(False)) & F.col("is_active").eqNullSafe(True)
    updated = prior.join(first, key, "left").select(
        pk, key, *attrs, "effective_date_from",
        F.when(hit, F.col("_first_close")).otherwise(F.col("effective_date_to"))
        .alias("effective_date_to"),
        F.when(hit, F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
    )
    return updated.select(*columns).unionByName(added.select(*columns)), high


def require_unique(batch: DataFrame, key: str) -> None:
    """Fail when ``batch`` holds a key more than once."""
    repeated = batch.groupBy(key).count().filter(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise DuplicateKeyError(f"{key} {repeated[0][key]} occurs more than once in the batch")


def scd1_apply(prior: DataFrame | None, changes: DataFrame, *, key: str, pk: str,
               attrs: Sequence[str], start_key: int = 0) -> tuple[DataFrame, int]:
    """Next state of a type-1 dimension after one batch; also the new high key.

    ``changes`` holds ``key``, ``deleted``, ``_lookup`` and ``attrs``, one row
    per key (checked).  Keys whose change is a deletion are removed; live
    changes with matched lookups overwrite or insert; live changes without
    them change nothing.
    """
    attrs = list(attrs)
    require_unique(changes, key)
    columns = [pk, key, *attrs]
    live = changes.filter(F.col("deleted").isNull() & F.col(LOOKUP)).select(key, *attrs)
    if prior is None:
        added, high = assign_surrogate_keys(live, pk, start_key, order=[key])
        return added.select(*columns), high
    gone = changes.filter(F.col("deleted").isNotNull()).select(key)
    kept = prior.join(gone, key, "left_anti")
    fresh = live.select(key, *[F.col(a).alias(f"_new_{a}") for a in attrs], F.lit(True).alias("_m"))
    matched = F.coalesce(F.col("_m"), F.lit(False))
    updated = kept.join(fresh, key, "left").select(
        pk, key, *[F.when(matched, F.col(f"_new_{a}")).otherwise(F.col(a)).alias(a) for a in attrs])
    inserts = live.join(present_keys(kept, live, key), key, "left_anti")
    added, high = assign_surrogate_keys(inserts, pk, start_key, order=[key])
    return updated.select(*columns).unionByName(added.select(*columns)), high
