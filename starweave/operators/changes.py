"""Set-based source edits: each takes a table and returns its next state.

The operational source is edited one row at a time; here every edit is a
DataFrame transformation over the whole table, so the next state can be
written as a new table version (never over the version being read).  Edits
stamp ``last_update`` explicitly with the time ``at`` they happen, which is
what the watermark extraction relies on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .extract import ts_lit
from .keys import assign_surrogate_keys
from .scd import require_unique


def _value(v: Any) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def update_rows(table: DataFrame, where: Column, values: Mapping[str, Any],
                at: dt.datetime | None = None, stamp: str = "last_update") -> DataFrame:
    """Set ``values`` on rows matching ``where``; stamp them with ``at``.

    Rows whose condition is false or NULL are unchanged.
    """
    hit = F.coalesce(where, F.lit(False))
    updates = {c: F.when(hit, _value(v).cast(table.schema[c].dataType)).otherwise(F.col(c))
               for c, v in values.items()}
    if at is not None:
        updates[stamp] = F.when(hit, ts_lit(at)).otherwise(F.col(stamp))
    return table.select(*[updates.get(c, F.col(c)).alias(c) for c in table.columns])


def soft_delete(table: DataFrame, where: Column, at: dt.datetime) -> DataFrame:
    """Mark matching rows deleted at ``at`` (also already deleted ones); keep them."""
    return update_rows(table, where, {"deleted": ts_lit(at)}, at)


def restore_rows(table: DataFrame, where: Column, at: dt.datetime) -> DataFrame:
    """Clear ``deleted`` on matching rows and stamp them with ``at``."""
    return update_rows(table, where, {"deleted": F.lit(None).cast(T.TimestampNTZType())}, at)


def insert_rows(table: DataFrame, rows: DataFrame, key: str, at: dt.datetime) -> DataFrame:
    """Append ``rows`` with fresh keys above every existing key, stamped ``at``.

    Columns of ``table`` missing from ``rows`` read NULL (such as ``deleted``).
    """
    highest = table.agg(F.max(key).alias("m")).collect()[0]["m"] or 0
    stamped = rows.withColumn("last_update", ts_lit(at))
    keyed, _ = assign_surrogate_keys(stamped, key, int(highest))
    fill = [F.col(c) if c in keyed.columns else F.lit(None).cast(table.schema[c].dataType).alias(c)
            for c in table.columns]
    return table.unionByName(keyed.select(*fill))


def add_column(schema: T.StructType, name: str, dtype: T.DataType) -> T.StructType:
    """The table schema with a nullable column at the end.

    Nothing is written: files from before the change read NULL for the column.
    """
    if name in schema.names:
        raise ValueError(f"the table has a column {name} already")
    return T.StructType([*schema.fields, T.StructField(name, dtype, True)])


def update_from(target: DataFrame, changes: DataFrame, on: str,
                values: Mapping[str, Any], where: Column | None = None) -> DataFrame:
    """Update the target rows that a second table has a row for.

    ``values`` maps target columns to what they become, a change column's
    name, a literal or an expression; ``where`` restricts the update.  Both
    may refer to the target's columns by name and to those of the change row
    as ``changes.<name>``.  All other rows and columns stay as they are.  A
    key that occurs twice in ``changes`` would multiply rows and raises
    :class:`~starweave.operators.scd.DuplicateKeyError`.
    """
    known = changes.filter(F.col(on).isNotNull())
    require_unique(known, on)
    source = known.select(F.col(on).alias("_on"), F.struct(*changes.columns).alias("changes"))
    joined = target.join(source, target[on] == source["_on"], "left")
    hit = F.col("_on").isNotNull()
    if where is not None:
        hit = hit & F.coalesce(where, F.lit(False))
    new = {c: F.col(v) if isinstance(v, str) else _value(v) for c, v in values.items()}
    return joined.select(*[F.when(hit, new[c].cast(target.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                           if c in new else F.col(c) for c in target.columns])
