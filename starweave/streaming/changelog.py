"""Structured Streaming jobs that keep the warehouse current as changes arrive.

Dimensions follow a change log: each micro-batch drops the edits that the
warehouse has already applied, orders the rest by ``committed_at`` then
``edit_id`` and folds them, edit by edit, into the type-2 dimension in one pass
per key; keys that receive an edit older than one already applied are rebuilt in
order.  Edits are known by their ``edit_id``, so a repeated batch or a new
checkpoint neither loses an edit nor applies one twice.

The payment fact follows the payment feed: each micro-batch resolves its
payments against fixed dimensions and appends the rows.  Payments have no unique
id, so a batch is known by its number and by the checkpoint that counts it; a
new checkpoint on a filled fact is an error.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.keys import assign_surrogate_keys
from ..sources.store import Warehouse
from ..plans import rental

EDIT_ORDER = ["committed_at", "edit_id"]


class UnknownCheckpoint(RuntimeError):
    """A stream without unique row ids starts from a new checkpoint on a filled table."""


def _run(stream: DataFrame, handler: Callable[[DataFrame, int, str], None], checkpoint: str,
         available_now: bool = True) -> None:
    """Call ``handler(batch, batch_id, query_id)`` for each micro-batch.

    The query id is kept in the checkpoint: a restart keeps it, a new checkpoint changes it.
    """
    query_id: Future[str] = Future()
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: handler(batch, batch_id, query_id.result())))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    query = writer.start()
    query_id.set_result(query.id)
    query.awaitTermination()


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder (or glob) of Parquet files as a stream, in file order, nothing dropped."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _not_applied(batch: DataFrame, applied: DataFrame | None) -> DataFrame:
    """Each edit of ``batch`` once, without those in ``applied``.

    Only the batch's range of ids is read from the applied edits.
    """
    edits = batch.dropDuplicates(["edit_id"])
    if applied is None:
        return edits
    first, last = batch.agg(F.min("edit_id"), F.max("edit_id")).collect()[0]
    known = applied.filter(F.col("edit_id").between(F.lit(first), F.lit(last))).select("edit_id")
    return edits.join(known, "edit_id", "left_anti").select(batch.columns)


def follow_dimension(stream: DataFrame, wh: Warehouse, table: str,
                     merge: Callable[[DataFrame | None, DataFrame, int], tuple[DataFrame, int]],
                     checkpoint: str, key: str = "inventory_id",
                     available_now: bool = True) -> None:
    """Fold each micro-batch of edits into ``table`` and publish it.

    ``merge(prior, edits, start_key)`` returns the next dimension and its high
    key; edits apply in ``committed_at``, ``edit_id`` order.  The applied
    edits are kept in ``<table>_edits`` and the order of the latest one in
    ``<table>_last_edit``.  A batch that starts after that mark (the usual
    case, a log read in commit order) folds onto the dimension as it is.  A
    batch holding an edit older than one already applied to the same key
    rebuilds just those keys from all their edits, in order, with new
    surrogate keys, so the result never depends on how the edits were split
    into batches.  Only the key ranges that hold a batch's keys are read and
    written.
    """
    edits_table, mark_table = f"{table}_edits", f"{table}_last_edit"

    def handle(batch: DataFrame, batch_id: int, query_id: str) -> None:
        wh.refresh()
        txn = wh.begin()
        edits = txn.append(edits_table, _not_applied(batch, wh.read_or_none(edits_table)))
        order = F.struct(*EDIT_ORDER)
        first, last = edits.agg(F.min(order), F.max(order)).collect()[0]
        if first is None:
            return
        parts = txn.touched(table, edits, key)
        prior, start = txn.read_parts(table, parts), wh.high_key(table)
        mark = wh.read_or_none(mark_table)
        previous = tuple(mark.collect()[0]) if mark is not None else None
        late = None
        if prior is not None and previous is not None and tuple(first) <= previous:
            firsts = edits.groupBy(key).agg(F.min(order).alias("_first"))
            late = (wh.read(edits_table).join(firsts, key).filter(order > F.col("_first"))
                    .select(key).distinct().checkpoint(eager=True))
            if late.isEmpty():
                late = None
        if late is None:
            dim, high = merge(prior, edits, start)
        else:
            kept, kept_high = merge(prior.join(late, key, "left_anti"),
                                    edits.join(late, key, "left_anti"), start)
            history = (wh.read(edits_table).join(late, key, "left_semi")
                       .unionByName(edits.join(late, key, "left_semi")))
            rebuilt, high = merge(None, history, kept_high)
            dim = kept.unionByName(rebuilt)
        txn.write(table, dim, high_key=max(high, start), key=key, parts=parts)
        newest = max(previous, tuple(last)) if previous is not None else tuple(last)
        txn.write(mark_table, wh.spark.createDataFrame([newest], edits.select(*EDIT_ORDER).schema))
        txn.commit()

    _run(stream, handle, checkpoint, available_now)


def inventory_merge(film: DataFrame):
    """Merge function for the inventory change log (film attributes as given)."""
    def merge(prior, edits, start_key):
        return rental.dim_inventory_history(prior, edits, film, start_key, order=EDIT_ORDER)
    return merge


def staff_merge(store: DataFrame, address: DataFrame, city: DataFrame):
    """Merge function for the staff change log (locations as given)."""
    def merge(prior, edits, start_key):
        return rental.dim_staff_history(prior, edits, store, address, city, start_key,
                                        order=EDIT_ORDER)
    return merge


def follow_payments(stream: DataFrame, wh: Warehouse, rental_df: DataFrame,
                    dim_inventory: DataFrame, dim_staff: DataFrame, calendar: DataFrame,
                    checkpoint: str, stream_name: str, bounds: str = "closed",
                    available_now: bool = True) -> None:
    """Append the payment-fact rows of each arriving payment batch.

    Late and repeated payments are kept, as in the batch fact.  Keys are
    dense and continue from the highest key issued.  Fails with
    :class:`UnknownCheckpoint` when the fact holds rows and none came through
    ``checkpoint``: which payments it has could then not be told.
    """
    table = "core.fact_payment"

    def handle(batch: DataFrame, batch_id: int, query_id: str) -> None:
        own = f"{stream_name}:{query_id}"
        wh.refresh()
        seen = wh.version(table).tags.get(own)
        if seen is not None and int(seen) >= batch_id:
            return
        if seen is None and wh.has(table) and not wh.read(table).isEmpty():
            raise UnknownCheckpoint(
                f"{table} is filled, but not through the checkpoint {checkpoint}; "
                "restore the earlier checkpoint, or clear the facts and load the feed again")
        facts = rental.fact_payment(batch, rental_df, dim_inventory, dim_staff, calendar,
                                    history=True, bounds=bounds).drop("payment_pk")
        keyed, high = assign_surrogate_keys(facts, "payment_pk", wh.high_key(table))
        txn = wh.begin()
        txn.append(table, keyed, tag=(own, str(batch_id)), high_key=high)
        txn.commit()

    _run(stream, handle, checkpoint, available_now)
