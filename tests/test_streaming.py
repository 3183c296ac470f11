"""A dimension followed from a change-log stream equals the batch fold, once per edit.

The change log of the odd tables (repeated deliveries included) is split by
commit time into two files, so the stream sees two micro-batches in commit
order, or with the newer edits first, which the fold must still apply in
commit order.  A new checkpoint delivers all edits again; those already applied
are dropped, new ones are not.  Payments have no unique id, so a new checkpoint on
a filled fact is refused.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import time

import pytest

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starweave.plans import load, rental
from starweave.sources.schemas import SOURCE_SCHEMAS
from starweave.sources.tables import SourceTables
from starweave.streaming import changelog

SPLIT = dt.datetime(2019, 1, 1)
COLS = ["inventory_id", "film_id", "title", "effective_date_from", "effective_date_to", "is_active"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


@pytest.mark.parametrize("newer_first", [False, True])
def test_stream_follows_change_log_once(spark, odd, newer_first):
    src = SourceTables(spark, odd)
    edits, film = src.read("inventory_edits"), src.read("film")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = f"{root}/feed"
    older = edits.filter(F.col("committed_at") < F.lit(SPLIT))
    newer = edits.filter(F.col("committed_at") >= F.lit(SPLIT))
    # The file source delivers files in the order they were written; with
    # newer_first the second batch holds edits older than ones already applied.
    first, second = (newer, older) if newer_first else (older, newer)
    first.coalesce(1).write.parquet(f"{feed}/a")
    time.sleep(1.1)
    second.coalesce(1).write.parquet(f"{feed}/b")

    wh = load.open_warehouse(spark, f"{root}/wh", "history")
    merge = changelog.inventory_merge(film)

    def follow(checkpoint):
        stream = changelog.read_stream(spark, f"{feed}/*", SOURCE_SCHEMAS["inventory_edits"],
                                       max_files_per_trigger=1)
        changelog.follow_dimension(stream, wh, "core.dim_inventory", merge, checkpoint)
        wh.refresh()
        return wh.read("core.dim_inventory")

    streamed = follow(f"{root}/ck1")
    batch, high = rental.dim_inventory_history(None, edits.dropDuplicates(["edit_id"]), film,
                                               order=changelog.EDIT_ORDER)
    assert _rows(streamed) == _rows(batch)
    keys = [r["inventory_pk"] for r in streamed.select("inventory_pk").collect()]
    assert len(set(keys)) == len(keys) and max(keys) <= wh.high_key("core.dim_inventory")
    if not newer_first:
        assert wh.high_key("core.dim_inventory") == high

    # Same checkpoint: nothing new arrives.  New checkpoint: every edit arrives again.
    assert _rows(follow(f"{root}/ck1")) == _rows(batch)
    assert _rows(follow(f"{root}/ck2")) == _rows(batch)


def test_new_checkpoint_applies_only_new_edits(spark, odd):
    src = SourceTables(spark, odd)
    edits, film = src.read("inventory_edits"), src.read("film")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = load.open_warehouse(spark, f"{root}/wh", "history")
    parts = [F.col("committed_at") < F.lit(SPLIT), F.col("committed_at") >= F.lit(SPLIT)]
    for number, part in enumerate(parts):
        edits.filter(part).coalesce(1).write.parquet(f"{root}/feed/{number}")
        stream = changelog.read_stream(spark, f"{root}/feed/*", SOURCE_SCHEMAS["inventory_edits"])
        changelog.follow_dimension(stream, wh, "core.dim_inventory", changelog.inventory_merge(film),
                                   f"{root}/checkpoint-{number}")
    wh.refresh()
    expected, _ = rental.dim_inventory_history(None, edits.dropDuplicates(["edit_id"]), film,
                                               order=changelog.EDIT_ORDER)
    assert _rows(wh.read("core.dim_inventory")) == _rows(expected)
    applied = wh.read("core.dim_inventory_edits")
    assert applied.count() == edits.select("edit_id").distinct().count()


def test_payments_refuse_a_new_checkpoint(spark, odd):
    src = SourceTables(spark, odd)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = load.open_warehouse(spark, f"{root}/wh", "history")
    calendar = load.load_calendar(wh)
    inventory, _ = rental.dim_inventory_history(None, src.read("inventory"), src.read("film"))
    staff, _ = rental.dim_staff_history(None, src.read("staff"), src.read("store"), src.read("address"),
                                        src.read("city"))

    def follow(checkpoint):
        stream = changelog.read_stream(spark, f"{root}/feed/*", SOURCE_SCHEMAS["payment"])
        changelog.follow_payments(stream, wh, src.read("rental"), inventory, staff, calendar,
                                  f"{root}/{checkpoint}", "payments")
        wh.refresh()
        return wh.read("core.fact_payment").count()

    payments = src.read("payment")
    payments.filter("payment_id % 2 = 0").coalesce(1).write.parquet(f"{root}/feed/0")
    first = follow("checkpoint")
    payments.filter("payment_id % 2 = 1").coalesce(1).write.parquet(f"{root}/feed/1")
    with pytest.raises(StreamingQueryException, match="restore the earlier checkpoint"):
        follow("new-checkpoint")
    both = follow("checkpoint")
    expected = rental.fact_payment(payments.filter("payment_id IS NOT NULL"), src.read("rental"), inventory,
                                   staff, calendar)
    assert 0 < first < both == expected.count()
