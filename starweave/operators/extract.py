"""Extraction into staging: full snapshots, watermark deltas and the watermark log.

The watermark log is append-only: ``(table_name, update_dt)`` with one row per
delta extraction.  A delta extraction reads the greatest ``update_dt`` logged
under its exact table name (or the start of time), stages the source rows
changed at or after it, and logs the run's own clock.  The watermark is read
once on the driver and applied as a literal, so the comparison is pushed down
to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.schemas import SOURCE_SCHEMAS

START_OF_TIME = dt.datetime(1900, 1, 1)
END_OF_TIME = dt.datetime(9999, 1, 1)
LOG_SCHEMA = SOURCE_SCHEMAS["load_log"]


def ts_lit(value: dt.datetime) -> F.Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(value).cast(T.TimestampNTZType())


def snapshot(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project and cast a source frame to a staging schema (repeats kept)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def filter_changed(df: DataFrame, since: dt.datetime,
                   columns: tuple[str, ...] = ("last_update", "deleted")) -> DataFrame:
    """Rows with any of ``columns`` at or after ``since``; a NULL never matches."""
    cond = None
    for c in columns:
        term = F.col(c) >= ts_lit(since)
        cond = term if cond is None else (cond | term)
    return df.filter(cond)


def filter_since(df: DataFrame, column: str, since: dt.datetime | dt.date) -> DataFrame:
    """Rows whose timestamp ``column`` is at or after ``since``."""
    if not isinstance(since, dt.datetime):
        since = dt.datetime.combine(since, dt.time())
    return df.filter(F.col(column) >= ts_lit(since))


def watermark_read(log: DataFrame | None, names: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per requested name: the greatest logged ``update_dt`` or 1900-01-01.

    Names match exactly (case, blanks and Unicode count).  A name asked for
    twice gives one row.
    """
    spark = _spark_of(log)
    unique = list(dict.fromkeys(names))
    wanted = spark.createDataFrame([(n,) for n in unique], "table_name string")
    if log is None:
        logged = spark.createDataFrame([], "table_name string, watermark timestamp_ntz")
    else:
        logged = (log.join(F.broadcast(wanted), "table_name", "left_semi")
                  .groupBy("table_name").agg(F.max("update_dt").alias("watermark")))
    return (wanted.join(logged, "table_name", "left")
            .select("table_name", F.coalesce("watermark", ts_lit(START_OF_TIME)).alias("watermark")))


def _spark_of(df: DataFrame | None) -> SparkSession:
    return df.sparkSession if df is not None else SparkSession.getActiveSession()


def watermark_value(log: DataFrame | None, name: str) -> dt.datetime:
    """The watermark of one table name as a driver-side value."""
    if log is None:
        return START_OF_TIME
    value = (log.filter(F.col("table_name") == F.lit(name))
             .agg(F.max("update_dt").alias("w")).collect()[0]["w"])
    return value if value is not None else START_OF_TIME


def watermark_values(log: DataFrame | None, names: list[str]) -> dict[str, dt.datetime]:
    """Watermarks of several table names, read in one job."""
    if log is None:
        return {n: START_OF_TIME for n in names}
    return {r["table_name"]: r["watermark"] for r in watermark_read(log, names).collect()}


def log_rows(spark: SparkSession, names: list[str], run_ts: dt.datetime) -> DataFrame:
    """Watermark rows ``(name, run_ts)`` for one run."""
    return spark.createDataFrame([(n, run_ts) for n in names], LOG_SCHEMA)


def append_log(log: DataFrame | None, rows: DataFrame) -> DataFrame:
    """The watermark log with ``rows`` appended."""
    return rows if log is None else log.select(*LOG_SCHEMA.names).unionByName(rows)


def stage_delta(source: DataFrame, schema: T.StructType, log: DataFrame | None,
                name: str) -> tuple[DataFrame, dt.datetime]:
    """Rows of ``source`` changed at or after the watermark of ``name``.

    Returns the staged rows (projected to ``schema``) and the watermark used.
    The watermark is read before anything is written.
    """
    since = watermark_value(log, name)
    return snapshot(filter_changed(source, since), schema), since
