"""Staging into the pool and retention of exported pool rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billprep.config import DEFAULT_CONFIG, BillingConfig
from billprep.functions.columns import hour_slice
from billprep.operators.eligibility import eligible_cdrs, in_window, ts_lit
from billprep.operators.enrich import ENRICH_CDRS_SQL, ENRICH_CDRS_WHOLE_SPAN_SQL, enrich_cdrs
from billprep.schemas import POOL_COLUMNS


def new_pool_rows(cdr: DataFrame, resourcehandlers: DataFrame, un_data: DataFrame, pool: DataFrame,
                  cfg: BillingConfig = DEFAULT_CONFIG, as_of: dt.datetime | None = None,
                  lookback_hours: int | None = None) -> DataFrame:
    """Rows one stage cycle appends to the pool, with ``exp = 0``.

    The anti-join against the pool runs right after the version choice,
    which already hash-partitioned the records by ``id``: only the pool's ids
    cross the network, and only records that are really new are enriched.
    """
    as_of = as_of or cfg.as_of
    hours = lookback_hours if lookback_hours is not None else cfg.lookback_hours
    eligible = eligible_cdrs(cdr, resourcehandlers, cfg, as_of, hours)
    fresh = eligible.join(pool.select(F.col("id").alias("__pid")), F.col("id") == F.col("__pid"), "left_anti")
    hot_source = cdr.where(in_window(F.col("starttime"), as_of, hours)).select("un")
    rows = enrich_cdrs(fresh, un_data, cfg, hot_source=hot_source)
    return rows.withColumn("exp", F.lit(0).cast("int")).select(*POOL_COLUMNS)


def rows_per_slice(spark: SparkSession, rows: DataFrame, as_of: dt.datetime, hours: int) -> DataFrame:
    """Rows per hourly slice counted back from ``as_of``, zero slices included.

    Slice ``i`` covers (as_of - (i+1) h, as_of - i h].  The slice list is the
    fixed set of ``hours`` indices, generated with ``spark.range``.
    """
    counts = (rows.withColumn("slice", hour_slice(F.col("starttime"), ts_lit(as_of)))
              .groupBy("slice").agg(F.count(F.lit(1)).alias("new_rows")))
    slices = spark.range(hours).select(F.col("id").cast("int").alias("slice"))
    start = ts_lit(as_of) - F.make_dt_interval(hours=F.col("slice") + 1)
    end = ts_lit(as_of) - F.make_dt_interval(hours=F.col("slice"))
    return (slices.join(counts, "slice", "left")
            .select("slice", start.cast("timestamp_ntz").alias("slice_start"),
                    end.cast("timestamp_ntz").alias("slice_end"),
                    F.coalesce(F.col("new_rows"), F.lit(0)).cast("long").alias("new_rows")))


def retention_delete(cfg: BillingConfig = DEFAULT_CONFIG, as_of: dt.datetime | None = None,
                     retention_hours: int | None = None):
    """Predicate of the rows a retention run deletes: exported and older than the horizon."""
    as_of = as_of or cfg.as_of
    hours = retention_hours if retention_hours is not None else cfg.retention_hours
    cutoff = ts_lit(as_of - dt.timedelta(hours=hours))
    return (F.col("exp") == 1) & (F.col("starttime") < cutoff)


def clean_pool(pool: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG, as_of: dt.datetime | None = None,
               retention_hours: int | None = None) -> DataFrame:
    """The pool after retention; pending rows are never deleted.

    Fails before touching anything when the horizon does not exceed the
    look-back, since exported rows would then be staged a second time.
    """
    hours = retention_hours if retention_hours is not None else cfg.retention_hours
    cfg.with_(retention_hours=hours).validate()
    return pool.where(~F.coalesce(retention_delete(cfg, as_of, hours), F.lit(False))).select(*POOL_COLUMNS)


def mark_exported(pool: DataFrame, exported_ids: DataFrame) -> DataFrame:
    """Set ``exp = 1`` on the pool rows whose id was exported."""
    ids = exported_ids.select(F.col("id").alias("__xid")).withColumn("__x", F.lit(True))
    j = pool.join(ids, F.col("id") == F.col("__xid"), "left")
    return j.withColumn("exp", F.when(F.col("__x"), F.lit(1)).otherwise(F.col("exp")).cast("int")) \
        .select(*POOL_COLUMNS)


def backfill_partition_column(rows: DataFrame) -> DataFrame:
    """Add the start date used to partition pool files."""
    return rows.withColumn("start_date", F.to_date(F.col("starttime")))


def in_window_rows(df: DataFrame, as_of: dt.datetime, hours: int) -> DataFrame:
    return df.where(in_window(F.col("starttime"), as_of, hours))


# Reference SQL (DuckDB) of the staging and retention queries.

STAGE_NEW_CDRS_SQL = (f"SELECT *, CAST(0 AS INTEGER) AS exp FROM ({ENRICH_CDRS_SQL}) "
                      "WHERE id NOT IN (SELECT id FROM pool)")

NEW_ROWS_PER_SLICE_SQL = f"""
WITH s AS (SELECT CAST(range AS INTEGER) AS slice FROM range(24)),
n AS (SELECT CAST(floor(date_diff('second', starttime, TIMESTAMP '2026-04-01 00:00:00') / 3600) AS INTEGER) AS slice,
             count(*) AS c FROM ({STAGE_NEW_CDRS_SQL}) GROUP BY 1)
SELECT s.slice, TIMESTAMP '2026-04-01 00:00:00' - (s.slice + 1) * INTERVAL 1 HOUR AS slice_start,
  TIMESTAMP '2026-04-01 00:00:00' - s.slice * INTERVAL 1 HOUR AS slice_end, coalesce(n.c, 0) AS new_rows
FROM s LEFT JOIN n ON n.slice = s.slice
"""

CLEAN_EXPORTED_POOL_SQL = """
SELECT * FROM pool WHERE NOT (exp = 1 AND starttime < TIMESTAMP '2026-03-30 16:00:00')
"""
BACKFILL_HISTORY_STAGING_SQL = f"SELECT *, CAST(0 AS INTEGER) AS exp FROM ({ENRICH_CDRS_WHOLE_SPAN_SQL})"
