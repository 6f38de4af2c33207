"""Which CDRs a stage cycle may bill, and which version of each id counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billprep.config import DEFAULT_CONFIG, BillingConfig
from billprep.operators.skew import broadcast_if_small
from billprep.schemas import CDR_COLUMNS

# Columns that order the versions of one id: the earliest load wins, and the
# remaining columns only make ties between different versions deterministic.
# Those that few reports read come last, see ``without_detail``.
DETAIL_COLUMNS = ["subtype", "ivrdur", "recdur", "sid", "log"]
VERSION_ORDER = ["loaded_at"] + [c for c in CDR_COLUMNS if c not in ("id", "loaded_at", *DETAIL_COLUMNS)] + DETAIL_COLUMNS


def without_detail(cdr: DataFrame) -> DataFrame:
    """The feed with NULL in its detail columns, so that scans and shuffles leave them out.

    They are the last to break ties between versions, so the chosen versions
    agree in all other columns with those of the whole feed.
    """
    return cdr.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name in DETAIL_COLUMNS else f.name
                        for f in cdr.schema.fields])


def ts_lit(value: dt.datetime) -> Column:
    """A wall-clock ``TIMESTAMP_NTZ`` literal."""
    return F.lit(value).cast("timestamp_ntz")


def in_window(starttime: Column, as_of: dt.datetime, hours: int) -> Column:
    """Look-back window, open below and closed above: (as_of - hours, as_of]."""
    hi = ts_lit(as_of)
    lo = ts_lit(as_of - dt.timedelta(hours=hours))
    return (starttime > lo) & (starttime <= hi)


def enabled_handlers(resourcehandlers: DataFrame) -> DataFrame:
    """Handler ids whose every row says its records are exported.

    Duplicated handler rows collapse to one id, so they never multiply
    records; a NULL flag disables the handler.
    """
    return (resourcehandlers.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.bool_and(F.coalesce(F.col("exportcdr") == 1, F.lit(False))).alias("enabled"))
            .where("enabled")
            .select(F.col("id").alias("handler_id")))


def handler_flags(resourcehandlers: DataFrame) -> DataFrame:
    """One row per handler id with its ``enabled`` flag."""
    return (resourcehandlers.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.bool_and(F.coalesce(F.col("exportcdr") == 1, F.lit(False))).alias("enabled")))


def billable_result(cfg: BillingConfig = DEFAULT_CONFIG) -> Column:
    """The exempt handler always passes; the others need the billable result."""
    return (F.col("handlerid") == F.lit(cfg.exempt_handler)) | (F.col("result") == F.lit(cfg.billable_result))


def first_versions(df: DataFrame, key: str = "id", order: list[str] | None = None) -> DataFrame:
    """Keep one row per ``key``: the version with the smallest ``loaded_at``.

    One hash exchange on the key, then a sort inside each partition; exact
    repeats collapse because they rank behind their twin.
    """
    order = order or [c for c in VERSION_ORDER if c in df.columns]
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def eligible_cdrs(cdr: DataFrame, resourcehandlers: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG,
                  as_of: dt.datetime | None = None, lookback_hours: int | None = None) -> DataFrame:
    """CDRs a stage cycle may bill, one row per id, with all 18 cdr columns.

    The time bound on the raw ``starttime`` reaches the Parquet scan.  The
    handler table is tiny and broadcast after a size check; the version
    choice shuffles once on ``id``.
    """
    return first_versions(eligible_rows(cdr, resourcehandlers, cfg, as_of, lookback_hours)).select(*CDR_COLUMNS)


def eligible_rows(cdr: DataFrame, resourcehandlers: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG,
                  as_of: dt.datetime | None = None, lookback_hours: int | None = None) -> DataFrame:
    """Every version of the CDRs that ``eligible_cdrs`` chooses from."""
    as_of = as_of or cfg.as_of
    hours = lookback_hours if lookback_hours is not None else cfg.lookback_hours
    handlers = broadcast_if_small(enabled_handlers(resourcehandlers))
    return (cdr.where(in_window(F.col("starttime"), as_of, hours) & billable_result(cfg))
            .join(handlers, F.col("handlerid") == F.col("handler_id"), "left_semi"))


def first_seen_versions(cdr: DataFrame) -> DataFrame:
    """Deduplicate the feed: each id keeps the version that was loaded first."""
    return first_versions(cdr).select(*CDR_COLUMNS)


# Reference SQL (DuckDB dialect, tables as views under their own names) for
# the queries above.  They state the same results declaratively and serve as
# test oracles.

_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in VERSION_ORDER)
_CDR_SELECT_SQL = ", ".join(CDR_COLUMNS)


def eligible_cdrs_sql(lookback_hours: int = 24, as_of: str = "2026-04-01 00:00:00") -> str:
    """SQL of ``eligible_cdrs`` for the given window."""
    return f"""
WITH enabled AS (
  SELECT id FROM resourcehandlers WHERE id IS NOT NULL GROUP BY id
  HAVING bool_and(coalesce(exportcdr = 1, false))
), cand AS (
  SELECT * FROM cdr
  WHERE starttime > TIMESTAMP '{as_of}' - INTERVAL {lookback_hours} HOUR
    AND starttime <= TIMESTAMP '{as_of}'
    AND (handlerid = 8 OR result = 1280)
    AND handlerid IN (SELECT id FROM enabled)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_ORDER_SQL}) AS rn FROM cand
)
SELECT {_CDR_SELECT_SQL} FROM ranked WHERE rn = 1
"""


ELIGIBLE_CDRS_SQL = eligible_cdrs_sql(24)
ELIGIBLE_CDRS_WHOLE_SPAN_SQL = eligible_cdrs_sql(720)

FIRST_SEEN_VERSIONS_SQL = f"""
SELECT {_CDR_SELECT_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_ORDER_SQL}) AS rn FROM cdr
) WHERE rn = 1
"""
