"""Billing of CDRs that reached the feed after their look-back window had closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billprep.config import DEFAULT_CONFIG, BillingConfig
from billprep.operators.eligibility import _ORDER_SQL, eligible_rows, first_versions, in_window, ts_lit
from billprep.operators.enrich import enrich_cdrs, enrich_sql
from billprep.plans.cycle import cycle_id_of
from billprep.plans.state import BillingState
from billprep.schemas import CDR_COLUMNS, POOL_COLUMNS
from billprep.sources.tables import BillingTables


def missed_cdrs(cdr: DataFrame, resourcehandlers: DataFrame, cfg: BillingConfig, span_hours: int) -> DataFrame:
    """Billable CDRs of the span of which every version was loaded after the look-back window."""
    rows = eligible_rows(cdr.where(F.col("loaded_at") <= ts_lit(cfg.as_of)), resourcehandlers, cfg, lookback_hours=span_hours)
    delay = F.timestamp_diff("SECOND", F.col("starttime"), F.col("loaded_at"))
    # The same partitioning serves the version choice.
    rows = rows.withColumn("__least", F.min(delay).over(Window.partitionBy("id")))
    return first_versions(rows).where(F.col("__least") >= cfg.lookback_hours * 3600).select(*CDR_COLUMNS)


def recover_late_cdrs(spark: SparkSession, tables: BillingTables, state: BillingState,
                      cfg: BillingConfig = DEFAULT_CONFIG, span_hours: int = 720) -> DataFrame:
    """Append the missed CDRs that the pool lacks, as pending rows, and return them.

    The commit record names the recovered rows, so that a record is recovered
    once even after retention has taken it out of the pool.
    """
    pool = state.current(spark, "pool", tables.pool)
    latest = state.latest()
    before = latest["recovered"]
    known = pool.select("id")
    if before:
        known = known.union(spark.read.schema("id long").parquet(*before))
    missed = missed_cdrs(tables.cdr, tables.resourcehandlers, cfg, span_hours).join(known, "id", "left_anti")
    hot = tables.cdr.where(in_window(F.col("starttime"), cfg.as_of, span_hours)).select("un")
    rows = enrich_cdrs(missed.select(*CDR_COLUMNS), tables.un_data, cfg, hot_source=hot)
    cycle = f"{cycle_id_of(cfg.as_of)}-late"
    attempt = state.new_attempt(cycle)
    path = f"{attempt}/recovered"
    rows.withColumn("exp", F.lit(0).cast("int")).select(*POOL_COLUMNS).write.parquet(path)
    state.commit({"cycle_id": cycle, "as_of": cfg.as_of.isoformat(), "attempt": attempt, "steps": ["recover"],
                  "pool": [*latest["pool"], path], "recovered": [*before, path]})
    return spark.read.schema(pool.select(*POOL_COLUMNS).schema).parquet(path)


_MISSED_SQL = f"""
SELECT {", ".join(CDR_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_ORDER_SQL}) AS rn,
    min(date_diff('second', starttime, loaded_at)) OVER (PARTITION BY id) AS least
  FROM cdr
  WHERE loaded_at <= TIMESTAMP '2026-04-01 00:00:00' AND starttime > TIMESTAMP '2026-03-02 00:00:00'
    AND starttime <= TIMESTAMP '2026-04-01 00:00:00' AND (handlerid = 8 OR result = 1280)
    AND handlerid IN (SELECT id FROM resourcehandlers WHERE id IS NOT NULL GROUP BY id
                      HAVING bool_and(coalesce(exportcdr = 1, false)))
) WHERE rn = 1 AND least >= 86400 AND id NOT IN (SELECT id FROM pool)
"""

RECOVER_LATE_CDRS_SQL = f"SELECT *, CAST(0 AS INTEGER) AS exp FROM ({enrich_sql(_MISSED_SQL)})"
