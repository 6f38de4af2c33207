"""Export that stops at the first record that cannot be exported."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billprep.config import DEFAULT_CONFIG, BillingConfig
from billprep.operators.rating import BACKLOG_SQL, rate_backlog
from billprep.plans.cycle import run_cycle
from billprep.plans.state import BillingState
from billprep.schemas import POOL_COLUMNS, QUOTES_SCHEMA
from billprep.sources.tables import BillingTables

log = logging.getLogger("billprep.cycle")


def strict_export(spark: SparkSession, tables: BillingTables, state: BillingState,
                  cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Export whole batches in id order up to the first one that holds a bad record.

    Batches are cut from all pending records, bad ones included.  The failed
    batch and those after it leave no file, no changed balance and no export
    mark.  Returns ``id``, ``batch``, ``exp`` and ``error`` of every record that
    was pending; ``error`` is set on the record that stopped the export.
    """
    pool = state.current(spark, "pool", tables.pool).select(*POOL_COLUMNS)
    quotes = state.current(spark, "quotes", tables.quotes).select(*QUOTES_SCHEMA.fieldNames())
    batch = F.floor((F.col("place") - 1) / F.lit(cfg.max_rec)).cast("int")
    ranked = rate_backlog(pool, quotes, cfg).records.select("id", "reason", batch.alias("batch"))
    bad = ranked.where(F.col("reason").isNotNull()).orderBy("id").first()
    first_left = None
    exp, error = F.lit(1), F.lit(None).cast("string")
    if bad:
        log.error("export stopped at record %d: %s", bad["id"], bad["reason"])
        first_left = ranked.where(F.col("batch") == bad["batch"]).agg(F.min("id")).first()[0]
        exp = F.when(F.col("batch") < bad["batch"], 1).otherwise(0)
        error = F.when(F.col("id") == bad["id"], F.col("reason"))
    run_cycle(spark, tables, state, cfg, stage=False, clean=False, export_below=first_left)
    return ranked.select("id", "batch", exp.cast("int").alias("exp"), error.alias("error"))


STRICT_EXPORT_SQL = f"""WITH {BACKLOG_SQL},
ranked AS (SELECT id, reason, CAST((row_number() OVER (ORDER BY id) - 1) // 50000 AS INTEGER) AS batch FROM checked),
bad AS (SELECT min(id) AS id, min(batch) AS batch FROM ranked WHERE reason IS NOT NULL)
SELECT r.id, r.batch, CASE WHEN r.batch >= bad.batch THEN 0 ELSE 1 END AS exp,
  CASE WHEN r.id = bad.id THEN r.reason END AS error
FROM ranked r, bad
"""
