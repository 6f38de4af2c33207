"""Every billing cycle of a period at once.

The service ran a cycle every few minutes.  Billing a past period cycle by cycle
would take thousands of passes over the feed; here the cycles are a column.  The
cycle that stages a CDR follows from its times, quota balances from a prefix scan
over the cycles (``operators.balances``), and all records are rated together,
each cycle with its own limits, sums and batches.

A period is committed in stretches of cycles.  A run that was stopped goes on
after the last committed stretch.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billprep.config import DEFAULT_CONFIG, BillingConfig
from billprep.functions import columns as C
from billprep.operators.balances import balances_by_cycle
from billprep.operators.enrich import enrich_cdrs
from billprep.operators.export_files import publish_files, write_batch_files
from billprep.operators.pool import clean_pool
from billprep.operators.rating import quota_snapshot, rate_in_order
from billprep.operators.replay import cdrs_by_cycle, first_cycle
from billprep.operators.skew import in_order
from billprep.plans.cycle import CycleStopped, updated_quotes
from billprep.plans.state import BillingState
from billprep.schemas import POOL_COLUMNS, POOL_RECORD_COLUMNS, QUOTES_SCHEMA
from billprep.session import side_by_side
from billprep.sources.tables import BillingTables

log = logging.getLogger("billprep.period")

LINES = "cycle int, batch int, id long, seg int, line string"
MANIFEST = "cycle int, batch int, min_id long, n_cdrs long, n_lines long, file_name string"
BATCH = ("cycle", "batch")


def draws_by_cycle(rows: DataFrame, snapshot: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Units that valid SMS draw on every quota they name, by cycle: ``cycle, un, group_id, status, drawn``.

    An SMS is valid if neither its group quota nor the overall one is repeated or
    incomplete.  Quotas named by others, or by SMS without segments, have 0.
    """
    c, total = F.col, cfg.total_group
    n = F.greatest(c("duration"), F.lit(0))
    sms = (rows.where((c("type") == cfg.sms_type) & c("bn").isNotNull() & c("duration").isNotNull())
           .groupBy("cycle", C.quota_owner(c("bn"), c("un"), cfg).alias("un"), c("tag").alias("group_id"))
           .agg(F.sum(n).alias("n")))
    status = snapshot.select("un", "group_id", "status")
    overall = status.where(c("group_id") == total).select("un", c("status").alias("overall"))
    sms = sms.join(status, ["un", "group_id"], "left").join(overall, "un", "left")
    ok = F.coalesce(c("status"), F.lit("ok")) == "ok"
    units = F.when(ok & (F.coalesce(c("overall"), F.lit("ok")) == "ok"), c("n")).otherwise(F.lit(0))
    weight = F.when(c("group_id").eqNullSafe(F.lit(total)), 2).otherwise(1)
    groups = sms.where(c("status").isNotNull() & (c("group_id") != total)).select(
        "cycle", "un", "group_id", "status", units.alias("drawn"))
    return groups.unionByName(sms.where("overall IS NOT NULL").groupBy("cycle", "un", c("overall").alias("status")).agg(
        F.sum(units * weight).alias("drawn")).withColumn("group_id", F.lit(total)))


def run_period(spark: SparkSession, tables: BillingTables, state: BillingState, start: dt.datetime, n_cycles: int,
               step_seconds: int = 600, cfg: BillingConfig = DEFAULT_CONFIG, commit_every: int = 4320,
               stop_after: str | None = None) -> DataFrame:
    """Bill the cycles at ``start + k * step_seconds`` for k = 1 .. ``n_cycles``, from an empty pool.

    Returns the export lines with their cycle.  Each cycle stages what it can see
    for the first time, exports all valid pending rows against the balances the
    cycle before has left plus the top-ups made since, and applies retention.
    ``state`` then has the closing balances, the pool and the published files.
    ``commit_every`` cycles are committed together, and a run that was stopped
    goes on after them.  ``stop_after`` names a point to stop at, for tests.
    """
    cfg.validate()

    def check_stop(step):
        if step == stop_after:
            raise CycleStopped(f"stopped after {step}")

    _publish(spark, state)
    done = [r for r in state.commits() if "cycles" in r]
    if not done:
        a = state.new_attempt("period")
        staged = cdrs_by_cycle(tables.cdr, tables.resourcehandlers, start, n_cycles, step_seconds, cfg)
        enrich_cdrs(staged, tables.un_data, cfg, hot_source=tables.cdr.select("un"), keep=("cycle",)).write.parquet(f"{a}/staged")
        done = [state.commit({"cycle_id": "period", "attempt": a, "steps": ["stage"], "pool": [], "cycles": 0,
                              "schedule": f"{a}/staged"})]
        check_stop("staging")
    schema = f"cycle long, {', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in tables.pool.schema if f.name != 'exp')}"
    schedule = spark.read.schema(schema).parquet(done[0]["schedule"])
    while done[-1]["cycles"] < n_cycles:
        first, last = done[-1]["cycles"] + 1, min(n_cycles, done[-1]["cycles"] + commit_every)
        done.append(_run_stretch(spark, tables, state, schedule, start, step_seconds, first, last, cfg, check_stop))
        check_stop("commit")
        _publish(spark, state)
    return spark.read.schema(LINES).parquet(*[f"{r['attempt']}/lines" for r in done[1:]]).select("cycle", "id", "seg", "line")


def _publish(spark: SparkSession, state: BillingState) -> None:
    a = state.latest()["last_export"]
    if a:
        publish_files(spark.read.schema(MANIFEST).parquet(f"{a}/manifest"), f"{a}/files", state.out_dir, BATCH)


def _run_stretch(spark, tables, state, schedule, start, step_seconds, first, last, cfg, check_stop) -> dict:
    """Bill the cycles ``first`` to ``last`` and commit them."""
    before, a, c = state.latest(), state.new_attempt(f"period-{last:06d}"), F.col
    quotes = state.frame(spark, "quotes", before, tables.quotes).select(*QUOTES_SCHEMA.fieldNames())
    # Rows that a cycle rejects stay pending and are rejected by all later ones: nothing mends them.
    rows = in_order(schedule.where(c("cycle").between(first, last)), "cycle", "id")

    quota_snapshot(quotes).write.parquet(f"{a}/snapshot")
    snapshot = spark.read.parquet(f"{a}/snapshot")
    usable = snapshot.where("status = 'ok'")
    draws_by_cycle(rows, snapshot, cfg).write.parquet(f"{a}/draws")
    draws = spark.read.parquet(f"{a}/draws")
    topups = (tables.quota_topups.where("units > 0")
              .select("un", "group_id", "units", first_cycle(start, c("topped_up_at"), step_seconds).alias("cycle"))
              .where(c("cycle").between(first, last))
              .groupBy("un", "group_id", "cycle").agg(F.sum("units").alias("added")))
    balances_by_cycle(usable, draws, topups).write.parquet(f"{a}/balances")
    balances = spark.read.parquet(f"{a}/balances")

    limits = (draws.join(balances, ["un", "group_id", "cycle"], "left")
              .join(snapshot.drop("status", "quota_limit"), ["un", "group_id"])
              .select("cycle", "un", "group_id", c("opening").alias("quota_limit"), "on_limit", "off_limit", "status"))
    rb = rate_in_order(rows, limits, cfg, scope=("cycle",), path=f"{a}/records")
    check_stop("records")

    closing = balances.groupBy("un", "group_id").agg(F.max_by("closing", "cycle").cast("int").alias("quota_limit"))
    as_of = start + dt.timedelta(seconds=last * step_seconds)
    exp = F.when(c("reason").isNull(), 1).otherwise(0).cast("int").alias("exp")
    pool = clean_pool(rb.records.select(*POOL_RECORD_COLUMNS, exp), cfg, as_of)
    lines = rb.lines.withColumn("cycle", c("cycle").cast("int"))
    manifest = rb.manifest.withColumn("cycle", c("cycle").cast("int"))
    side_by_side(spark, lambda: lines.write.parquet(f"{a}/lines"), lambda: manifest.write.parquet(f"{a}/manifest"),
                 lambda: updated_quotes(quotes, closing).write.parquet(f"{a}/quotes"),
                 lambda: pool.select(*POOL_COLUMNS).write.parquet(f"{a}/pool"))
    write_batch_files(spark.read.schema(LINES).parquet(f"{a}/lines"), spark.read.schema(MANIFEST).parquet(f"{a}/manifest"),
                      f"{a}/files", BATCH)
    check_stop("files")
    log.info("cycles %d to %d exported", first, last)
    return state.commit({
        "cycle_id": f"period-{last:06d}", "attempt": a, "steps": ["stage", "export", "clean"], "cycles": last,
        "as_of": as_of.isoformat(), "pool": [*before["pool"], f"{a}/pool"], "quotes": f"{a}/quotes", "last_export": a,
        "cutoff": (as_of - dt.timedelta(hours=cfg.retention_hours)).isoformat()})
