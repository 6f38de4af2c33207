"""What outside quota top-ups between two billing cycles change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billprep.config import DEFAULT_CONFIG, BillingConfig
from billprep.operators.eligibility import ts_lit
from billprep.operators.pool import new_pool_rows
from billprep.operators.rating import rate_backlog
from billprep.operators.topups import add_topups
from billprep.plans.cycle import updated_quotes
from billprep.sources.tables import BillingTables


def topup_effect(tables: BillingTables, first: dt.datetime, second: dt.datetime, lookback_hours: int,
                 cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Balances raised between the cycles at ``first`` and ``second``, and the segments whose code changed.

    Both cycles stage and rate on top of ``tables.pool``.  A raised quota has one row
    per segment of the second cycle that draws on it and would have another
    code without the top-ups, or one row without a segment.
    """
    def staged(pool, as_of):
        # Rating reads its input several times, so the staged rows are kept.
        return new_pool_rows(tables.cdr, tables.resourcehandlers, tables.un_data, pool, cfg, as_of,
                             lookback_hours).checkpoint()

    at = F.col("topped_up_at")
    opening = add_topups(tables.quotes, tables.quota_topups.where(at <= ts_lit(first)))
    pool = tables.pool.unionByName(staged(tables.pool, first))
    closing = rate_backlog(pool, opening, cfg).closing.checkpoint()
    without = updated_quotes(opening, closing).checkpoint()

    between = tables.quota_topups.where((at > ts_lit(first)) & (at <= ts_lit(second)))
    # Rows rejected in the first cycle are rejected again: top-ups mend no incomplete record or quota.
    arrived = staged(pool, second)
    plain, raised = (rate_backlog(arrived, q, cfg).segments.select("id", "seg", "owner", "tag", F.col("code").alias(name))
                     for q, name in ((without, "code_without"), (add_topups(without, between), "code_with")))
    changed = (plain.join(raised.select("id", "seg", "code_with"), ["id", "seg"])
               .where(~F.col("code_without").eqNullSafe(F.col("code_with")))
               .select(F.col("owner").alias("un"),
                       F.explode(F.array_distinct(F.array(F.lit(cfg.total_group), "tag"))).alias("group_id"),
                       "id", "seg", "code_without", "code_with"))
    keys = (between.where(F.col("units") > 0).groupBy("un", "group_id").agg(F.sum("units").alias("units"))
            .join(closing.select("un", "group_id", F.col("quota_limit").cast("long").alias("balance_before")),
                  ["un", "group_id"]))
    return keys.join(changed, ["un", "group_id"], "left").select(
        "un", "group_id", "balance_before", "units", (F.col("balance_before") + F.col("units")).alias("balance_after"),
        "id", "seg", "code_without", "code_with")
