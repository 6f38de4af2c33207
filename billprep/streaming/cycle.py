"""The billing cycle driven by a stream: one committed cycle per micro-batch.

The polling service ran a cycle every few minutes at the current time.  Here
the CDR feed is read as a stream and each micro-batch triggers a cycle whose
``as_of`` is the stream clock (the newest ``loaded_at`` seen so far, never
moving backwards).  The cycle reads the CDR table as visible at that clock
(rows with ``loaded_at <= as_of``), read anew so that files which arrived since
the start count.  The cycle is named after the micro-batch: a replayed one is
recognised as committed, and one that does not advance the clock still runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billprep.config import DEFAULT_CONFIG, BillingConfig
from billprep.operators.eligibility import ts_lit
from billprep.plans.cycle import run_cycle
from billprep.plans.state import BillingState
from billprep.sources.tables import BillingTables


class CycleTrigger:
    """``foreachBatch`` handler running one billing cycle per micro-batch."""

    def __init__(self, tables: Callable[[], BillingTables], state: BillingState,
                 cfg: BillingConfig = DEFAULT_CONFIG):
        self.tables = tables
        self.state = state
        self.cfg = cfg

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        newest = batch.agg(F.max("loaded_at")).first()[0]
        if newest is None:
            return
        previous = [dt.datetime.fromisoformat(c["as_of"]) for c in self.state.commits()]
        clock = max([newest] + previous)
        tables = self.tables()
        visible = tables.cdr.where(F.col("loaded_at") <= ts_lit(clock))
        run_cycle(batch.sparkSession, tables.with_(cdr=visible), self.state, self.cfg.with_(as_of=clock),
                  cycle_id=f"batch-{epoch:08d}")
