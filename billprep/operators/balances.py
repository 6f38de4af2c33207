"""Quota balances over many cycles, without a loop over the cycles.

A cycle first adds the outside top-ups to a balance and then draws on it: a
positive balance falls by the units drawn and stops at 0, any other stays as it
is.  Both steps together shift a balance and cut it off at 0, and such steps
make up a prefix scan.  With ``S`` the opening balance plus all top-ups minus all
draws so far, the balance after a cycle is ``S`` less the lowest value that ``S``
has reached, if that is below 0.  Draws count from the first cycle in which
top-ups have made the balance positive; before it there is nothing to draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def balances_by_cycle(snapshot: DataFrame, draws: DataFrame, topups: DataFrame) -> DataFrame:
    """``un, group_id, cycle, opening, closing`` for every quota and cycle with a draw or a top-up.

    ``snapshot`` has the ``quota_limit`` of each usable quota before the first
    cycle, ``draws`` has ``drawn`` and ``topups`` has ``added`` units by quota and
    cycle.  ``opening`` includes the cycle's top-ups.  Quotas that the snapshot
    lacks are left out.  A quota has one row per cycle at most, however many
    records draw on it.
    """
    c = F.col
    steps = (draws.select("un", "group_id", "cycle", "drawn", F.lit(0).alias("added"))
             .unionByName(topups.select("un", "group_id", "cycle", F.lit(0).alias("drawn"), "added"))
             .groupBy("un", "group_id", "cycle").agg(F.sum("drawn").alias("drawn"), F.sum("added").alias("added"))
             .join(snapshot.select("un", "group_id", c("quota_limit").cast("long").alias("first")), ["un", "group_id"]))
    in_order = Window.partitionBy("un", "group_id").orderBy("cycle")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumn("filled", c("first") + F.sum("added").over(so_far))
    drawn = F.when(c("filled") > 0, c("drawn")).otherwise(F.lit(0))
    steps = steps.withColumn("level", c("filled") - F.sum(drawn).over(so_far))
    lowest = F.min(F.when(c("filled") > 0, c("level"))).over(so_far)
    steps = steps.withColumn("closing", F.when(c("filled") > 0, c("level") - F.least(lowest, F.lit(0))).otherwise(c("filled")))
    before = F.coalesce(F.lag("closing").over(in_order), c("first"))
    return steps.select("un", "group_id", "cycle", (before + c("added")).alias("opening"), "closing")
