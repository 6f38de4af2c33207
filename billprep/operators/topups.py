"""Units added to quotas from outside, between the cycles that draw on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billprep.operators.rating import quota_snapshot


def add_topups(quotes: DataFrame, topups: DataFrame) -> DataFrame:
    """Raise each quota by the units of its top-ups.

    A top-up counts for exactly its ``(un, group_id)``; a balance of -1 and
    100 units give 99.  Units that are NULL or not positive change nothing, and
    neither do top-ups of keys that are missing, duplicated or incomplete.
    """
    usable = quota_snapshot(quotes).where(F.col("status") == "ok").select("un", "group_id")
    added = (topups.where(F.col("units") > 0).groupBy("un", "group_id").agg(F.sum("units").alias("__added"))
             .join(usable, ["un", "group_id"]))
    return quotes.join(added, ["un", "group_id"], "left").select(
        "un", "group_id", (F.col("quota_limit") + F.coalesce("__added", F.lit(0))).cast("int").alias("quota_limit"),
        "on_limit", "off_limit")
