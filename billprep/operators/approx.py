"""Approximate reports: distinct subscribers, duration quantiles, heavy-hitter numbers.

They use Spark's mergeable sketches (HLL for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), whose
partial states are combined across tasks, so the shuffle carries one small
sketch per group and task instead of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billprep.config import DEFAULT_CONFIG, BillingConfig
from billprep.functions import columns as C

# log2 of the HLL register count: 2^14 registers give a relative standard
# error of about 0.8%, and small groups are counted from exact coupon lists.
HLL_LG_K = 14
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_subscribers(enriched: DataFrame) -> DataFrame:
    """Estimated distinct resolved subscribers per start day and region."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("un"), HLL_LG_K))
    return (enriched.groupBy(F.to_date("starttime").alias("day"), "region")
            .agg(est.cast("double").alias("subscribers")))


def approx_duration_quantiles(first_seen: DataFrame) -> DataFrame:
    """Per record type: exact row count and approximate 50th, 90th and 99th percentile of duration."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = (first_seen.where(F.col("duration").isNotNull()).groupBy("type")
         .agg(F.count(F.lit(1)).alias("n"), q.alias("__q")))
    return g.select("type", "n", *[F.get("__q", i).cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_called_numbers(enriched: DataFrame, min_share_percent: float = 0.5,
                              cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Called numbers taking at least ``min_share_percent`` of billable non-SMS records.

    Counting per number is a partial aggregate, so the exchange carries one
    row per number and task; the total comes from the same counts as a
    scalar subquery.  Shares are exact, which is within any tolerance.
    """
    rows = enriched.where(F.col("type").isNotNull() & (F.col("type") != F.lit(cfg.sms_type)) & F.col("bn").isNotNull())
    counts = rows.groupBy(C.number_part(F.col("bn"), cfg).alias("number")).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n")).scalar()
    share = F.col("__n") * F.lit(100.0) / total
    return counts.select("number", share.alias("share_estimate")).where(F.col("share_estimate") >= min_share_percent)
