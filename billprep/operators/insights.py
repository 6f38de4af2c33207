"""Exploratory reports without a fixed output: spam sender scoring and segment forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billprep.config import DEFAULT_CONFIG, BillingConfig
from billprep.functions.columns import hour_start
from billprep.operators.eligibility import ts_lit


def sms_spam_sender_scoring(first_seen: DataFrame, un_data: DataFrame, quotes: DataFrame,
                            cfg: BillingConfig = DEFAULT_CONFIG, threshold: float = 0.6) -> DataFrame:
    """Score SMS subscribers for bulk or spam behaviour before rating.

    Features per subscriber over its SMS records: messages, segments,
    distinct recipients, peak messages in one hour, recipients per message,
    the share of messages sent at night (00-06), and whether the number has
    a directory entry and any quota row.  The volume features (messages,
    peak per hour, recipients) are scaled by their 99th percentile over all
    senders (an approximate quantile, so the scaling needs no global sort)
    and capped at 1; their mean is the volume score.  The behaviour score is
    the mean of recipients per message, night share, no directory entry and
    no quota.  ``score = volume * (0.5 + 0.5 * behaviour)`` lies in [0, 1]:
    only senders with bulk volume can score high, and spam-like behaviour
    raises them further.  Senders at or above ``threshold`` are flagged.
    """
    sms = first_seen.where(F.col("type") == F.lit(cfg.sms_type)).withColumn("sender", F.coalesce("an", "un"))
    hourly = (sms.groupBy("sender", hour_start(F.col("starttime")).alias("__h"))
              .agg(F.count(F.lit(1)).alias("__c"))
              .groupBy("sender").agg(F.max("__c").alias("peak_per_hour")))
    night = F.hour("starttime") < 6
    f = sms.groupBy("sender").agg(
        F.count(F.lit(1)).alias("n_sms"),
        F.coalesce(F.sum(F.when(F.col("duration") > 0, F.col("duration"))), F.lit(0)).cast("long").alias("n_segments"),
        F.countDistinct("bn").alias("n_recipients"),
        F.avg(night.cast("double")).alias("night_share"))
    f = f.join(hourly, "sender")
    known = un_data.select(F.col("phone").alias("__p")).distinct().withColumn("in_directory", F.lit(True))
    quoted = quotes.select(F.col("un").alias("__q")).distinct().withColumn("has_quota", F.lit(True))
    f = (f.join(known, F.col("sender") == F.col("__p"), "left").join(quoted, F.col("sender") == F.col("__q"), "left")
         .select("sender", "n_sms", "n_segments", "n_recipients", "peak_per_hour", "night_share",
                 F.coalesce("in_directory", F.lit(False)).alias("in_directory"),
                 F.coalesce("has_quota", F.lit(False)).alias("has_quota")))
    f = f.withColumn("recipients_per_sms", F.col("n_recipients") / F.col("n_sms"))
    scaled = ["n_sms", "peak_per_hour", "n_recipients"]
    # One scalar subquery for all three percentiles, so that the features are computed twice, not four times.
    p99 = f.agg(F.struct(*[F.percentile_approx(c, 0.99, 10_000).alias(c) for c in scaled])).scalar()
    f = f.withColumn("__p99", p99)
    volume_terms = [F.least(F.col(c) / F.greatest(F.col(f"__p99.{c}"), F.lit(1)), F.lit(1.0)) for c in scaled]
    behaviour_terms = [F.col("recipients_per_sms"), F.col("night_share"),
                       F.when(F.col("in_directory"), 0.0).otherwise(1.0),
                       F.when(F.col("has_quota"), 0.0).otherwise(1.0)]
    volume = sum(volume_terms[1:], volume_terms[0]) / F.lit(float(len(volume_terms)))
    behaviour = sum(behaviour_terms[1:], behaviour_terms[0]) / F.lit(float(len(behaviour_terms)))
    score = volume * (F.lit(0.5) + F.lit(0.5) * behaviour)
    return f.withColumn("score", score).withColumn("flagged", F.col("score") >= F.lit(threshold)).drop("__p99")


def segment_volume_forecast(enriched: DataFrame, as_of: dt.datetime, half_life_days: float = 7.0,
                            horizon_hours: int = 24, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Forecast hourly SMS segments per region for the ``horizon_hours`` after ``as_of``.

    Seasonal mean: the forecast for an hour of the day is the weighted mean of
    the segments in that hour over all days since the first record (hours
    without traffic count as zero).  A day's weight halves every
    ``half_life_days`` days.  The hours of each region are
    generated with a narrow ``explode``; nothing is cross-joined.
    """
    sms = enriched.where((F.col("type") == F.lit(cfg.sms_type)) & (F.col("starttime") <= ts_lit(as_of)))
    age = F.floor(F.timestamp_diff("SECOND", F.col("starttime"), ts_lit(as_of)) / 86400)
    fall = 0.5 ** (1 / half_life_days)
    days = (sms.agg(F.max(age)).first()[0] or 0) + 1
    per_hod = (sms.groupBy("region", F.hour("starttime").alias("hod"))
               .agg(F.coalesce(F.sum(F.when(F.col("duration") > 0, F.col("duration") * F.pow(F.lit(fall), age))),
                               F.lit(0.0)).alias("__s")))
    regions = sms.select("region").distinct()
    start = ts_lit(as_of.replace(minute=0, second=0, microsecond=0))
    future = (regions.withColumn("__k", F.explode(F.sequence(F.lit(0), F.lit(horizon_hours - 1))))
              .withColumn("hour", (start + F.make_dt_interval(hours=F.col("__k"))).cast("timestamp_ntz"))
              .withColumn("hod", F.hour("hour")))
    j = future.join(per_hod, [future["region"].eqNullSafe(per_hod["region"]), future["hod"] == per_hod["hod"]], "left")
    fc = F.coalesce(F.col("__s"), F.lit(0)) / F.lit((1 - fall ** days) / (1 - fall))
    return j.select(future["region"], "hour", fc.alias("forecast_segments"))
