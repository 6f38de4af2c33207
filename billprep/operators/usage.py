"""Traffic and pool reports over enriched records and the pool.

All of them are grouped aggregations; Spark runs each as a partial
aggregate in the scan tasks and a final aggregate after one shuffle of
per-group partial rows, so a bulk sender costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billprep.config import DEFAULT_CONFIG, BillingConfig
from billprep.functions import columns as C
from billprep.operators.eligibility import ELIGIBLE_CDRS_WHOLE_SPAN_SQL, FIRST_SEEN_VERSIONS_SQL, ts_lit
from billprep.operators.enrich import ENRICH_CDRS_WHOLE_SPAN_SQL, unique_directory, with_directory
from billprep.operators.pool import retention_delete


def _pos_sum(c):
    return F.coalesce(F.sum(F.when(F.col(c) > 0, F.col(c))), F.lit(0)).cast("long")


def sms_volume_by_hour_region(enriched: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hourly SMS records and segments per region."""
    return (enriched.where(F.col("type") == F.lit(cfg.sms_type))
            .groupBy(C.hour_start(F.col("starttime")).alias("hour"), "region")
            .agg(F.count(F.lit(1)).alias("n_sms"), _pos_sum("duration").alias("n_segments")))


SMS_VOLUME_BY_HOUR_REGION_SQL = f"""
SELECT date_trunc('hour', starttime) AS hour, region, count(*) AS n_sms,
  CAST(coalesce(sum(duration) FILTER (WHERE duration > 0), 0) AS BIGINT) AS n_segments
FROM ({ENRICH_CDRS_WHOLE_SPAN_SQL}) WHERE type = 7 GROUP BY 1, 2
"""


def call_minutes_by_region_day(enriched: DataFrame) -> DataFrame:
    """Daily voice calls, net seconds and negative-duration calls per region."""
    return (enriched.where(F.col("type") == 1)
            .groupBy(F.to_date("starttime").alias("day"), "region")
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.coalesce(F.sum("duration"), F.lit(0)).cast("long").alias("net_seconds"),
                 F.count_if(F.col("duration") < 0).alias("n_negative")))


CALL_MINUTES_BY_REGION_DAY_SQL = f"""
SELECT CAST(starttime AS DATE) AS day, region, count(*) AS n_calls,
  CAST(coalesce(sum(duration), 0) AS BIGINT) AS net_seconds, count(*) FILTER (WHERE duration < 0) AS n_negative
FROM ({ENRICH_CDRS_WHOLE_SPAN_SQL}) WHERE type = 1 GROUP BY 1, 2
"""


def subscriber_daily_usage(enriched: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per resolved subscriber and day: voice, SMS and service-request usage."""
    voice = F.col("type") == 1
    sms = F.col("type") == F.lit(cfg.sms_type)
    return (enriched.groupBy("un", F.to_date("starttime").alias("day"))
            .agg(F.count_if(voice).alias("n_voice"),
                 F.coalesce(F.sum(F.when(voice, F.col("duration"))), F.lit(0)).cast("long").alias("voice_seconds"),
                 F.count_if(sms).alias("n_sms"),
                 F.coalesce(F.sum(F.when(sms & (F.col("duration") > 0), F.col("duration"))), F.lit(0))
                 .cast("long").alias("sms_segments"),
                 F.count_if(F.col("type") == F.lit(cfg.service_type)).alias("n_service")))


SUBSCRIBER_DAILY_USAGE_SQL = f"""
SELECT un, CAST(starttime AS DATE) AS day, count(*) FILTER (WHERE type = 1) AS n_voice,
  CAST(coalesce(sum(duration) FILTER (WHERE type = 1), 0) AS BIGINT) AS voice_seconds,
  count(*) FILTER (WHERE type = 7) AS n_sms,
  CAST(coalesce(sum(duration) FILTER (WHERE type = 7 AND duration > 0), 0) AS BIGINT) AS sms_segments,
  count(*) FILTER (WHERE type = 6) AS n_service
FROM ({ENRICH_CDRS_WHOLE_SPAN_SQL}) GROUP BY 1, 2
"""


def corporate_account_usage(enriched: DataFrame, un_data: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per corporate account: phones, and records and SMS segments resolved to it."""
    d = unique_directory(un_data)
    accounts = (d.where(F.col("d_un").isNotNull() & (F.col("d_un") != F.col("d_phone")))
                .groupBy(F.col("d_un").alias("account")).agg(F.countDistinct("d_phone").alias("n_phones")))
    sms = F.col("type") == F.lit(cfg.sms_type)
    usage = enriched.groupBy(F.col("un").alias("__u")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum(F.when(sms & (F.col("duration") > 0), F.col("duration"))), F.lit(0))
        .cast("long").alias("sms_segments"))
    return (accounts.join(usage, F.col("account") == F.col("__u"), "left")
            .select("account", "n_phones", F.coalesce(F.col("n_records"), F.lit(0)).alias("n_records"),
                    F.coalesce(F.col("sms_segments"), F.lit(0)).alias("sms_segments")))


CORPORATE_ACCOUNT_USAGE_SQL = f"""
WITH d AS (SELECT phone, any_value(un) AS un FROM un_data WHERE phone IS NOT NULL GROUP BY phone
           HAVING count(*) = 1),
a AS (SELECT un AS account, count(DISTINCT phone) AS n_phones FROM d WHERE un IS NOT NULL AND un <> phone
      GROUP BY un),
u AS (SELECT un, count(*) AS n, CAST(coalesce(sum(duration) FILTER (WHERE type = 7 AND duration > 0), 0) AS BIGINT)
      AS s FROM ({ENRICH_CDRS_WHOLE_SPAN_SQL}) GROUP BY un)
SELECT a.account, a.n_phones, coalesce(u.n, 0) AS n_records, coalesce(u.s, 0) AS sms_segments
FROM a LEFT JOIN u ON u.un = a.account
"""


def _endpoints(first_seen: DataFrame) -> DataFrame:
    log = F.col("log")
    return first_seen.select(
        "un", C.endpoint_ip(log, "src").alias("src_ip"), C.endpoint_port(log, "src").alias("src_port"),
        C.endpoint_ip(log, "dst").alias("dst_ip"), C.endpoint_port(log, "dst").alias("dst_port"))


_ENDPOINTS_SQL = f"""
SELECT un,
  nullif(regexp_extract(log, 'SRC\\|([^,]+),(\\d+)', 1), '') AS src_ip,
  nullif(regexp_extract(log, 'SRC\\|([^,]+),(\\d+)', 2), '') AS src_port,
  nullif(regexp_extract(log, 'DST\\|([^,]+),(\\d+)', 1), '') AS dst_ip,
  nullif(regexp_extract(log, 'DST\\|([^,]+),(\\d+)', 2), '') AS dst_port
FROM ({FIRST_SEEN_VERSIONS_SQL})
"""


def endpoint_traffic_matrix(first_seen: DataFrame) -> DataFrame:
    """Records and distinct subscribers between source and destination addresses."""
    e = _endpoints(first_seen).where(F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull())
    return e.groupBy("src_ip", "dst_ip").agg(F.count(F.lit(1)).alias("n_records"),
                                             F.countDistinct("un").alias("n_subscribers"))


ENDPOINT_TRAFFIC_MATRIX_SQL = f"""
SELECT src_ip, dst_ip, count(*) AS n_records, count(DISTINCT un) AS n_subscribers
FROM ({_ENDPOINTS_SQL}) WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL GROUP BY 1, 2
"""


def busiest_destination_endpoints(first_seen: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` destination endpoints carrying the most records."""
    e = _endpoints(first_seen).where(F.col("dst_ip").isNotNull())
    g = e.groupBy("dst_ip", "dst_port").agg(F.count(F.lit(1)).alias("n_records"),
                                            F.countDistinct("src_ip").alias("n_sources"))
    order = [F.col("n_records").desc(), F.col("dst_ip").asc(), F.col("dst_port").asc_nulls_first()]
    top = g.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "dst_ip", "dst_port", "n_records", "n_sources")


BUSIEST_DESTINATION_ENDPOINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, dst_ip ASC, dst_port ASC NULLS FIRST) AS INTEGER) AS rank,
  dst_ip, dst_port, n_records, n_sources
FROM (SELECT dst_ip, dst_port, count(*) AS n_records, count(DISTINCT src_ip) AS n_sources
      FROM ({_ENDPOINTS_SQL}) WHERE dst_ip IS NOT NULL GROUP BY 1, 2)
ORDER BY rank LIMIT 10
"""


def negative_net_duration_audit(eligible: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Billable non-SMS records whose wait time exceeds their duration."""
    net = F.col("duration") - F.col("waitdur")
    return (eligible.where(~F.col("type").eqNullSafe(F.lit(cfg.sms_type)) & (net < 0))
            .select("id", "un", "type", "duration", "waitdur", net.alias("net_duration")))


NEGATIVE_NET_DURATION_AUDIT_SQL = f"""
SELECT id, un, type, duration, waitdur, duration - waitdur AS net_duration
FROM ({ELIGIBLE_CDRS_WHOLE_SPAN_SQL}) WHERE type IS DISTINCT FROM 7 AND duration - waitdur < 0
"""


def alpha_sender_sms(first_seen: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """SMS from alphanumeric sender names, per sender as written."""
    bare = F.regexp_replace(F.col("an"), r"^\+", "")
    alpha = (bare == F.lit("")) | bare.rlike("[^0-9]")
    rows = first_seen.where((F.col("type") == F.lit(cfg.sms_type)) & F.col("an").isNotNull() & alpha)
    return rows.groupBy("an").agg(F.count(F.lit(1)).alias("n_records"), _pos_sum("duration").alias("n_segments"),
                                  F.countDistinct("un").alias("n_recipients"))


ALPHA_SENDER_SMS_SQL = f"""
SELECT an, count(*) AS n_records,
  CAST(coalesce(sum(duration) FILTER (WHERE duration > 0), 0) AS BIGINT) AS n_segments,
  count(DISTINCT un) AS n_recipients
FROM ({FIRST_SEEN_VERSIONS_SQL})
WHERE type = 7 AND an IS NOT NULL
  AND (regexp_replace(an, '^\\+', '') = '' OR regexp_matches(regexp_replace(an, '^\\+', ''), '[^0-9]'))
GROUP BY an
"""


def export_reconciliation(eligible: DataFrame, pool: DataFrame) -> DataFrame:
    """Per day: eligible ids against pool rows - staged, exported, pending, never staged."""
    pool_ids = pool.select(F.col("id").alias("__pid")).withColumn("__in", F.lit(1))
    e = (eligible.join(pool_ids, F.col("id") == F.col("__pid"), "left")
         .groupBy(F.to_date("starttime").alias("day"))
         .agg(F.count(F.lit(1)).alias("n_eligible"), F.count_if(F.col("__in").isNull()).alias("n_not_pooled")))
    p = pool.groupBy(F.to_date("starttime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_pooled"), F.count_if(F.col("exp") == 1).alias("n_exported"),
        F.count_if(F.col("exp") == 0).alias("n_pending"))
    z = F.lit(0).cast("long")
    return e.join(p, "day", "full").select(
        "day", *[F.coalesce(F.col(c), z).alias(c) for c in
                 ("n_eligible", "n_pooled", "n_exported", "n_pending", "n_not_pooled")])


EXPORT_RECONCILIATION_SQL = f"""
WITH e AS (SELECT CAST(starttime AS DATE) AS day, count(*) AS n_eligible,
                  count(*) FILTER (WHERE id NOT IN (SELECT id FROM pool)) AS n_not_pooled
           FROM ({ELIGIBLE_CDRS_WHOLE_SPAN_SQL}) GROUP BY 1),
p AS (SELECT CAST(starttime AS DATE) AS day, count(*) AS n_pooled, count(*) FILTER (WHERE exp = 1) AS n_exported,
             count(*) FILTER (WHERE exp = 0) AS n_pending FROM pool GROUP BY 1)
SELECT coalesce(e.day, p.day) AS day, coalesce(n_eligible, 0) AS n_eligible, coalesce(n_pooled, 0) AS n_pooled,
  coalesce(n_exported, 0) AS n_exported, coalesce(n_pending, 0) AS n_pending,
  coalesce(n_not_pooled, 0) AS n_not_pooled
FROM e FULL JOIN p ON e.day = p.day
"""


def retention_preview(pool: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per start day: pool rows a retention run would delete and keep."""
    delete = F.coalesce(retention_delete(cfg), F.lit(False))
    return pool.groupBy(F.to_date("starttime").alias("day")).agg(
        F.count_if(delete).alias("n_delete"),
        F.count_if((F.col("exp") == 1) & ~delete).alias("n_keep_exported"),
        F.count_if(F.col("exp") == 0).alias("n_keep_pending"))


RETENTION_PREVIEW_SQL = """
SELECT CAST(starttime AS DATE) AS day,
  count(*) FILTER (WHERE exp = 1 AND starttime < TIMESTAMP '2026-03-30 16:00:00') AS n_delete,
  count(*) FILTER (WHERE exp = 1 AND NOT starttime < TIMESTAMP '2026-03-30 16:00:00') AS n_keep_exported,
  count(*) FILTER (WHERE exp = 0) AS n_keep_pending
FROM pool GROUP BY 1
"""

# Age buckets of the pending backlog: label and lower bound in hours.
AGE_BUCKETS = (("<1h", 0), ("1-6h", 1), ("6-24h", 6), ("24-72h", 24), (">=72h", 72))


def age_bucket(starttime: Column, as_of: dt.datetime) -> Column:
    """Label of the age at ``as_of``; lower bounds belong to their bucket."""
    age = F.timestamp_diff("SECOND", starttime, ts_lit(as_of))
    bucket = F.when(age < 0, F.lit("future"))
    for (label, lo), nxt in zip(AGE_BUCKETS, list(AGE_BUCKETS[1:]) + [None]):
        cond = age < F.lit(nxt[1] * 3600) if nxt else F.lit(True)
        bucket = bucket.when(cond, F.lit(label))
    return bucket


def pending_backlog_age(pool: DataFrame, as_of: dt.datetime, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pending pool rows by age bucket."""
    return (pool.where(F.col("exp") == 0).groupBy(age_bucket(F.col("starttime"), as_of).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("type") == F.lit(cfg.sms_type)).alias("n_sms"),
                 F.min("starttime").alias("oldest_starttime")))


PENDING_BACKLOG_AGE_SQL = """
SELECT bucket, count(*) AS n_rows, count(*) FILTER (WHERE type = 7) AS n_sms, min(starttime) AS oldest_starttime
FROM (SELECT *, CASE
    WHEN a < 0 THEN 'future' WHEN a < 3600 THEN '<1h' WHEN a < 21600 THEN '1-6h'
    WHEN a < 86400 THEN '6-24h' WHEN a < 259200 THEN '24-72h' ELSE '>=72h' END AS bucket
  FROM (SELECT *, date_diff('second', starttime, TIMESTAMP '2026-04-01 00:00:00') AS a FROM pool WHERE exp = 0))
GROUP BY bucket
"""


def restaged_directory_drift(pool: DataFrame, first_seen: DataFrame, un_data: DataFrame,
                             cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pool rows whose subscriber or region resolves differently under today's directory."""
    src = first_seen.select("id", "un", "type").join(
        pool.select(F.col("id").alias("__pid"), F.col("un").alias("pool_un"), F.col("region").alias("pool_region"),
                    "exp"),
        F.col("id") == F.col("__pid"))
    r = with_directory(src, un_data, cfg).select(
        "id", "pool_un", C.resolved_un(F.col("d_un"), F.col("un")).alias("current_un"),
        "pool_region", C.region_of(F.col("d_contract")).alias("current_region"), "exp")
    drift = ~F.col("pool_un").eqNullSafe(F.col("current_un")) | ~F.col("pool_region").eqNullSafe(F.col("current_region"))
    return r.where(drift)


RESTAGED_DIRECTORY_DRIFT_SQL = f"""
WITH f AS ({FIRST_SEEN_VERSIONS_SQL}),
d AS (SELECT phone, any_value(un) AS un, any_value(contract) AS contract FROM un_data
      WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) = 1),
r AS (SELECT p.id, p.un AS pool_un, coalesce(d.un, f.un) AS current_un, p.region AS pool_region,
             nullif(substring(d.contract, 2, 2), '') AS current_region, p.exp
      FROM pool p JOIN f ON f.id = p.id
      LEFT JOIN d ON d.phone = f.un AND f.type IS NOT NULL AND f.type <> 6)
SELECT * FROM r
WHERE pool_un IS DISTINCT FROM current_un OR pool_region IS DISTINCT FROM current_region
"""
