"""Audits of the CDR feed and the reference tables.

These reports explain why records are or are not billed: repeated and
corrected deliveries, late and future-dated rows, handler settings, and
directory problems.  Each is a few aggregations over the feed; where a
per-id view is needed, one hash exchange on ``id`` serves it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billprep.config import DEFAULT_CONFIG, BillingConfig
from billprep.operators.eligibility import (
    _ORDER_SQL, ELIGIBLE_CDRS_WHOLE_SPAN_SQL, FIRST_SEEN_VERSIONS_SQL, first_versions, handler_flags, ts_lit,
)
from billprep.operators.skew import broadcast_if_small
from billprep.schemas import CDR_COLUMNS

_VALUE_COLUMNS = [c for c in CDR_COLUMNS if c not in ("id", "loaded_at")]


def _seconds_between(start, end):
    return F.timestamp_diff("SECOND", start, end)


def late_cdr_audit(eligible: DataFrame, lookback_hours: int = 24) -> DataFrame:
    """Per start day: eligible ids, those loaded more than the look-back after they started."""
    delay = _seconds_between(F.col("starttime"), F.col("loaded_at"))
    late = delay > F.lit(lookback_hours * 3600)
    g = (eligible.groupBy(F.to_date("starttime").alias("day"))
         .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late"),
              F.max(delay).cast("long").alias("max_delay_seconds")))
    return (g.where(F.col("n_late") > 0)
            .withColumn("late_share", F.col("n_late") / F.col("n_rows")))


LATE_CDR_AUDIT_SQL = f"""
WITH e AS ({ELIGIBLE_CDRS_WHOLE_SPAN_SQL})
SELECT CAST(starttime AS DATE) AS day, count(*) AS n_rows,
  count(*) FILTER (WHERE date_diff('second', starttime, loaded_at) > 86400) AS n_late,
  max(date_diff('second', starttime, loaded_at)) AS max_delay_seconds,
  count(*) FILTER (WHERE date_diff('second', starttime, loaded_at) > 86400) / count(*) AS late_share
FROM e GROUP BY 1
HAVING count(*) FILTER (WHERE date_diff('second', starttime, loaded_at) > 86400) > 0
"""


def future_dated_cdrs(cdr: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Ids with a row dated after its load time or after ``as_of``."""
    ahead = (F.col("starttime") > F.col("loaded_at")) | (F.col("starttime") > ts_lit(as_of))
    first = first_versions(cdr.where(ahead))
    future = F.col("starttime") > ts_lit(as_of)
    hours = F.when(future, _seconds_between(ts_lit(as_of), F.col("starttime"))) \
        .otherwise(_seconds_between(F.col("loaded_at"), F.col("starttime"))) / F.lit(3600.0)
    return first.select("id", "un", "type", "starttime", "loaded_at",
                        F.when(future, "future").otherwise("ahead_of_load").alias("kind"),
                        hours.alias("hours_ahead"))


FUTURE_DATED_CDRS_SQL = f"""
SELECT id, un, type, starttime, loaded_at,
  CASE WHEN starttime > TIMESTAMP '2026-04-01 00:00:00' THEN 'future' ELSE 'ahead_of_load' END AS kind,
  CASE WHEN starttime > TIMESTAMP '2026-04-01 00:00:00'
       THEN date_diff('second', TIMESTAMP '2026-04-01 00:00:00', starttime)
       ELSE date_diff('second', loaded_at, starttime) END / 3600.0 AS hours_ahead
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_ORDER_SQL}) AS rn FROM cdr
  WHERE starttime > loaded_at OR starttime > TIMESTAMP '2026-04-01 00:00:00'
) WHERE rn = 1
"""


def cdr_version_conflicts(cdr: DataFrame) -> DataFrame:
    """Ids delivered more than once: repeats versus corrected versions.

    Only ids with several rows go past the first exchange, so the per-column
    comparisons run on a small remainder.  A column changed when its rows
    hold two different values, or a value and a NULL.
    """
    w = Window.partitionBy("id")
    multi = cdr.withColumn("__n", F.count(F.lit(1)).over(w)).where(F.col("__n") > 1).drop("__n")
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at")]
    changed = []
    for c in _VALUE_COLUMNS:
        aggs += [F.min(c).alias(f"__min_{c}"), F.max(c).alias(f"__max_{c}"),
                 F.count_if(F.col(c).isNull()).alias(f"__nul_{c}")]
        differs = (F.col(f"__min_{c}") != F.col(f"__max_{c}")) | (
            (F.col(f"__nul_{c}") > 0) & (F.col(f"__nul_{c}") < F.col("n_rows")))
        changed.append(F.when(differs, F.lit(c)))
    g = multi.groupBy("id").agg(*aggs)
    versions = multi.dropDuplicates().groupBy("id").agg(F.count(F.lit(1)).alias("n_versions"))
    return (g.join(versions, "id")
            .select("id", "n_rows", "n_versions", "first_loaded_at", "last_loaded_at",
                    F.array_sort(F.array_compact(F.array(*changed))).alias("changed_columns")))


def _changed_sql() -> str:
    parts = [f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 "
             f"THEN '{c}' END" for c in _VALUE_COLUMNS]
    return "list_sort(list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL))"


CDR_VERSION_CONFLICTS_SQL = f"""
SELECT c.id, count(*) AS n_rows, any_value(v.n_versions) AS n_versions,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
  {_changed_sql()} AS changed_columns
FROM cdr c
JOIN (SELECT id, count(*) AS n_versions FROM (SELECT DISTINCT * FROM cdr) GROUP BY id) v ON v.id = c.id
GROUP BY c.id HAVING count(*) > 1
"""


def duplicate_delivery_audit(cdr: DataFrame) -> DataFrame:
    """Per load day: rows, distinct rows, exact repeats, ids, and ids loaded again."""
    first = F.min("loaded_at").over(Window.partitionBy("id"))
    rows = cdr.withColumn("__reload", F.col("loaded_at") > first).withColumn("day", F.to_date("loaded_at"))
    per_id = (rows.groupBy("day", "id")
              .agg(F.count(F.lit(1)).alias("__n"), F.max(F.col("__reload").cast("int")).alias("__r")))
    g = per_id.groupBy("day").agg(F.sum("__n").alias("n_rows"), F.count(F.lit(1)).alias("n_ids"),
                                  F.sum("__r").alias("n_reloaded_ids"))
    distinct = (cdr.dropDuplicates().groupBy(F.to_date("loaded_at").alias("day"))
                .agg(F.count(F.lit(1)).alias("n_distinct_rows")))
    return (g.join(distinct, "day")
            .select("day", F.col("n_rows").cast("long"), F.col("n_distinct_rows"),
                    (F.col("n_rows") - F.col("n_distinct_rows")).cast("long").alias("n_repeats"),
                    F.col("n_ids"), F.col("n_reloaded_ids").cast("long")))


DUPLICATE_DELIVERY_AUDIT_SQL = """
WITH r AS (
  SELECT *, loaded_at > min(loaded_at) OVER (PARTITION BY id) AS reload FROM cdr
), d AS (
  SELECT CAST(loaded_at AS DATE) AS day, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM cdr) GROUP BY 1
)
SELECT CAST(r.loaded_at AS DATE) AS day, count(*) AS n_rows, any_value(d.n_distinct_rows) AS n_distinct_rows,
  count(*) - any_value(d.n_distinct_rows) AS n_repeats, count(DISTINCT r.id) AS n_ids,
  count(DISTINCT CASE WHEN reload THEN r.id END) AS n_reloaded_ids
FROM r JOIN d ON d.day = CAST(r.loaded_at AS DATE) GROUP BY 1
"""


def handler_export_summary(first_seen: DataFrame, eligible: DataFrame, resourcehandlers: DataFrame,
                           cfg: BillingConfig = DEFAULT_CONFIG, span_start: dt.datetime | None = None,
                           as_of: dt.datetime | None = None) -> DataFrame:
    """Per handler: records of the span, exported or not, eligible and result failures."""
    as_of = as_of or cfg.as_of
    span_start = span_start or as_of - dt.timedelta(hours=720)
    rows = first_seen.where((F.col("starttime") > ts_lit(span_start)) & (F.col("starttime") <= ts_lit(as_of)))
    flags = handler_flags(resourcehandlers).withColumnRenamed("id", "__hid")
    j = rows.join(broadcast_if_small(flags),F.col("handlerid") == F.col("__hid"), "left")
    enabled = F.coalesce(F.col("enabled"), F.lit(False))
    failed = enabled & (F.col("handlerid") != F.lit(cfg.exempt_handler)) & \
        ~F.coalesce(F.col("result") == F.lit(cfg.billable_result), F.lit(False))
    g = j.groupBy("handlerid").agg(F.max(enabled).alias("enabled"), F.count(F.lit(1)).alias("n_records"),
                                   F.count_if(failed).alias("n_result_failed"))
    e = eligible.groupBy(F.col("handlerid").alias("__eh")).agg(F.count(F.lit(1)).alias("n_eligible"))
    return (g.join(e, g["handlerid"].eqNullSafe(e["__eh"]), "left")
            .select("handlerid", "enabled", "n_records",
                    F.coalesce(F.col("n_eligible"), F.lit(0)).alias("n_eligible"), "n_result_failed"))


HANDLER_EXPORT_SUMMARY_SQL = f"""
WITH f AS ({FIRST_SEEN_VERSIONS_SQL}),
e AS ({ELIGIBLE_CDRS_WHOLE_SPAN_SQL}),
h AS (SELECT id, bool_and(coalesce(exportcdr = 1, false)) AS enabled FROM resourcehandlers
      WHERE id IS NOT NULL GROUP BY id),
r AS (SELECT f.*, coalesce(h.enabled, false) AS enabled FROM f LEFT JOIN h ON h.id = f.handlerid
      WHERE f.starttime > TIMESTAMP '2026-03-02 00:00:00' AND f.starttime <= TIMESTAMP '2026-04-01 00:00:00'),
ec AS (SELECT handlerid, count(*) AS n FROM e GROUP BY handlerid)
SELECT r.handlerid, bool_or(r.enabled) AS enabled, count(*) AS n_records,
  coalesce(any_value(ec.n), 0) AS n_eligible,
  count(*) FILTER (WHERE r.enabled AND r.handlerid <> 8 AND NOT coalesce(r.result = 1280, false))
    AS n_result_failed
FROM r LEFT JOIN ec ON ec.handlerid IS NOT DISTINCT FROM r.handlerid
GROUP BY r.handlerid
"""


def answer_rate_by_handler(first_seen: DataFrame, cfg: BillingConfig = DEFAULT_CONFIG,
                           span_start: dt.datetime | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """Daily share of records with the billable result, per handler."""
    as_of = as_of or cfg.as_of
    span_start = span_start or as_of - dt.timedelta(hours=720)
    rows = first_seen.where((F.col("starttime") > ts_lit(span_start)) & (F.col("starttime") <= ts_lit(as_of)))
    g = rows.groupBy("handlerid", F.to_date("starttime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_records"), F.count("result").alias("n_with_result"),
        F.count_if(F.col("result") == F.lit(cfg.billable_result)).alias("n_billable"))
    rate = F.when(F.col("n_with_result") > 0, F.col("n_billable") / F.col("n_with_result"))
    return g.withColumn("answer_rate", rate)


ANSWER_RATE_BY_HANDLER_SQL = f"""
WITH f AS ({FIRST_SEEN_VERSIONS_SQL})
SELECT handlerid, CAST(starttime AS DATE) AS day, count(*) AS n_records, count(result) AS n_with_result,
  count(*) FILTER (WHERE result = 1280) AS n_billable,
  CASE WHEN count(result) > 0 THEN (count(*) FILTER (WHERE result = 1280)) / count(result) END AS answer_rate
FROM f WHERE starttime > TIMESTAMP '2026-03-02 00:00:00' AND starttime <= TIMESTAMP '2026-04-01 00:00:00'
GROUP BY 1, 2
"""


def wait_time_by_handler(first_seen: DataFrame) -> DataFrame:
    """Voice wait times per handler: count, mean, exact 95th percentile, maximum.

    The percentile is the smallest wait with at least 95% of the handler's
    calls at or below it.  It is found from counts per distinct wait value
    (a partial aggregate), a running sum over those values, and a minimum,
    so no handler's calls are ever gathered in one place.
    """
    calls = first_seen.where((F.col("type") == 1) & F.col("waitdur").isNotNull())
    per_value = calls.groupBy("handlerid", "waitdur").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy("handlerid").orderBy("waitdur").rowsBetween(Window.unboundedPreceding, 0)
    totals = Window.partitionBy("handlerid")
    cum = (per_value.withColumn("__cum", F.sum("__c").over(w))
           .withColumn("__tot", F.sum("__c").over(totals)))
    p95 = (cum.where(F.col("__cum") * 100 >= F.col("__tot") * 95)
           .groupBy("handlerid").agg(F.min("waitdur").alias("p95_wait")))
    g = calls.groupBy("handlerid").agg(F.count(F.lit(1)).alias("n_calls"), F.avg("waitdur").alias("avg_wait"),
                                       F.max("waitdur").alias("max_wait"))
    return (g.join(p95, g["handlerid"].eqNullSafe(p95["handlerid"]))
            .select(g["handlerid"], "n_calls", "avg_wait", "p95_wait", "max_wait"))


WAIT_TIME_BY_HANDLER_SQL = f"""
WITH f AS ({FIRST_SEEN_VERSIONS_SQL}),
c AS (SELECT handlerid, waitdur, cume_dist() OVER (PARTITION BY handlerid ORDER BY waitdur) AS cd
      FROM f WHERE type = 1 AND waitdur IS NOT NULL)
SELECT handlerid, count(*) AS n_calls, avg(waitdur) AS avg_wait,
  min(waitdur) FILTER (WHERE cd >= 0.95) AS p95_wait, max(waitdur) AS max_wait
FROM c GROUP BY handlerid
"""


def validate_reference_tables(resourcehandlers: DataFrame, un_data: DataFrame) -> DataFrame:
    """Duplicated keys and missing values in the handler and directory tables."""
    h_dup = (resourcehandlers.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")
             .select(F.lit("resourcehandlers").alias("table"), F.col("id").cast("string").alias("key"),
                     F.lit("duplicate_key").alias("problem"), "n_rows"))
    h_null = (resourcehandlers.where(F.col("exportcdr").isNull())
              .select(F.lit("resourcehandlers").alias("table"), F.col("id").cast("string").alias("key"),
                      F.lit("null_flag").alias("problem"), F.lit(1).cast("long").alias("n_rows")))
    d_dup = (un_data.groupBy("phone").agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")
             .select(F.lit("un_data").alias("table"), F.col("phone").alias("key"),
                     F.lit("duplicate_key").alias("problem"), "n_rows"))
    one = F.lit(1).cast("long").alias("n_rows")
    d_null = un_data.where(F.col("un").isNull()).select(
        F.lit("un_data").alias("table"), F.col("phone").alias("key"), F.lit("null_account").alias("problem"), one)
    bad = F.col("contract").isNull() | ~F.coalesce(F.substring("contract", 2, 2).rlike("^[0-9]{2}$"), F.lit(False))
    d_bad = un_data.where(bad).select(
        F.lit("un_data").alias("table"), F.col("phone").alias("key"), F.lit("bad_contract").alias("problem"), one)
    return h_dup.unionByName(h_null).unionByName(d_dup).unionByName(d_null).unionByName(d_bad)


VALIDATE_REFERENCE_TABLES_SQL = """
SELECT 'resourcehandlers' AS "table", CAST(id AS VARCHAR) AS key, 'duplicate_key' AS problem, count(*) AS n_rows
FROM resourcehandlers GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'resourcehandlers', CAST(id AS VARCHAR), 'null_flag', 1 FROM resourcehandlers WHERE exportcdr IS NULL
UNION ALL
SELECT 'un_data', phone, 'duplicate_key', count(*) FROM un_data GROUP BY phone HAVING count(*) > 1
UNION ALL
SELECT 'un_data', phone, 'null_account', 1 FROM un_data WHERE un IS NULL
UNION ALL
SELECT 'un_data', phone, 'bad_contract', 1 FROM un_data
WHERE contract IS NULL OR NOT regexp_full_match(substring(contract, 2, 2), '[0-9]{2}')
"""


def unmatched_directory_cdrs(eligible: DataFrame, un_data: DataFrame,
                             cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Subscriber numbers of billable records that find no directory phone.

    Records are first reduced to one row per number (a partial aggregate),
    so the comparison with the directory runs at number grain and a bulk
    sender costs one row.
    """
    rows = eligible.where(F.col("type").isNotNull() & (F.col("type") != F.lit(cfg.service_type)))
    per_un = rows.groupBy("un").agg(F.count(F.lit(1)).alias("n_rows"), F.min("starttime").alias("first_start"),
                                    F.max("starttime").alias("last_start"))
    phones = un_data.where(F.col("phone").isNotNull()).select(F.col("phone").alias("__p")).distinct()
    missing = per_un.join(phones, F.col("un") == F.col("__p"), "left_anti")
    fixed = F.regexp_replace(F.trim(F.col("un")), r"^\+", "")
    cand = missing.withColumn("__fixed", fixed)
    fix = phones.withColumnRenamed("__p", "__fp").withColumn("__ok", F.lit(True))
    return (cand.join(fix, F.col("__fixed") == F.col("__fp"), "left")
            .select("un", "n_rows", "first_start", "last_start",
                    F.coalesce(F.col("__ok"), F.lit(False)).alias("fixable")))


UNMATCHED_DIRECTORY_CDRS_SQL = f"""
WITH e AS ({ELIGIBLE_CDRS_WHOLE_SPAN_SQL}),
p AS (SELECT DISTINCT phone FROM un_data WHERE phone IS NOT NULL)
SELECT un, count(*) AS n_rows, min(starttime) AS first_start, max(starttime) AS last_start,
  bool_or(regexp_replace(trim(un), '^\\+', '') IN (SELECT phone FROM p)) IS TRUE AS fixable
FROM e WHERE type IS NOT NULL AND type <> 6 AND NOT EXISTS (SELECT 1 FROM p WHERE p.phone = e.un)
GROUP BY un
"""


def handler_latency_profile(cdr: DataFrame) -> DataFrame:
    """Per handler, percentiles of the seconds between start and first arrival of its records.

    Each id counts with the rows loaded first; where these differ in handler
    or start, each distinct pair counts once.  Records dated ahead of their
    arrival have a negative delay.
    """
    first = Window.partitionBy("id").orderBy("loaded_at")
    rows = (cdr.select("id", "handlerid", "starttime", "loaded_at").withColumn("__r", F.rank().over(first))
            .where("__r = 1").drop("__r").distinct())
    delay = rows.select("handlerid", F.timestamp_diff("SECOND", F.col("starttime"), F.col("loaded_at")).alias("delay"))
    shares = [F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY delay)").cast("long").alias(f"p{p}")
              for p in (50, 90, 95, 99)]
    return delay.groupBy("handlerid").agg(F.count("*").alias("n_records"), *shares)
