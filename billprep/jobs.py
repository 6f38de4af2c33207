"""Runnable jobs: each takes a Spark session and the folder of input tables.

Every job reads the billing tables (``cdr``, ``resourcehandlers``,
``un_data``, ``quotes``, ``pool``) from ``data_dir`` and returns a
DataFrame.  Jobs with side effects (staging, export files, balances,
retention) write below a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billprep.config import DEFAULT_CONFIG, BillingConfig
from billprep.operators import approx as X
from billprep.operators import audits as A
from billprep.operators import backlog_reports as B
from billprep.operators import eligibility as E
from billprep.operators import enrich as N
from billprep.operators import insights as I
from billprep.operators import pool as P
from billprep.operators import rating as R
from billprep.operators import replay as RP
from billprep.operators import usage as U
from billprep.plans import late_recovery
from billprep.plans.cycle import CycleStopped, publish_committed, published_files, run_cycle
from billprep.plans.period import run_period
from billprep.plans.state import BillingState
from billprep.plans.strict_export import strict_export
from billprep.plans.topup_effect import topup_effect
from billprep.session import new_run_dir
from billprep.sources.archive import ExportArchive
from billprep.sources.ingest import ingest_cdr, read_raw_cdr
from billprep.sources.tables import BillingTables, read_table

WHOLE_SPAN_HOURS = 720
# The polling service's cycles over the whole span, one every 10 minutes.
PERIOD_START = dt.datetime(2026, 3, 2)
PERIOD_CYCLES = 4320


def _tables(spark: SparkSession, data_dir: str) -> BillingTables:
    return BillingTables.load(spark, data_dir)


def _state(spark: SparkSession, label: str) -> BillingState:
    return BillingState(new_run_dir(spark, label))


# Selection, versions and enrichment.

def eligible_cdrs(spark: SparkSession, data_dir: str, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """CDRs a stage cycle at ``as_of`` may bill (24-hour look-back)."""
    t = _tables(spark, data_dir)
    return E.eligible_cdrs(t.cdr, t.resourcehandlers, cfg)


def first_seen_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with each id reduced to its first-loaded version."""
    return E.first_seen_versions(_tables(spark, data_dir).cdr)


def enrich_cdrs(spark: SparkSession, data_dir: str, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pool rows for the CDRs eligible at ``as_of``."""
    t = _tables(spark, data_dir)
    return N.enrich_cdrs(E.eligible_cdrs(t.cdr, t.resourcehandlers, cfg), t.un_data, cfg)


def extract_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signalling endpoints parsed from every CDR row."""
    return N.extract_endpoints(_tables(spark, data_dir).cdr)


def whole_span_pool_rows(t: BillingTables, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Enriched rows of the whole span (720-hour look-back), as pending pool rows without detail columns."""
    elig = _eligible_whole_span(t, cfg)
    hot = t.cdr.where(E.in_window(F.col("starttime"), cfg.as_of, WHOLE_SPAN_HOURS)).select("un")
    return N.enrich_cdrs(elig, t.un_data, cfg, hot_source=hot).withColumn("exp", F.lit(0).cast("int"))


# The backlog: rating, validation, batches and lines.

def _backlog(spark: SparkSession, data_dir: str, cfg: BillingConfig = DEFAULT_CONFIG) -> R.RatedBacklog:
    """The rated pending backlog of the pool in ``data_dir``."""
    t = _tables(spark, data_dir)
    return R.rate_backlog(t.pool, t.quotes, cfg)


def load_quota_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening quota snapshot with a status per key; ok rows become snapshot 0."""
    snap = R.quota_snapshot(_tables(spark, data_dir).quotes)
    path = f"{new_run_dir(spark, 'quota-snapshot')}/balances/snapshot=0"
    snap.where(F.col("status") == "ok").drop("status").write.parquet(path)
    return snap


def sms_quota_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quota owner of every SMS in the pool."""
    from billprep.functions.columns import quota_owner

    pool = _tables(spark, data_dir).pool
    return pool.where(F.col("type") == DEFAULT_CONFIG.sms_type).select(
        "id", "un", "bn", quota_owner(F.col("bn"), F.col("un")).alias("owner"))


def reject_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending rows that cannot be exported, with the first reason."""
    return _backlog(spark, data_dir).rejects


def expand_sms_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per segment of every valid pending SMS."""
    return _backlog(spark, data_dir).segments.select("id", "seg", "owner", "tag")


def rate_sms_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tariff code of every pending SMS segment."""
    return _backlog(spark, data_dir).segments.select("id", "seg", "owner", "tag", "code")


def closing_quota_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ok quota key's balance after the pending backlog is rated."""
    return _backlog(spark, data_dir).closing


def normalise_called_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Called numbers of valid pending non-SMS rows, trunk prefix removed."""
    from billprep.functions.columns import strip_trunk_prefix

    v = _backlog(spark, data_dir).valid
    return v.where(F.col("type") != DEFAULT_CONFIG.sms_type).select(
        "id", "bn", strip_trunk_prefix(F.col("bn")).alias("bn_out"))


def assign_export_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch number and position of every valid pending row."""
    return _backlog(spark, data_dir).valid.select("id", "batch", "position")


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest id, record count, line count and file name of every batch."""
    return _backlog(spark, data_dir).manifest


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line of the pending backlog."""
    return _backlog(spark, data_dir).lines


def segments_by_tariff_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMS segments per tariff code and region when the whole span is staged and rated in one pass."""
    rb = _whole_span_backlog(_tables(spark, data_dir))
    return rb.segments.groupBy("region", "code").agg(F.count(F.lit(1)).alias("segments"))


def _whole_span_backlog(t: BillingTables) -> R.RatedBacklog:
    # The rating plan reads its input several times (SMS and other rows,
    # range aggregates, the join back); a reliable checkpoint in the shared
    # checkpoint folder keeps it from re-running the enrichment each time.
    return R.rate_backlog(whole_span_pool_rows(t).checkpoint(), t.quotes)


def tariff_code_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily SMS segments per tariff code over the whole span, to watch how fast quotas run out."""
    return B.tariff_code_mix_by_day(_whole_span_backlog(_tables(spark, data_dir)))


def pending_rejects_by_reason_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending rows that cannot be exported, by reason and age: what stays in the pool for ever."""
    return B.pending_rejects_by_reason_age(_backlog(spark, data_dir), DEFAULT_CONFIG.as_of)


# Cycle steps with side effects.

def stage_new_cdrs(spark: SparkSession, data_dir: str, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Append the window's new billable CDRs to the pool; returns the new rows."""
    res = run_cycle(spark, _tables(spark, data_dir), _state(spark, "stage"), cfg, export=False, clean=False)
    return res.staged


def quota_topup_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotas topped up between two half-month cycles, and the SMS segments whose code changed by that."""
    t = _tables(spark, data_dir)
    t = t.with_(pool=spark.createDataFrame([], t.pool.schema), quota_topups=read_table(spark, data_dir, "quota_topups"))
    return topup_effect(t, dt.datetime(2026, 3, 17), dt.datetime(2026, 4, 1), lookback_hours=360)


def new_rows_per_slice(spark: SparkSession, data_dir: str, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """New pool rows of one stage cycle per hourly slice, zeros included."""
    t = _tables(spark, data_dir)
    rows = P.new_pool_rows(t.cdr, t.resourcehandlers, t.un_data, t.pool, cfg)
    return P.rows_per_slice(spark, rows, cfg.as_of, cfg.lookback_hours)


def rate_and_export_batches(spark: SparkSession, data_dir: str, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rate and export the pending backlog; returns the export lines written."""
    res = run_cycle(spark, _tables(spark, data_dir), _state(spark, "export"), cfg, stage=False, clean=False)
    return res.lines.select("batch", "id", "seg", "line")


def strict_export_run(spark: SparkSession, data_dir: str, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Export the pending backlog up to the first batch with a bad record, and name that record."""
    return strict_export(spark, _tables(spark, data_dir), _state(spark, "strict-export"), cfg)


def recover_late_cdrs(spark: SparkSession, data_dir: str, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stage billable CDRs that arrived too late for every look-back window; returns the new pool rows."""
    return late_recovery.recover_late_cdrs(spark, _tables(spark, data_dir), _state(spark, "late"), cfg, WHOLE_SPAN_HOURS)


def clean_exported_pool(spark: SparkSession, data_dir: str, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Apply retention to the pool; returns the remaining rows."""
    res = run_cycle(spark, _tables(spark, data_dir), _state(spark, "clean"), cfg, stage=False, export=False)
    return res.pool


def run_billing_cycle(spark: SparkSession, data_dir: str, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One full cycle at ``as_of``: stage, rate and export, clean; returns the final pool."""
    return run_cycle(spark, _tables(spark, data_dir), _state(spark, "cycle"), cfg).pool


# Feed and reference audits.

def _first_seen(t: BillingTables) -> DataFrame:
    return E.first_seen_versions(E.without_detail(t.cdr))


def _eligible_whole_span(t: BillingTables, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    return E.eligible_cdrs(E.without_detail(t.cdr), t.resourcehandlers, cfg, lookback_hours=WHOLE_SPAN_HOURS)


def late_cdr_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, billable CDRs that arrived too late for the 24-hour look-back."""
    return A.late_cdr_audit(_eligible_whole_span(_tables(spark, data_dir)), DEFAULT_CONFIG.lookback_hours)


def future_dated_cdrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """CDRs dated after their load time or after ``as_of``."""
    return A.future_dated_cdrs(_tables(spark, data_dir).cdr, DEFAULT_CONFIG.as_of)


def cdr_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered more than once, with the columns that changed."""
    return A.cdr_version_conflicts(_tables(spark, data_dir).cdr)


def duplicate_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: rows, exact repeats, ids and re-delivered ids."""
    return A.duplicate_delivery_audit(_tables(spark, data_dir).cdr)


def handler_export_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per handler: records, export flag, eligible rows and result failures."""
    t = _tables(spark, data_dir)
    return A.handler_export_summary(_first_seen(t), _eligible_whole_span(t), t.resourcehandlers)


def handler_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per handler, percentiles of the delay between start and load time, to tune the look-back window."""
    return A.handler_latency_profile(_tables(spark, data_dir).cdr)


def answer_rate_by_handler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of billable results per handler."""
    return A.answer_rate_by_handler(_first_seen(_tables(spark, data_dir)))


def wait_time_by_handler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voice wait-time profile per handler."""
    return A.wait_time_by_handler(_first_seen(_tables(spark, data_dir)))


def validate_reference_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicated keys and missing values in the handler and directory tables."""
    t = _tables(spark, data_dir)
    return A.validate_reference_tables(t.resourcehandlers, t.un_data)


def unmatched_directory_cdrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber numbers of billable records without a directory entry."""
    t = _tables(spark, data_dir)
    return A.unmatched_directory_cdrs(_eligible_whole_span(t), t.un_data)


# Traffic and pool reports.

def _enriched_whole_span(t: BillingTables) -> DataFrame:
    return whole_span_pool_rows(t).drop("exp")


def sms_volume_by_hour_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly SMS records and segments per region over the whole span."""
    return U.sms_volume_by_hour_region(_enriched_whole_span(_tables(spark, data_dir)))


def call_minutes_by_region_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily voice traffic per region."""
    return U.call_minutes_by_region_day(_enriched_whole_span(_tables(spark, data_dir)))


def subscriber_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber and day: voice, SMS and service requests."""
    return U.subscriber_daily_usage(_enriched_whole_span(_tables(spark, data_dir)))


def corporate_account_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corporate account: phones, records and SMS segments."""
    t = _tables(spark, data_dir)
    return U.corporate_account_usage(_enriched_whole_span(t), t.un_data)


def endpoint_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts between signalling source and destination addresses."""
    return U.endpoint_traffic_matrix(first_seen_versions(spark, data_dir))


def busiest_destination_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 busiest destination endpoints."""
    return U.busiest_destination_endpoints(first_seen_versions(spark, data_dir))


def negative_net_duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable non-SMS records with a negative net duration."""
    return U.negative_net_duration_audit(_eligible_whole_span(_tables(spark, data_dir)))


def alpha_sender_sms(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMS traffic per alphanumeric sender name."""
    return U.alpha_sender_sms(_first_seen(_tables(spark, data_dir)))


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: billable CDRs against pool rows."""
    t = _tables(spark, data_dir)
    return U.export_reconciliation(_eligible_whole_span(t), t.pool)


def retention_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: pool rows a retention run would delete and keep."""
    return U.retention_preview(_tables(spark, data_dir).pool)


def pending_backlog_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pending backlog by age bucket."""
    return U.pending_backlog_age(_tables(spark, data_dir).pool, DEFAULT_CONFIG.as_of)


def restaged_directory_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool rows that would resolve differently under today's directory."""
    t = _tables(spark, data_dir)
    return U.restaged_directory_drift(t.pool, _first_seen(t), t.un_data)


# Backlog reports.

def quota_utilisation_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: segments inside and beyond quota."""
    return B.quota_utilisation_by_owner(_backlog(spark, data_dir))


def quota_exhaustion_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment that used up each exhausted quota."""
    return B.quota_exhaustion_points(_backlog(spark, data_dir))


def missing_quota_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments without a tariff code, per tag."""
    return B.missing_quota_segments(_backlog(spark, data_dir))


def top_sms_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 owners with the most pending SMS segments."""
    return B.top_sms_owners(_backlog(spark, data_dir))


def top_called_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most called numbers of the pending non-SMS records."""
    return B.top_called_numbers(_backlog(spark, data_dir))


def quota_balance_per_batch(spark: SparkSession, data_dir: str, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each quota's balance after every batch that drew on it; one snapshot per batch is written."""
    bal = B.quota_balance_per_batch(_backlog(spark, data_dir, cfg), cfg)
    path = f"{new_run_dir(spark, 'balances')}/balances"
    bal.write.partitionBy("batch").parquet(path)
    return spark.read.parquet(path).select("batch", "un", "group_id", "quota_limit")


def export_line_format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines whose values hold the separator or a line break."""
    return B.export_line_format_violations(_backlog(spark, data_dir))


def sample_export_audit(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of export lines for manual review."""
    return B.sample_export_lines(_backlog(spark, data_dir).lines, fraction, seed)


# Approximate and exploratory reports.

def approx_distinct_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct subscribers per day and region."""
    return X.approx_distinct_subscribers(_enriched_whole_span(_tables(spark, data_dir)))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration percentiles per record type."""
    return X.approx_duration_quantiles(_first_seen(_tables(spark, data_dir)))


def approx_top_called_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Called numbers taking at least 0.5% of billable non-SMS records."""
    return X.approx_top_called_numbers(_enriched_whole_span(_tables(spark, data_dir)))


def sms_spam_sender_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk or spam behaviour score per SMS sender."""
    t = _tables(spark, data_dir)
    return I.sms_spam_sender_scoring(_first_seen(t), t.un_data, t.quotes)


def segment_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly SMS segment forecast per region for the next 24 hours."""
    return I.segment_volume_forecast(_enriched_whole_span(_tables(spark, data_dir)), DEFAULT_CONFIG.as_of)


# Loads, replays and publishing.

def ingest_cdr_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the raw CDR rows, write ok rows by start date and quarantine the rest."""
    root = new_run_dir(spark, "ingest")
    raw = read_raw_cdr(spark, f"{data_dir.rstrip('/')}/cdr.parquet")
    return ingest_cdr(raw, f"{root}/staging", f"{root}/quarantine")


def backfill_history_staging(spark: SparkSession, data_dir: str, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stage the whole span into an empty pool, written by start date, with new rows per day."""
    t = _tables(spark, data_dir)
    root = new_run_dir(spark, "backfill")
    empty = spark.createDataFrame([], t.pool.schema)
    rows = P.new_pool_rows(t.cdr, t.resourcehandlers, t.un_data, empty, cfg, lookback_hours=WHOLE_SPAN_HOURS)
    P.backfill_partition_column(rows).write.partitionBy("start_date").parquet(f"{root}/pool")
    pool = spark.read.parquet(f"{root}/pool")
    pool.groupBy("start_date").count().write.parquet(f"{root}/new_rows_per_day")
    return pool.drop("start_date")


def staging_cycles_replay(spark: SparkSession, data_dir: str, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Which 10-minute cycle first staged each CDR, replaying the span from an empty pool."""
    t = _tables(spark, data_dir)
    return RP.staging_cycles_replay(t.cdr, t.resourcehandlers, t.un_data, PERIOD_START, PERIOD_CYCLES, 600, cfg)


def run_billing_period(spark: SparkSession, data_dir: str, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Export lines of all 10-minute cycles of 30 days, from an empty pool, with the top-ups made between them."""
    t = _tables(spark, data_dir).with_(quota_topups=read_table(spark, data_dir, "quota_topups"))
    return run_period(spark, t, _state(spark, "period"), PERIOD_START, PERIOD_CYCLES, cfg=cfg)


def load_export_archive(spark: SparkSession, data_dir: str, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Export the backlog and load the archive copies back into a typed table."""
    state = _state(spark, "archived")
    run_cycle(spark, _tables(spark, data_dir), state, cfg, stage=False, clean=False)
    archive = ExportArchive(f"{state.root}/archive")
    archive.load(spark, f"{state.out_dir}/copy")
    return archive.lines(spark)


def republish_batch_files(spark: SparkSession, data_dir: str, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Export the backlog, then publish every committed batch again; lists the files present."""
    state = _state(spark, "republish")
    tables = _tables(spark, data_dir)
    run_cycle(spark, tables, state, cfg, stage=False, clean=False)
    publish_committed(spark, state, again=True)
    return published_files(spark, state)


def resume_after_failure(spark: SparkSession, data_dir: str, cfg: BillingConfig = DEFAULT_CONFIG,
                         stop_after: str = "files") -> DataFrame:
    """Interrupt a cycle after a write, run it again, and return the final pool."""
    state = _state(spark, "resume")
    tables = _tables(spark, data_dir)
    try:
        run_cycle(spark, tables, state, cfg, stop_after=stop_after)
    except CycleStopped:
        pass
    return run_cycle(spark, tables, state, cfg).pool


# Streaming jobs: the tables are read as file streams and processed until
# everything available has been consumed.

def _stream_root(spark: SparkSession, label: str) -> str:
    return new_run_dir(spark, label)


def stream_stage_cdrs(spark: SparkSession, data_dir: str, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stage the CDR stream into the pool, holding future-dated rows until due."""
    from billprep.streaming.ledger import EpochLedger
    from billprep.streaming.staging import StreamStager, cdr_file_stream, run_stream

    t = _tables(spark, data_dir)
    root = _stream_root(spark, "stream-stage")
    ledger = EpochLedger(f"{root}/ledger")
    stager = StreamStager(ledger, t.resourcehandlers, t.un_data, t.pool, stream_end=cfg.as_of, cfg=cfg)
    run_stream(cdr_file_stream(spark, data_dir, "cdr.parquet"), stager, f"{root}/checkpoint")
    last = max(ledger.committed_epochs(), default=-1)
    stager.finish(spark, last + 1)
    return stager.staged(spark)


def stream_dedup_cdr_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass each CDR id of the stream once, as its first-loaded version."""
    from billprep.streaming.ledger import EpochLedger
    from billprep.streaming.staging import EpochSink, cdr_file_stream, first_arrivals, run_stream

    root = _stream_root(spark, "stream-dedup")
    passed = EpochSink(EpochLedger(f"{root}/ledger"))
    run_stream(first_arrivals(cdr_file_stream(spark, data_dir, "cdr.parquet")), passed, f"{root}/checkpoint")
    return passed.rows(spark)


def stream_hourly_sms_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly SMS counts of the stream by event time, with rows dropped for lateness."""
    from billprep.streaming.ledger import EpochLedger
    from billprep.streaming.monitors import HourlySmsCounts
    from billprep.streaming.staging import cdr_file_stream, first_arrivals, run_stream

    root = _stream_root(spark, "stream-hourly")
    counts = HourlySmsCounts(EpochLedger(f"{root}/ledger"))
    cdrs = E.without_detail(cdr_file_stream(spark, data_dir, "cdr.parquet"))
    run_stream(first_arrivals(cdrs), counts, f"{root}/checkpoint")
    counts.finish(spark)
    return counts.result(spark)


def stream_late_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour of the stream: late rows and rows dated ahead of arrival."""
    from billprep.streaming.ledger import EpochLedger
    from billprep.streaming.monitors import LateArrivalSink, late_arrival_aggregation
    from billprep.streaming.staging import cdr_file_stream

    root = _stream_root(spark, "stream-late")
    sink = LateArrivalSink(EpochLedger(f"{root}/ledger"))
    agg = late_arrival_aggregation(cdr_file_stream(spark, data_dir, "cdr.parquet"))
    q = (agg.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return sink.result(spark)


def _stream_export(spark: SparkSession, data_dir: str, label: str, cfg: BillingConfig):
    from billprep.streaming.export import StreamExporter, pool_file_stream
    from billprep.streaming.ledger import EpochLedger
    from billprep.streaming.staging import run_stream

    t = _tables(spark, data_dir)
    root = _stream_root(spark, label)
    exporter = StreamExporter(EpochLedger(f"{root}/ledger"), t.quotes, cfg)
    run_stream(pool_file_stream(spark, data_dir, "pool.parquet"), exporter, f"{root}/checkpoint")
    return exporter


def stream_rate_export(spark: SparkSession, data_dir: str, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rate and export the pending pool as a stream; returns every export line."""
    return _stream_export(spark, data_dir, "stream-export", cfg).lines(spark).select("id", "seg", "line")


def stream_quota_alerts(spark: SparkSession, data_dir: str, cfg: BillingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One alert per quota that the streamed segments use up."""
    return _stream_export(spark, data_dir, "stream-alerts", cfg).alerts(spark)
