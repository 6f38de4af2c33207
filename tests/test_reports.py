"""Reports on small hand-made tables with known results: NULLs, ties and the values at each limit."""

import datetime as dt

from helpers import AS_OF, T0, cdr_row, frames, pool_row

from billprep.operators import audits as A
from billprep.operators import usage as U
from billprep.operators.rating import rate_backlog

HOUR, SECOND = dt.timedelta(hours=1), dt.timedelta(seconds=1)
DAY = T0.date()


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _cdr(spark, *rows):
    return frames(spark, cdr=rows).cdr


def test_late_means_more_than_the_look_back(spark):
    cdr = _cdr(spark, cdr_row(1, loaded_at=T0 + 24 * HOUR), cdr_row(2, loaded_at=T0 + 24 * HOUR + SECOND),
               cdr_row(3, starttime=T0 - 24 * HOUR))
    assert _rows(A.late_cdr_audit(cdr)) == [(DAY, 2, 1, 86401, 0.5)]


def test_future_dated_kinds(spark):
    cdr = _cdr(spark, cdr_row(1, starttime=AS_OF + HOUR, loaded_at=T0), cdr_row(2, starttime=T0 + 2 * HOUR, loaded_at=T0),
               cdr_row(3, starttime=AS_OF, loaded_at=AS_OF))
    found = {r["id"]: (r["kind"], r["hours_ahead"]) for r in A.future_dated_cdrs(cdr, AS_OF).collect()}
    assert found == {1: ("future", 1.0), 2: ("ahead_of_load", 2.0)}


def test_repeats_and_corrected_versions(spark):
    cdr = _cdr(spark, cdr_row(1), cdr_row(1), cdr_row(1, duration=11, loaded_at=T0 + HOUR), cdr_row(2), cdr_row(2),
               cdr_row(3), cdr_row(4), cdr_row(4, tag2="LOCAL"))
    found = {r["id"]: (r["n_rows"], r["n_versions"], r["changed_columns"]) for r in A.cdr_version_conflicts(cdr).collect()}
    assert found == {1: (3, 2, ["duration"]), 2: (2, 1, []), 4: (2, 2, ["tag2"])}


def test_deliveries_per_load_day(spark):
    cdr = _cdr(spark, cdr_row(1), cdr_row(1), cdr_row(1, loaded_at=T0 + 24 * HOUR), cdr_row(2, loaded_at=T0 + 24 * HOUR))
    assert _rows(A.duplicate_delivery_audit(cdr)) == [(DAY, 2, 1, 1, 1, 0), (DAY + dt.timedelta(days=1), 2, 2, 0, 2, 1)]


def test_answer_rate_leaves_out_missing_results(spark):
    cdr = _cdr(spark, cdr_row(1), cdr_row(2, result=5), cdr_row(3, result=None), cdr_row(4, handlerid=None, result=None))
    assert _rows(A.answer_rate_by_handler(cdr)) == [(3, DAY, 3, 2, 1, 0.5), (None, DAY, 1, 0, 0, None)]


def test_wait_percentile_is_an_observed_value(spark):
    cdr = _cdr(spark, *[cdr_row(i, waitdur=i) for i in range(1, 21)], cdr_row(21, waitdur=None), cdr_row(22, type=7, waitdur=99))
    assert _rows(A.wait_time_by_handler(cdr)) == [(3, 20, 10.5, 19, 20)]


def test_numbers_missing_from_the_directory(spark):
    t = frames(spark, cdr=[cdr_row(1), cdr_row(2, un="+100"), cdr_row(3, un="+100"), cdr_row(4, un="200"),
                           cdr_row(5, un="300", type=6)], directory=[("100", "100", "C77-1")])
    found = {r["un"]: (r["n_rows"], r["fixable"]) for r in A.unmatched_directory_cdrs(t.cdr, t.un_data).collect()}
    assert found == {"+100": (2, True), "200": (1, False)}


def test_problems_of_reference_tables(spark):
    t = frames(spark, handlers=[(1, 1), (1, 1), (2, None)],
               directory=[("100", "100", "C77-1"), ("100", "200", "C78-1"), ("300", None, "C7")])
    assert _rows(A.validate_reference_tables(t.resourcehandlers, t.un_data)) == [
        ("resourcehandlers", "1", "duplicate_key", 2), ("resourcehandlers", "2", "null_flag", 1),
        ("un_data", "100", "duplicate_key", 2), ("un_data", "300", "bad_contract", 1), ("un_data", "300", "null_account", 1)]


def test_retention_keeps_rows_at_the_horizon(spark):
    horizon = AS_OF - 32 * HOUR
    pool = frames(spark, pool=[pool_row(1, exp=1, starttime=horizon), pool_row(2, exp=1, starttime=horizon - SECOND),
                               pool_row(3)]).pool
    assert _rows(U.retention_preview(pool)) == [(horizon.date(), 1, 1, 0), (DAY, 0, 0, 1)]


def test_negative_net_durations(spark):
    cdr = _cdr(spark, cdr_row(1, duration=5, waitdur=9), cdr_row(2, duration=5, waitdur=5), cdr_row(3, type=7, waitdur=99),
               cdr_row(4, type=None, duration=0, waitdur=1), cdr_row(5, duration=None))
    assert _rows(U.negative_net_duration_audit(cdr)) == [(1, "100", 1, 5, 9, -4), (4, "100", None, 0, 1, -1)]


def test_calls_per_region_and_day(spark):
    pool = frames(spark, pool=[pool_row(1, type=1, duration=10), pool_row(2, type=1, duration=-4),
                               pool_row(3, type=1, duration=None, region=None), pool_row(4)]).pool
    assert _rows(U.call_minutes_by_region_day(pool)) == [(DAY, "77", 2, 6, 1), (DAY, None, 1, 0, 0)]
