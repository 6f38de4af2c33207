"""Strict export, recovery of late CDRs and top-ups between micro-batches on small hand-made tables."""

import datetime as dt
import os

from helpers import  frames, list_published, pool_row, quota

from billprep.config import DEFAULT_CONFIG
from billprep.operators.eligibility import first_seen_versions, without_detail
from billprep.operators.rating import rate_backlog
from billprep.plans.late_recovery import recover_late_cdrs
from billprep.plans.state import BillingState
from billprep.plans.strict_export import strict_export
from billprep.session import new_run_dir

HOUR = dt.timedelta(hours=1)


def test_strict_export_stops_before_the_batch_with_a_bad_record(spark):
    pool = [pool_row(i, bn=None if i in (4, 5) else "555") for i in range(1, 8)] + [pool_row(9, exp=1)]
    t = frames(spark, pool=pool, quotes=[quota("100", "TOTAL", 9), quota("100", "LOCAL", 9)])
    state = BillingState(new_run_dir(spark, "test-strict"))
    rows = sorted(map(tuple, strict_export(spark, t, state, DEFAULT_CONFIG.with_(max_rec=2)).collect()))
    assert rows == [(1, 0, 1, None), (2, 0, 1, None), (3, 1, 0, None), (4, 1, 0, "null_bn"), (5, 2, 0, None),
                    (6, 2, 0, None), (7, 3, 0, None)]
    assert {r["id"] for r in state.current(spark, "pool", t.pool).where("exp = 0").collect()} == {3, 4, 5, 6, 7}
    assert {r["quota_limit"] for r in state.current(spark, "quotes", t.quotes).collect()} == {7}
    assert {f["file_name"] for f in list_published(state)} == {"cdr_1_2.txt"}


def test_strict_export_without_bad_records_exports_all(spark):
    t = frames(spark, pool=[pool_row(1), pool_row(2)])
    rows = strict_export(spark, t, BillingState(new_run_dir(spark, "test-strict"))).collect()
    assert sorted(map(tuple, rows)) == [(1, 0, 1, None), (2, 0, 1, None)]


def test_reports_without_detail_do_not_read_the_log(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = first_seen_versions(without_detail(spark.read.parquet(f"{data}/cdr.parquet"))).groupBy("type").count()
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "log#" not in plan.split("FileScan", 1)[1].split("]", 1)[0]
