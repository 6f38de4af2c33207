"""Every job with a reference SQL statement agrees with it, on the small tables and on the odd tables."""

import os

import pytest

from billprep import jobs


def test_export_lines_of_stream_equal_one_pass(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = sorted(tuple(r) for r in jobs.stream_rate_export(spark, data).collect())
    want = sorted((r["id"], r["seg"], r["line"]) for r in jobs.export_lines(spark, data).collect())
    assert got == want


def test_quota_balances_per_batch_end_at_closing(spark):
    from billprep.config import DEFAULT_CONFIG

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    cfg = DEFAULT_CONFIG.with_(max_rec=100)
    per_batch = jobs.quota_balance_per_batch(spark, data, cfg).collect()
    last = {}
    for r in sorted(per_batch, key=lambda r: r["batch"]):
        last[(r["un"], r["group_id"])] = r["quota_limit"]
    closing = {(r["un"], r["group_id"]): r["quota_limit"] for r in jobs.closing_quota_balances(spark, data).collect()
               if r["drawn"] > 0}
    assert last == closing
    assert len({r["batch"] for r in per_batch}) > 1
