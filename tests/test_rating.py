"""Quota rating: worked cases and a property test against a sequential model."""


import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from billprep.config import DEFAULT_CONFIG
from billprep.operators.rating import quota_snapshot, rate_backlog
from helpers import frames, pool_row, quota
from sequential_model import rate as sequential_rate


def _rate(spark, pool, quotes, width=DEFAULT_CONFIG.id_bucket_width, max_rec=50000):
    t = frames(spark, pool=pool, quotes=quotes)
    return rate_backlog(t.pool, t.quotes, DEFAULT_CONFIG.with_(id_bucket_width=width, max_rec=max_rec))


def _codes(rb):
    return [r["code"] for r in rb.segments.orderBy("id", "seg").collect()]


def _closing(rb):
    return {(r["un"], r["group_id"]): r["quota_limit"] for r in rb.closing.collect()}


def test_worked_case_mixed_groups(spark):
    pool = [pool_row(1, tag="LOCAL", duration=2), pool_row(2, tag="MTS", duration=3), pool_row(3, tag="LOCAL")]
    quotes = [quota("100", "TOTAL", 3), quota("100", "LOCAL", 1), quota("100", "MTS", 2)]
    rb = _rate(spark, pool, quotes)
    assert _codes(rb) == ["LOCAL_IN", "LOCAL_OVER", "MTS_IN", "MTS_IN", "MTS_OVER", "TOTAL_OVER"]
    assert _closing(rb) == {("100", "TOTAL"): 0, ("100", "LOCAL"): 0, ("100", "MTS"): 0}


@pytest.mark.parametrize("pool,quotes,codes,closing", [
    ([pool_row(1, tag="LOCAL", duration=2)], [quota("100", "TOTAL", 0), quota("100", "LOCAL", 5)],
     ["TOTAL_OVER", "TOTAL_OVER"], {("100", "TOTAL"): 0, ("100", "LOCAL"): 3}),
    ([pool_row(1, tag="LOCAL", duration=2)], [quota("100", "TOTAL", 1)],
     [None, "TOTAL_OVER"], {("100", "TOTAL"): 0}),
    ([pool_row(1, tag="LOCAL"), pool_row(2, tag="MTS")], [quota("100", "LOCAL", 5), quota("100", "MTS", 1)],
     [None, "MTS_IN"], {("100", "LOCAL"): 4, ("100", "MTS"): 0}),
    ([pool_row(1, tag="TOTAL", duration=2)], [quota("100", "TOTAL", 3)],
     ["TOTAL_IN", "TOTAL_OVER"], {("100", "TOTAL"): 0}),
    ([pool_row(1, tag="MTS")], [quota("100", "TOTAL", -1), quota("100", "MTS", -1)],
     ["MTS_OVER"], {("100", "TOTAL"): -1, ("100", "MTS"): -1}),
    ([pool_row(1, tag="MTS", duration=0), pool_row(2, tag="MTS", duration=-1)],
     [quota("100", "TOTAL", 3), quota("100", "MTS", 2)], [], {("100", "TOTAL"): 3, ("100", "MTS"): 2}),
])
def test_worked_cases(spark, pool, quotes, codes, closing):
    rb = _rate(spark, pool, quotes)
    assert _codes(rb) == codes
    assert _closing(rb) == closing


def test_zero_segment_sms_is_exported_without_lines(spark):
    rb = _rate(spark, [pool_row(1, tag="MTS", duration=0), pool_row(2, tag="MTS", duration=-1)],
               [quota("100", "TOTAL", 3)])
    assert sorted(r["id"] for r in rb.valid.collect()) == [1, 2]
    assert rb.lines.count() == 0
    assert [(r["n_cdrs"], r["n_lines"]) for r in rb.manifest.collect()] == [(2, 0)]


def test_rejects_in_order(spark):
    pool = [
        pool_row(1, type=None), pool_row(2, bn=None), pool_row(3, duration=None),
        pool_row(4, un="200", tag="LOCAL"), pool_row(5, un="300", tag="LOCAL"), pool_row(6, type=1, bn="8903"),
        pool_row(7, un="400", tag="LOCAL", exp=1, bn=None),
    ]
    quotes = [quota("200", "LOCAL", 1), quota("200", "LOCAL", 2), ("300", "TOTAL", None, "A", "B")]
    got = {r["id"]: r["reason"] for r in _rate(spark, pool, quotes).rejects.collect()}
    assert got == {1: "null_type", 2: "null_bn", 3: "null_segments", 4: "ambiguous_quota", 5: "null_quota_field"}


def test_quota_snapshot_status(spark):
    t = frames(spark, quotes=[quota("1", "A", 1), quota("1", "A", 2), ("1", "B", 1, None, "x"), quota("1", " A", 0),
                              quota("1", "a", -1)])
    got = {(r["un"], r["group_id"]): (r["status"], r["quota_limit"]) for r in quota_snapshot(t.quotes).collect()}
    assert got == {("1", "A"): ("duplicate", None), ("1", "B"): ("null_field", 1), ("1", " A"): ("ok", 0),
                   ("1", "a"): ("ok", -1)}


def test_batches_by_id(spark):
    pool = [pool_row(i, type=1, bn="89031234567") for i in (5, 1, 9, 3, 7)]
    rb = _rate(spark, pool, [], width=4, max_rec=2)
    got = sorted((r["id"], r["batch"], r["position"]) for r in rb.valid.collect())
    assert got == [(1, 0, 1), (3, 0, 2), (5, 1, 1), (7, 1, 2), (9, 2, 1)]
    names = sorted(r["file_name"] for r in rb.manifest.collect())
    assert names == ["cdr_1_2.txt", "cdr_5_2.txt", "cdr_9_1.txt"]


owners = st.sampled_from(["100", "200", "300"])
tags = st.sampled_from(["LOCAL", "MTS", "TOTAL", "INTL", None])
records = st.lists(st.tuples(owners, tags, st.integers(-1, 4)), min_size=1, max_size=25)
limits = st.dictionaries(st.tuples(owners, st.sampled_from(["LOCAL", "MTS", "TOTAL", "INTL"])),
                         st.integers(-1, 6), max_size=10)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=records, limits=limits, width=st.sampled_from([1, 3, 1 << 20]), batch=st.integers(1, 7))
def test_matches_sequential_model(spark, records, limits, width, batch):
    pool = [pool_row(i + 1, un=o, tag=t, duration=n) for i, (o, t, n) in enumerate(records)]
    quotes = [quota(u, g, lim) for (u, g), lim in limits.items()]
    rb = _rate(spark, pool, quotes, width=width, max_rec=batch)
    want_codes, want_closing = sequential_rate(
        [(i + 1, o, t, n) for i, (o, t, n) in enumerate(records)],
        {(u, g): (lim, f"{g}_IN", f"{g}_OVER") for (u, g), lim in limits.items()})
    got_codes = {(r["id"], r["seg"]): r["code"] for r in rb.segments.collect()}
    assert got_codes == want_codes
    got_closing = _closing(rb)
    for key, lim in want_closing.items():
        assert got_closing[key] == lim
    assert all(got_closing[k] == limits[k] for k in got_closing if k not in want_closing)
    lines = rb.lines.count()
    assert lines == sum(max(n, 0) for _, _, n in records)
