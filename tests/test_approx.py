"""Approximate reports stay within their tolerances, checked against exact answers."""

import math
import os

from pyspark.sql import functions as F

from billprep import jobs


def _data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_distinct_subscribers_within_tolerance(spark):
    d = _data()
    est = jobs.approx_distinct_subscribers(spark, d)
    exact = (jobs._enriched_whole_span(jobs._tables(spark, d))
             .groupBy(F.to_date("starttime").alias("day"), "region").agg(F.countDistinct("un").alias("n")))
    rows = est.join(exact, [est["day"] == exact["day"], est["region"].eqNullSafe(exact["region"])]).collect()
    assert len(rows) == est.count() == exact.count()
    for r in rows:
        if r["n"] <= 100:
            assert r["subscribers"] == r["n"]
        else:
            assert abs(r["subscribers"] - r["n"]) <= 0.05 * r["n"]


def test_duration_quantiles_rank_error(spark):
    d = _data()
    q = {r["type"]: r for r in jobs.approx_duration_quantiles(spark, d).collect()}
    first = jobs.first_seen_versions(spark, d).where(F.col("duration").isNotNull())
    values = {}
    for r in first.select("type", "duration").collect():
        values.setdefault(r["type"], []).append(r["duration"])
    assert set(q) == set(values)
    for t, vs in values.items():
        n = len(vs)
        assert q[t]["n"] == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q[t][name]
            assert v in vs
            assert sum(x <= v for x in vs) >= (p - 0.01) * n
            assert sum(x < v for x in vs) <= (p + 0.01) * n


def test_heavy_called_numbers(spark):
    d = _data()
    got = {r["number"]: r["share_estimate"] for r in jobs.approx_top_called_numbers(spark, d).collect()}
    rows = (jobs._enriched_whole_span(jobs._tables(spark, d))
            .where(F.col("type").isNotNull() & (F.col("type") != 7) & F.col("bn").isNotNull())
            .select(F.substring_index("bn", ":::", 1).alias("number")).collect())
    counts = {}
    for r in rows:
        counts[r["number"]] = counts.get(r["number"], 0) + 1
    total = len(rows)
    for number, c in counts.items():
        share = 100.0 * c / total
        if share >= 0.5:
            assert number in got and abs(got[number] - share) <= 0.1
        if share < 0.4:
            assert number not in got


def test_sample_is_reproducible_and_sized(spark):
    d = _data()
    lines = jobs.export_lines(spark, d)
    n = lines.count()
    a = sorted(tuple(r) for r in jobs.sample_export_audit(spark, d, fraction=0.2, seed=7).collect())
    b = sorted(tuple(r) for r in jobs.sample_export_audit(spark, d, fraction=0.2, seed=7).collect())
    assert a == b
    assert abs(len(a) - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)
    assert set(a) <= {tuple(r) for r in lines.collect()}


def test_spam_scores_flag_bulk_senders(spark):
    s = jobs.sms_spam_sender_scoring(spark, _data()).collect()
    assert all(0.0 <= r["score"] <= 1.0 for r in s)
    top = max(s, key=lambda r: r["n_sms"])
    assert top["flagged"]
    assert not any(r["flagged"] for r in s if r["n_sms"] == 1)
    assert any(r["sender"].isalpha() for r in s)  # named senders are scored, not those they write to


def test_forecast_is_the_seasonal_mean(spark):
    import datetime as dt

    d = _data()
    f = {(r["region"], r["hour"]): r["forecast_segments"] for r in jobs.segment_volume_forecast(spark, d).collect()}
    rows = (jobs._enriched_whole_span(jobs._tables(spark, d))
            .where((F.col("type") == 7) & (F.col("starttime") <= dt.datetime(2026, 4, 1))).collect())
    age = lambda r: (dt.datetime(2026, 4, 1) - r["starttime"]).total_seconds() // 86400
    total = sum(0.5 ** (k / 7) for k in range(int(max(map(age, rows))) + 1))
    want = {}
    for r in rows:
        key = (r["region"], dt.datetime(2026, 4, 1, r["starttime"].hour))
        want[key] = want.get(key, 0) + max(r["duration"] or 0, 0) * 0.5 ** (age(r) / 7) / total
    regions = {r["region"] for r in rows}
    assert len(f) == 24 * len(regions)
    for key, v in f.items():
        assert abs(v - want.get(key, 0.0)) < 1e-9
