"""A billing period in one pass against the same cycles run one by one, and balances against a plain loop."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from billprep.config import DEFAULT_CONFIG
from billprep.operators.balances import balances_by_cycle
from helpers import cdr_row, frames, list_published, quota

START = dt.datetime(2026, 3, 1)
STEP = 7 * 3600
CYCLES = 6
CFG = DEFAULT_CONFIG.with_(max_rec=4)

units = st.integers(0, 9)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-12, 9), st.lists(st.tuples(units, units), min_size=1, max_size=9)),
                min_size=5, max_size=20))
def test_balances(spark, quotas):
    snapshot = spark.createDataFrame([(str(i), "G", first) for i, (first, _) in enumerate(quotas)],
                                     "un string, group_id string, quota_limit int")
    steps = spark.createDataFrame([(str(i), "G", k, *s) for i, (_, steps) in enumerate(quotas) for k, s in enumerate(steps)],
                                  "un string, group_id string, cycle long, added long, drawn long")
    found = {(int(r.un), r.cycle): (r.opening, r.closing) for r in balances_by_cycle(snapshot, steps, steps).collect()}
    for i, (balance, steps) in enumerate(quotas):
        for k, (added, drawn) in enumerate(steps):
            opening = balance + added
            balance = max(opening - drawn, 0) if opening > 0 else opening
            assert found[i, k] == (opening, balance)


def _tables(spark):
    hour = dt.timedelta(hours=1)
    cdr, n = [], 0
    for i in range(60):
        at = START + i * 41 * hour / 60
        late = (i % 7 == 0) * 20 * hour + (i % 13 == 0) * 9 * hour
        # Ids jump, so that they say nothing about positions.
        n += 1 + (i % 9 == 0) * 5_000_000
        cdr.append(cdr_row(n, un=str(100 + i % 3), type=7 if i % 4 else 1, duration=i % 4, tag2=("LOCAL", "MTS", "TOTAL")[i % 3 - i % 2],
                           bn=None if i == 11 else "89031234567" if i % 4 == 0 else "555", starttime=at, loaded_at=at + late + hour / 10))
        if i % 10 == 0:
            cdr.append(cdr_row(n, un="100", type=7, duration=9, tag2="LOCAL", starttime=at, loaded_at=at + 12 * hour))
    quotes = [quota(u, g, lim) for u, lim in (("100", 3), ("101", -1)) for g in ("TOTAL", "LOCAL", "MTS")]
    quotes += [quota("102", "TOTAL", 9), quota("102", "MTS", 1), quota("102", "MTS", 1)]
    topups = [(1, "100", "LOCAL", 4, START), (2, "101", "TOTAL", 5, START + 15 * hour), (3, "101", "TOTAL", 2, START + 15 * hour),
              (4, "100", "TOTAL", 8, START + 28 * hour), (5, "102", "MTS", 5, START), (6, "100", "TOTAL", -3, START),
              (7, "100", "TOTAL", None, START), (8, "999", "TOTAL", 3, START), (9, "100", "MTS", 7, START + 90 * hour)]
    added = spark.createDataFrame(topups, "topup_id long, un string, group_id string, units int, topped_up_at timestamp_ntz")
    return frames(spark, cdr=cdr, quotes=quotes).with_(quota_topups=added)


def _outcome(state, spark, t):
    rows = lambda table, initial: sorted(map(str, state.current(spark, table, initial).collect()))
    return rows("pool", t.pool), rows("quotes", t.quotes), list_published(state)
