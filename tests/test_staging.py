"""Eligibility, enrichment and staging rules on small hand-made tables."""

import datetime as dt

import pytest

from billprep.config import DEFAULT_CONFIG
from billprep.operators.eligibility import eligible_cdrs, first_seen_versions
from billprep.operators.enrich import enrich_cdrs
from billprep.operators.pool import clean_pool, new_pool_rows, rows_per_slice
from helpers import AS_OF, cdr_row, frames, pool_row

LO = AS_OF - dt.timedelta(hours=24)


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def test_window_and_handlers(spark):
    cdr = [
        cdr_row(1, starttime=LO), cdr_row(2, starttime=AS_OF), cdr_row(3, handlerid=8, result=486),
        cdr_row(4, handlerid=8, result=None), cdr_row(5, handlerid=6), cdr_row(6, result=486),
        cdr_row(7, result=None), cdr_row(8, handlerid=None), cdr_row(9, handlerid=99), cdr_row(10, handlerid=17),
        cdr_row(11, handlerid=30),
    ]
    handlers = [(3, 1), (8, 1), (6, 0), (17, 1), (17, 1), (30, None), (30, 1)]
    t = frames(spark, cdr=cdr, handlers=handlers)
    assert _ids(eligible_cdrs(t.cdr, t.resourcehandlers, DEFAULT_CONFIG)) == [2, 3, 4, 10]


def test_first_eligible_version_wins(spark):
    t0 = AS_OF - dt.timedelta(hours=2)
    cdr = [
        cdr_row(1, duration=5, result=486, loaded_at=t0),
        cdr_row(1, duration=6, loaded_at=t0 + dt.timedelta(hours=1)),
        cdr_row(1, duration=7, loaded_at=t0 + dt.timedelta(hours=2)),
        cdr_row(2, loaded_at=t0), cdr_row(2, loaded_at=t0),
    ]
    t = frames(spark, cdr=cdr)
    got = {r["id"]: r["duration"] for r in eligible_cdrs(t.cdr, t.resourcehandlers).collect()}
    assert got == {1: 6, 2: 10}
    first = {r["id"]: r["duration"] for r in first_seen_versions(t.cdr).collect()}
    assert first == {1: 5, 2: 10}


def test_enrichment_directory_rules(spark):
    cdr = [
        cdr_row(1, un="100", dir=0, type=1), cdr_row(2, un="101", dir=0, type=1),
        cdr_row(3, un="102", dir=1, type=6, tag2="SVC"), cdr_row(4, un="103", dir=1, type=7, tag2="LOCAL"),
        cdr_row(5, un="104", dir=0, type=1), cdr_row(6, un="105", dir=1, type=1, duration=5, waitdur=9),
    ]
    directory = [("100", "100", "C77-1"), ("101", "900", "C05-2"), ("102", "900", "C01-3"),
                 ("103", "900", None), ("104", "1", "C01"), ("104", "2", "C02"), ("105", None, "C11-1")]
    t = frames(spark, cdr=cdr, directory=directory)
    rows = {r["id"]: r for r in enrich_cdrs(eligible_cdrs(t.cdr, t.resourcehandlers), t.un_data).collect()}
    assert (rows[1]["un"], rows[1]["bn"], rows[1]["region"]) == ("100", "100", "77")
    assert (rows[2]["un"], rows[2]["bn"], rows[2]["region"]) == ("900", "900:::101", "05")
    assert (rows[3]["un"], rows[3]["bn"], rows[3]["region"], rows[3]["tag"]) == ("102", "555", None, "SVC")
    assert (rows[4]["un"], rows[4]["bn"], rows[4]["region"], rows[4]["tag"]) == ("900", "555:::103", None, "LOCAL")
    assert (rows[5]["un"], rows[5]["bn"], rows[5]["region"]) == ("104", "555", None)
    assert (rows[6]["un"], rows[6]["bn"], rows[6]["region"], rows[6]["duration"]) == ("105", "555", "11", -4)
    assert rows[1]["tag"] is None


def test_hot_subscriber_is_salted_without_changing_results(spark):
    cdr = [cdr_row(i, un="999" if i % 3 else str(1000 + i), dir=i % 2) for i in range(1, 120)]
    directory = [("999", "7000001", "C50-1")] + [(str(1000 + i), str(1000 + i), "C10-1") for i in range(1, 120, 3)]
    t = frames(spark, cdr=cdr, directory=directory)
    cfg = DEFAULT_CONFIG.with_(hot_key_fraction=0.2, hot_key_salts=7)
    a = sorted(tuple(r) for r in enrich_cdrs(eligible_cdrs(t.cdr, t.resourcehandlers), t.un_data, cfg).collect())
    b = sorted(tuple(r) for r in enrich_cdrs(eligible_cdrs(t.cdr, t.resourcehandlers), t.un_data).collect())
    assert a == b and len(a) == 119
    assert {r[2] for r in a if r[0] % 3} == {"7000001"}


def test_second_merge_adds_nothing(spark):
    cdr = [cdr_row(i, starttime=AS_OF - dt.timedelta(minutes=37 * i)) for i in range(1, 30)]
    t = frames(spark, cdr=cdr, pool=[pool_row(3, type=1)])
    new = new_pool_rows(t.cdr, t.resourcehandlers, t.un_data, t.pool)
    assert 3 not in _ids(new) and len(_ids(new)) == 28
    again = new_pool_rows(t.cdr, t.resourcehandlers, t.un_data, t.pool.unionByName(new))
    assert again.count() == 0
    slices = rows_per_slice(spark, new, AS_OF, 24).orderBy("slice").collect()
    assert len(slices) == 24 and sum(r["new_rows"] for r in slices) == 28
    assert slices[0]["new_rows"] == 1 and slices[0]["slice_end"] == AS_OF


def test_retention_rules(spark):
    pool = [pool_row(1, exp=1, starttime=AS_OF - dt.timedelta(hours=33)),
            pool_row(2, exp=1, starttime=AS_OF - dt.timedelta(hours=32)),
            pool_row(3, exp=0, starttime=AS_OF - dt.timedelta(hours=100)),
            pool_row(4, exp=1, starttime=AS_OF + dt.timedelta(hours=100))]
    t = frames(spark, pool=pool)
    assert _ids(clean_pool(t.pool)) == [2, 3, 4]
    with pytest.raises(ValueError):
        clean_pool(t.pool, retention_hours=24)
