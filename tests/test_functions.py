"""Scalar rules: endpoints, called-number rewrite, trunk prefix, quota owner, slices."""

import datetime as dt

from pyspark.sql import functions as F

from billprep.functions import columns as C


def _eval(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_endpoints(spark):
    logs = [("SRC|192.0.2.1,5060 DST|198.51.100.2,5061",), ("SRC|192.0.2.1,x",), ("no endpoints",), (None,),
            ("DST|10.0.0.1,1 SRC|10.0.0.2,2 DST|10.0.0.3,3",), ("src|1.1.1.1,5",), ("SRC| a b ,12",), ("",)]
    got = spark.createDataFrame(logs, "log string").select(
        C.endpoint_ip(F.col("log"), "src"), C.endpoint_port(F.col("log"), "src"),
        C.endpoint_ip(F.col("log"), "dst"), C.endpoint_port(F.col("log"), "dst")).collect()
    assert [tuple(r) for r in got] == [
        ("192.0.2.1", "5060", "198.51.100.2", "5061"),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, None, None),
        ("10.0.0.2", "2", "10.0.0.1", "1"),
        (None, None, None, None),
        (" a b ", "12", None, None),
        (None, None, None, None),
    ]




def test_strip_trunk_prefix(spark):
    rows = [("89031234567",), ("8121234567",), ("89031234567:::100",), ("8123:::4950000001",), ("",), (None,),
            ("79031234567",)]
    got = _eval(spark, rows, "bn string", C.strip_trunk_prefix(F.col("bn")))
    assert got == ["9031234567", "8121234567", "9031234567:::100", "8123:::4950000001", "", None, "79031234567"]


def test_quota_owner(spark):
    rows = [("900", "555:::100"), ("900", "555:::1:2"), ("900", "555:1"), ("900", None), (None, ":::7")]
    got = _eval(spark, rows, "un string, bn string", C.quota_owner(F.col("bn"), F.col("un")))
    assert got == ["100", "2", "900", "900", "7"]


def test_subscriber_resolution(spark):
    # (d_un, d_phone, type-agnostic dir, bn) -> (un, bn); the record's un is 100.
    cases = [
        (None, None, 0, "555", "100", "555"),
        ("100", "100", 0, "555", "100", "100"),
        ("900", "100", 0, "555", "900", "900:::100"),
        ("100", "100", 1, "555", "100", "555"),
        ("900", "100", 1, "555", "900", "555:::100"),
        ("900", "100", None, "555", "900", "555:::100"),
        ("900", "100", 1, None, "900", ":::100"),
    ]
    df = spark.createDataFrame([c[:4] for c in cases], "d_un string, d_phone string, dir smallint, bn string")
    got = df.select(C.resolved_un(F.col("d_un"), F.lit("100")),
                    C.resolved_bn(F.col("dir"), F.col("bn"), F.lit("100"), F.col("d_un"), F.col("d_phone"))).collect()
    assert [tuple(r) for r in got] == [c[4:] for c in cases]


def test_region(spark):
    rows = [("C77-1",), ("C7",), ("C",), (None,), (" C01-2",), ("c05-3",)]
    assert _eval(spark, rows, "contract string", C.region_of(F.col("contract"))) == ["77", "7", None, None, "C0", "05"]


def test_hour_slice_boundaries(spark):
    as_of = dt.datetime(2026, 4, 1)
    ts = [as_of, as_of - dt.timedelta(seconds=1), as_of - dt.timedelta(hours=1),
          as_of - dt.timedelta(hours=1, seconds=1), as_of + dt.timedelta(seconds=1)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp_ntz")
    got = [r[0] for r in df.select(C.hour_slice(F.col("ts"), F.lit(as_of).cast("timestamp_ntz"))).collect()]
    assert got == [0, 0, 1, 1, -1]


def test_export_line_null_and_numbers(spark):
    df = spark.createDataFrame([(10, None, 7, dt.datetime(2024, 1, 30, 23, 59, 1))],
                               "id long, sid string, type smallint, starttime timestamp_ntz")
    cols = {n: F.lit(None).cast("string") for n in C.EXPORT_FIELDS}
    cols.update({"id": F.col("id"), "sid": F.col("sid"), "type": F.col("type"), "starttime": F.col("starttime")})
    line = df.select(C.export_line(cols)).first()[0]
    assert line == "10;;;;;;7;20240130235901;;;;;;;;;;;"
    assert line.count(";") == 18
