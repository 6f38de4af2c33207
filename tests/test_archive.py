"""The archive of export files: what was exported comes back typed, and files are loaded once."""

import datetime as dt
import os

from billprep import jobs
from billprep.schemas import POOL_RECORD_COLUMNS
from billprep.session import new_run_dir
from billprep.sources.archive import ExportArchive

GOOD = "10;S10;100;Тариф ;555;1;1;20240229235901;-42;0;0;;3;; 7\n7;192.0.2.1;5060;;"
FIELDS = dict(zip(POOL_RECORD_COLUMNS, (10, "S10", "100", "Тариф ", "555", 1, 1, dt.datetime(2024, 2, 29, 23, 59, 1), -42, 0, 0, None,
                                        3, None, " 7\n7", "192.0.2.1", "5060", None, None)))
# Lines made up for the test: too many fields, none, a day that does not exist, numbers out of range or not plain.
BAD = [GOOD + ";", "", GOOD.replace("0229", "0230"), GOOD.replace("235901", "235960"), GOOD.replace(";1;1;", ";1;70000;"),
       GOOD.replace("-42", "4.2"), GOOD.replace("10;", " 10;", 1), GOOD.replace("-42", "+42")]


def _write(folder, name, lines, end="\r\n"):
    with open(f"{folder}/{name}", "wb") as f:
        f.write((end.join(lines) + end if lines else "").encode("cp1251"))


def test_lines_of_every_kind(spark):
    root = new_run_dir(spark, "test-archive").removeprefix("file:")
    folder = f"{root}/copy"
    os.makedirs(folder)
    _write(folder, "cdr_1_1.txt", [GOOD, *BAD, GOOD])
    _write(folder, "cdr_2_0.txt", [])
    archive = ExportArchive(f"{root}/archive")
    assert archive.lines(spark).count() == 0 and archive.load(spark, folder) == 2
    found = {r.line_no: r.asDict() for r in archive.lines(spark).collect()}
    assert [found[i + 1]["line"] for i in range(len(found))] == [GOOD, *BAD, GOOD]
    for i in (1, len(found)):
        assert found[i]["status"] == "ok" and {k: found[i][k] for k in FIELDS} == FIELDS
    for i in range(2, len(found)):
        assert found[i]["status"] == "bad" and not any(found[i][k] is not None for k in FIELDS)
    assert archive.lines(spark, "bad").count() == len(BAD)
    # A second load finds nothing new, a later file is added alone.
    assert archive.load(spark, folder) == 0
    _write(folder, "cdr_3_1.txt", [GOOD])
    assert archive.load(spark, folder) == 1
    assert archive.lines(spark).count() == len(found) + 1


def test_lines_of_a_file_read_in_pieces(spark):
    folder = new_run_dir(spark, "test-pieces").removeprefix("file:")
    os.makedirs(folder)
    _write(folder, "cdr_1_9.txt", [f"{i};x" for i in range(20_000)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    try:
        archive = ExportArchive(f"{folder}/archive")
        archive.load(spark, folder)
        assert archive.lines(spark).where("line != concat(line_no - 1, ';x')").count() == 0
        assert archive.lines(spark).count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_every_exported_line_comes_back(spark, sf001):
    exported = sorted(r.line for r in jobs.export_lines(spark, sf001).collect())
    found = jobs.load_export_archive(spark, sf001).collect()
    assert sorted(r.line for r in found) == [x.encode("cp1251", "replace").decode("cp1251") for x in exported]
    assert all((r.status == "ok") == (r.line.count(";") == 18) for r in found)
