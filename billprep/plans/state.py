"""Durable state of the billing cycle in a shared folder.

Parquet tables cannot be updated in place, so every cycle writes its outputs
into a fresh attempt folder and then commits by writing one small JSON
record, last.  A record names everything that makes up the state after it, so
readers need only the latest one: an attempt without a commit record is
ignored and a restart redoes it from the same opening state.  Layout below
``root``::

    cycles/<cycle_id>/<attempt>/   staged rows, rated records, lines, balances, ...
    commits/<seq>-<cycle_id>.json  one record per committed cycle
    out/, out/copy/                published export files

The pool is never rewritten to mark rows.  It is a list of parts, to which
staging appends; the rated records of every export name the ids it exported;
and retention is a point in time before which exported rows no longer count.
Cleaning cycles write the rows that are left as one part from time to time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billprep.operators.eligibility import ts_lit
from billprep.sources import files

# Stands for the table that the state started from.
INITIAL = "@initial"
# What a record takes over from the one before where it says nothing else.
CARRIED = {"pool": [INITIAL], "exported": [], "cutoff": None, "quotes": None, "topups": [], "recovered": [],
           "last_export": None}


@dataclass(frozen=True)
class BillingState:
    """A folder holding the pool and quota history of one billing system."""

    root: str

    @property
    def out_dir(self) -> str:
        return f"{self.root}/out"

    def new_attempt(self, cycle_id: str) -> str:
        return f"{self.root}/cycles/{cycle_id}/attempt-{uuid.uuid4().hex[:12]}"

    def _names(self) -> list[str]:
        return [n for n in files.names(f"{self.root}/commits") if n.endswith(".json")]

    def _read(self, names: list[str]) -> list[dict]:
        return [json.loads(files.read_text(f"{self.root}/commits/{n}")) for n in names]

    def commits(self) -> list[dict]:
        """All committed cycle records in commit order."""
        return self._read(self._names())

    def committed(self, cycle_id: str) -> list[dict]:
        """The records of one cycle; its steps may have been committed one by one."""
        return self._read([n for n in self._names() if n.split("-", 1)[1] == f"{cycle_id}.json"])

    def latest(self) -> dict:
        """The newest record, or that of a state without any."""
        return (self._read(self._names()[-1:]) or [dict(CARRIED)])[0]

    def commit(self, record: dict) -> dict:
        """Write the commit record, complete or not at all."""
        before = self.latest()
        record = {k: before.get(k, v) for k, v in CARRIED.items()} | record
        if isinstance(record["pool"], str):
            record["pool"] = [record["pool"]]
        files.write_text(f"{self.root}/commits/{len(self._names()):08d}-{record['cycle_id']}.json",
                         json.dumps(record, sort_keys=True))
        return record

    def current(self, spark: SparkSession, table: str, initial: DataFrame) -> DataFrame:
        """The ``pool`` or the ``quotes`` after the latest commit; ``initial`` is the table the state started from."""
        return self.frame(spark, table, self.latest(), initial)

    @staticmethod
    def frame(spark: SparkSession, table: str, record: dict, initial: DataFrame) -> DataFrame:
        """The rows of ``pool`` or ``quotes`` as one record leaves them."""
        read = lambda path: spark.read.schema(initial.schema).parquet(path)
        if table == "quotes":
            return read(record["quotes"]) if record["quotes"] else initial
        pool = pool_parts(record["pool"], read, initial)
        if record["exported"]:
            ids = exported_ids(spark, record["exported"]).withColumn("__exported", F.lit(True))
            exp = F.when(F.col("__exported"), 1).otherwise(F.col("exp")).cast("int").alias("exp")
            pool = pool.join(ids, "id", "left").select(*[exp if c == "exp" else c for c in initial.columns])
        if record["cutoff"]:
            pool = pool.where(~((F.col("exp") == 1) & (F.col("starttime") < ts_lit(dt.datetime.fromisoformat(record["cutoff"])))))
        return pool


def pool_parts(parts: list[str], read, initial: DataFrame) -> DataFrame:
    """The parts of a pool one below the other."""
    written = [p for p in parts if p != INITIAL]
    frames = ([initial] if INITIAL in parts else []) + [read(p).select(*initial.columns) for p in written]
    out = frames[0] if frames else initial.where("false")
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def exported_ids(spark: SparkSession, records: list[str]) -> DataFrame:
    """Ids that exports have sent out: those of their rated records that had no reason to stay."""
    return spark.read.schema("id long, reason string").parquet(*records).where("reason IS NULL").select("id").distinct()
