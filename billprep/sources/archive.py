"""Archived export files read back into a typed table.

The pool forgets exported records after a day or two; the archive copies of the
export files are what remains of them.  They are Windows-1251 text in which only
CRLF ends a line, without header, quoting or escaping.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billprep.operators.export_files import LINE_END, decoded
from billprep.schemas import POOL_SCHEMA
from billprep.sources import files
from billprep.streaming.ledger import EpochLedger

FIELDS = [f for f in POOL_SCHEMA if f.name != "exp"]
LINES = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                      T.StructField("status", T.StringType()), T.StructField("line", T.StringType()), *FIELDS])


def read_export_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``file_name, line_no, line`` of every line, numbered from 1 within its file.

    Large files are read in several pieces; a piece's place in the file and the
    order within the piece give the line's number.  One file's lines are numbered
    by one task, and a file holds one export batch.
    """
    lines = spark.read.option("lineSep", LINE_END).text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("piece"), F.monotonically_increasing_id().alias("at"),
        decoded(F.col("value")).alias("line"))
    in_file = Window.partitionBy("path").orderBy("piece", "at")
    return lines.select("file_name", F.row_number().over(in_file).cast("long").alias("line_no"), "line")


def _value(text: Column, kind: T.DataType) -> Column:
    """The field as its column's type; NULL if it is empty or does not fit."""
    if isinstance(kind, T.StringType):
        return F.nullif(text, F.lit(""))
    if isinstance(kind, T.TimestampNTZType):
        part = lambda start, length: F.substring(text, start, length).try_cast("int")
        at = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2).cast("decimal(16,6)"))
        return F.when(text.rlike(r"^[0-9]{14}\z") & (part(13, 2) < 60), at)
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast(kind))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Split lines into the 19 export fields.

    ``status`` is ``ok`` where there are exactly 19 fields and each is empty or fits
    its type, else ``bad``; a bad line has no fields.  An empty field is NULL.
    """
    text = F.split("line", ";", -1)
    split = lines.select("*", text.alias("__text"))
    at = lambda i: F.get("__text", F.lit(i))
    typed = split.select("*", *[_value(at(i), f.dataType).alias(f.name) for i, f in enumerate(FIELDS)])
    fits = F.size("__text") == len(FIELDS)
    for i, f in enumerate(FIELDS):
        fits = fits & ((at(i) == "") | F.col(f.name).isNotNull())
    typed = typed.withColumn("__ok", F.coalesce(fits, F.lit(False)))
    return typed.select("file_name", "line_no", F.when(F.col("__ok"), "ok").otherwise("bad").alias("status"), "line",
                        *[F.when(F.col("__ok"), F.col(f.name)).alias(f.name) for f in FIELDS])


@dataclass(frozen=True)
class ExportArchive:
    """A typed table of archived export lines below ``root``, loaded file by file.

    Every load writes its lines, partitioned by start date, its bad lines and the
    names of its files, and commits them together.  A load that was interrupted
    leaves nothing, and a file that was loaded once is skipped.
    """

    root: str

    @property
    def _ledger(self) -> EpochLedger:
        return EpochLedger(self.root)

    def loaded(self, spark: SparkSession) -> DataFrame:
        """Names of the files loaded so far."""
        return self._ledger.read(spark, "files", T.StructType([T.StructField("file_name", T.StringType())])).select("file_name")

    def load(self, spark: SparkSession, folder: str) -> int:
        """Load the files of ``folder`` that are new, and return their number.

        Only names pass through the driver.
        """
        names = spark.createDataFrame([(n,) for n in files.names(folder) if n.endswith(".txt")], "file_name string")
        new = [r.file_name for r in names.join(self.loaded(spark), "file_name", "left_anti").collect()]
        if not new:
            return 0
        load = len(self._ledger.committed_epochs())
        at = lambda table: f"{self.root}/{table}/epoch={load}"
        typed = typed_lines(read_export_lines(spark, [f"{folder}/{n}" for n in new]))
        # Written once with both kinds of lines, so that the files are read and typed once.
        typed.withColumn("start_date", F.to_date("starttime")).write.mode("overwrite").partitionBy(
            "status", "start_date").parquet(at("lines"))
        spark.createDataFrame([(n,) for n in new], "file_name string").write.mode("overwrite").parquet(at("files"))
        self._ledger.commit(load)
        return len(new)

    def lines(self, spark: SparkSession, status: str | None = None) -> DataFrame:
        """All loaded lines, or those with one ``status``: the other kind is not read then."""
        out = spark.createDataFrame([], LINES)
        for load in self._ledger.committed_epochs():
            found = spark.read.schema(LINES).parquet(f"{self.root}/lines/epoch={load}")
            out = out.unionByName(found.select(*LINES.fieldNames()))
        return out if status is None else out.where(F.col("status") == status)
