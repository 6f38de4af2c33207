"""Ingest raw CDR files with the declared schema, quarantining unparsable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billprep.schemas import CDR_COLUMNS, CDR_SCHEMA

REQUIRED = ("id", "starttime", "loaded_at")


def read_raw_cdr(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read raw CDR files.  Text formats are read as strings and typed by ``typed_cdr``."""
    reader = spark.read.options(**(options or {}))
    if fmt == "parquet":
        return reader.parquet(path)
    string_schema = T.StructType([T.StructField(c, T.StringType()) for c in CDR_COLUMNS])
    return reader.schema(string_schema).format(fmt).load(path)


def typed_cdr(raw: DataFrame) -> DataFrame:
    """Cast every column to its declared type and flag rows that cannot be used.

    Empty strings become NULL; text is otherwise kept as is.  ``status`` is
    ``quarantine`` when a required column (id, starttime, loaded_at) is NULL
    or a non-NULL value does not cast; ``reason`` names the failing columns.
    """
    cols, problems = [], []
    for field in CDR_SCHEMA.fields:
        src = F.col(field.name)
        if isinstance(raw.schema[field.name].dataType, T.StringType):
            src = F.nullif(src, F.lit(""))
        typed = src if raw.schema[field.name].dataType == field.dataType else F.try_cast(src, field.dataType)
        cols.append(typed.alias(field.name))
        bad_cast = src.isNotNull() & typed.isNull()
        problems.append(F.when(bad_cast, F.lit(f"bad_{field.name}")))
        if field.name in REQUIRED:
            problems.append(F.when(src.isNull(), F.lit(f"null_{field.name}")))
    reason = F.array_join(F.array_compact(F.array(*problems)), ",")
    df = raw.select(*cols, reason.alias("reason"))
    status = F.when(F.col("reason") == "", "ok").otherwise("quarantine")
    return df.withColumn("status", status).withColumn("reason", F.nullif(F.col("reason"), F.lit("")))


def ingest_cdr(raw: DataFrame, staging_path: str, quarantine_path: str) -> DataFrame:
    """Write ok rows partitioned by start date and quarantined rows with their reason.

    Returns the typed rows with ``status`` (read back from what was written).
    The typed frame is written once and both outputs are split from it.
    """
    typed = typed_cdr(raw)
    all_path = f"{staging_path}/_typed"
    typed.write.parquet(all_path)
    t = raw.sparkSession.read.parquet(all_path)
    (t.where(F.col("status") == "ok").drop("status", "reason")
     .withColumn("start_date", F.to_date("starttime"))
     .write.partitionBy("start_date").parquet(f"{staging_path}/cdr"))
    t.where(F.col("status") == "quarantine").write.parquet(quarantine_path)
    return t.select(*CDR_COLUMNS, "status")


# Reference SQL (DuckDB) of ingesting the typed cdr table.
INGEST_CDR_FILES_SQL = """
SELECT id, nullif(sid, '') AS sid, nullif(un, '') AS un, nullif(an, '') AS an, nullif(bn, '') AS bn, dir, type,
  starttime, duration, waitdur, ivrdur, recdur, subtype, handlerid, nullif(tag2, '') AS tag2, result,
  nullif(log, '') AS log, loaded_at,
  CASE WHEN id IS NULL OR starttime IS NULL OR loaded_at IS NULL THEN 'quarantine' ELSE 'ok' END AS status
FROM cdr
"""
