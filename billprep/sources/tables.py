"""Read the billing tables from a folder of Parquet tables.

Each table is read with column pruning left to Catalyst: the reader only
casts to the declared types, so filters on ``starttime`` or ``id`` still reach
the Parquet scan as pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billprep.schemas import TABLE_SCHEMAS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types.

    Casting is a no-op when the stored type already matches, which keeps the
    scan's pushed filters intact.  Decimal ids and durations are accepted and
    cast to integers.
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    schema = TABLE_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


@dataclass(frozen=True)
class BillingTables:
    """The five inputs of a billing cycle as DataFrames, and outside quota top-ups where there are any."""

    cdr: DataFrame
    resourcehandlers: DataFrame
    un_data: DataFrame
    quotes: DataFrame
    pool: DataFrame
    quota_topups: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "BillingTables":
        return cls(**{n: read_table(spark, data_dir, n) for n in TABLE_SCHEMAS})

    def with_(self, **changes) -> "BillingTables":
        return replace(self, **changes)
