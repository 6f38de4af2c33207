"""Read the CDR table from a relational database over JDBC, in parallel slices of start time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from billprep.schemas import CDR_SCHEMA
from billprep.sources.tables import conform


def read_cdr_jdbc(spark: SparkSession, url: str, table: str, lower: dt.datetime, upper: dt.datetime,
                  num_partitions: int, properties: dict | None = None) -> DataFrame:
    """The CDRs with ``lower < starttime <= upper`` from ``table`` at ``url``.

    Spark splits the range of ``starttime`` into ``num_partitions`` strides
    and reads them concurrently, one query per stride, the way the polling
    service split its look-back into hourly slices.  The window predicate is
    applied in the database.  The JDBC driver of the database must be on the
    classpath.
    """
    query = (f"(SELECT {', '.join(CDR_SCHEMA.fieldNames())} FROM {table} "
             f"WHERE starttime > TIMESTAMP '{lower:%Y-%m-%d %H:%M:%S}' "
             f"AND starttime <= TIMESTAMP '{upper:%Y-%m-%d %H:%M:%S}') cdr_window")
    df = (spark.read.format("jdbc").options(**(properties or {}))
          .option("url", url).option("dbtable", query)
          .option("partitionColumn", "starttime")
          .option("lowerBound", lower.strftime("%Y-%m-%d %H:%M:%S"))
          .option("upperBound", upper.strftime("%Y-%m-%d %H:%M:%S"))
          .option("numPartitions", num_partitions)
          .load())
    return conform(df, CDR_SCHEMA)
