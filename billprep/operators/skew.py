"""Partitioning helpers for hot keys, small dimensions and ordered ranks.

A bulk sender can own a large share of all records, so every record-grain
operation keyed by subscriber is written to spread one key over many tasks:

* ``salted_left_join`` finds the hot keys with one partial aggregate, then
  spreads their rows over ``salts`` partitions and replicates only the hot
  keys' dimension rows.
* ``in_order`` gives every row its position in a global order, from sampled
  ranges; running sums and ranks are then computed per range of positions and
  stitched with the ranges' totals, so no window holds more than one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billprep.session import new_run_dir

# ``monotonically_increasing_id`` counts rows below this bit and partitions above it.
_PARTITION_BITS = 33


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the
    DataFrame is returned as is and the planner picks a shuffled join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def position_ranges(place: Column, width: int) -> Column:
    """Index of the range of ``width`` positions that holds ``place``, counted from 1."""
    return F.floor((place - 1) / F.lit(width)).cast("long")


def hot_keys(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Keys holding at least ``fraction`` of the rows of ``df``.

    At most ``1 / fraction`` keys qualify, so the result has a proven size
    bound and may be broadcast.  The counts come from a partial aggregate, so
    only one row per key and task crosses the shuffle.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    total = counts.agg(F.sum("count")).scalar()
    return counts.where(F.col("count") >= total * F.lit(fraction)).select(key)


def salted_left_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                     salt_from: str, fraction: float, salts: int,
                     hot_source: DataFrame | None = None) -> DataFrame:
    """Left join ``big`` to ``small`` on ``big_key = small_key``, splitting hot keys.

    ``small`` must have at most one row per key.  Rows of a hot key on the big
    side get a salt in ``[0, salts)`` from a hash of ``salt_from``; the hot
    keys' rows on the small side are replicated once per salt.  Other keys
    keep salt 0 and are not replicated, so the small side grows by at most
    ``salts`` rows per hot key.  Rows without a key match nothing and are
    spread over all partitions.  Hot keys are counted in ``hot_source``
    (same key column name; by default ``big`` itself).
    """
    source = hot_source if hot_source is not None else big
    hot = F.broadcast(hot_keys(source, big_key, fraction).withColumn("__hot", F.lit(True)))
    big_s = (big.join(hot.withColumnRenamed(big_key, "__hk"), F.col(big_key) == F.col("__hk"), "left")
             .withColumn("__salt", F.when(F.col("__hot"), F.pmod(F.xxhash64(salt_from), F.lit(salts)).cast("int"))
                         .when(F.col(big_key).isNull(), F.hash(salt_from)).otherwise(F.lit(0)))
             .drop("__hk", "__hot"))
    small_s = (small.join(hot.withColumnRenamed(big_key, "__hk"), F.col(small_key) == F.col("__hk"), "left")
               .withColumn("__salt", F.explode(F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                                               .otherwise(F.array(F.lit(0)))))
               .drop("__hk", "__hot")
               .withColumnRenamed("__salt", "__ssalt"))
    cond = (F.col(big_key) == F.col(small_key)) & (F.col("__salt") == F.col("__ssalt"))
    return big_s.join(small_s, cond, "left").drop("__salt", "__ssalt")


def ranked(df: DataFrame, place_col: str, width: int, rank_col: str = "rank") -> DataFrame:
    """Number the rows from 1 in order of ``place_col``, positions among which others may be missing.

    Rows are counted per range of ``width`` positions, and a ``row_number`` inside
    each range is raised by the counts of the earlier ones: one number per range
    reaches the driver.  ``df`` should be a written table, as it is read twice.
    """
    part = position_ranges(F.col(place_col), width)
    before = _running_total(df.groupBy(part).count())
    within = Window.partitionBy(part).orderBy(place_col)
    return df.select("*", (F.get(F.lit(before), part.cast("int")) + F.row_number().over(within)).cast("long").alias(rank_col))


def _running_total(sizes: DataFrame) -> list[int]:
    """Rows before each part, from a table of part numbers and sizes."""
    known, before, total = dict(sizes.collect()), [], 0
    for part in range(max(known, default=0) + 1):
        before.append(total)
        total += known.get(part, 0)
    return before


def in_order(df: DataFrame, *by: str | Column, place_col: str = "place") -> DataFrame:
    """Write ``df`` sorted by ``by`` and return it with every row's 1-based position in that order.

    Spark samples the values to cut them into ranges of about equal size, sorts
    each range in its own task and counts it; the counts of earlier ranges are
    added to the position within a range.  Gaps between the values do not matter,
    and only one number per partition reaches the driver.  Rows that tie stand in
    any order.  The result is a written table, so positions stay as they are.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "in-order")
    (df.repartitionByRange(*by).sortWithinPartitions(*by)
     .select("*", F.monotonically_increasing_id().alias(place_col)).write.parquet(path))
    rows = spark.read.schema(T.StructType([*df.schema, T.StructField(place_col, T.LongType())])).parquet(path)
    part = F.shiftright(place_col, _PARTITION_BITS)
    before = _running_total(rows.groupBy(part.cast("int")).count())
    index = F.col(place_col).bitwiseAND((1 << _PARTITION_BITS) - 1)
    return rows.select(*df.columns, (F.get(F.lit(before), part.cast("int")) + index + 1).cast("long").alias(place_col))
