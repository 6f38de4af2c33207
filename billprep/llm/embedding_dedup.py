"""Near-duplicate embeddings by an exact metric range join over pivot cells."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billprep.llm.common import components, join_groups, scratch
from billprep.llm.linked_groups import linked_groups

# Vectors of either side that one task compares.
BLOCK = 8192
# Distances are widened by this much, so that rounding never loses a pair at a cell's border.
SLACK = 1e-6


def unit_vectors(vectors: list, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length 1 in double precision, and which of the inputs have one."""
    out = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        if v is not None and None not in v:
            out[i, :len(v)] = v
    usable = np.isfinite(out).all(axis=1) & (out != 0).any(axis=1)
    out[~usable] = 0
    out /= np.maximum(np.abs(out).max(axis=1, initial=0), np.finfo(float).tiny)[:, None]
    return out / np.maximum(np.sqrt((out * out).sum(axis=1)), np.finfo(float).tiny)[:, None], usable


def _units(df: DataFrame, size: int) -> DataFrame:
    def run(batches):
        for b in batches:
            unit, usable = unit_vectors(b.column(1).to_pylist(), size)
            data = [u.tobytes() if ok else None for u, ok in zip(unit, usable)]
            keys = [xxhash.xxh3_128_digest(d) if d else None for d in data]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(keys, pa.binary()), pa.array(data, pa.binary())],
                                             ["id", "key", "unit"])

    return df.mapInArrow(run, "id long, key binary, unit binary")


def _matrix(column, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, size)


def _cells(classes: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """Each vector in the cell of its nearest pivot, and in every earlier cell that may hold a partner.

    A partner within ``radius`` has its own nearest pivot, so by the triangle
    inequality the vector lies within ``radius`` of the plane halfway between
    the two pivots.  Only the later of two cells sends copies.
    """
    apart = np.maximum(np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0)), SLACK)

    def run(batches):
        for b in batches:
            near = _matrix(b.column(3), pivots.shape[1]) @ pivots.T
            home = near.argmax(axis=1)
            beyond = (near[np.arange(len(near)), home][:, None] - near) / apart[home]
            meets = (beyond <= radius + SLACK) & (np.arange(len(pivots)) <= home[:, None])
            row, cell = np.nonzero(meets)
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell.astype(np.int32)), pa.array(cell == home[row]), *(b.column(k).take(at) for k in range(4))],
                ["cell", "home", "key", "id", "n", "unit"])

    return classes.select("key", "id", "n", "unit").mapInArrow(
        run, "cell int, home boolean, key binary, id long, n long, unit binary")


def _compare(size: int, cosine: float):
    """Compare one block of a cell's own vectors with one block of all that meet there."""

    def run(table):
        own = table.column("side").to_numpy() == 0
        a, b = table.filter(pa.array(own)), table.filter(pa.array(~own))
        ids_a, ids_b = a.column("id").to_numpy(), b.column("id").to_numpy()
        n_a, n_b = a.column("n").to_numpy(), b.column("n").to_numpy()
        ids = np.unique(np.concatenate((ids_a, ids_b)))
        at_a, at_b = np.searchsorted(ids, ids_a), np.searchsorted(ids, ids_b)
        visitor = ~b.column("home").to_numpy()
        x, y = _matrix(a.column("unit"), size), _matrix(b.column("unit"), size)
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for k in range(0, len(x), 512):
            i, j = np.nonzero(x[k:k + 512] @ y.T >= cosine)
            i += k
            once = visitor[j] | (ids_a[i] < ids_b[j])  # both orders of two own vectors meet
            i, j = i[once], j[once]
            np.add.at(links, at_a[i], n_b[j])
            np.add.at(links, at_b[j], n_a[i])
            label = components(at_a[i], at_b[j], len(ids), label)
        found = links > 0
        return pa.table({"id": ids[found], "links": links[found], "root": ids[label[found]]})

    return run


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     cosine: float = 0.95, cell_size: int = 4000) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` of every row.

    Vectors are linked where their cosine is ``cosine`` or more.  Equal
    vectors are compared once and counted as often as they occur.  Null, zero
    and empty vectors and those with null or non-finite components link with
    nothing; a vector shorter than others counts as if zeros followed.  Rows
    that repeat an id are one node in several rows; a null id takes part but
    never names a group.  Other columns are not read.
    """
    keep = scratch(vectors.sparkSession, "embeddings")
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
    size = max(1, source.agg(F.max(F.size("v"))).first()[0] or 1)
    rows = keep(_units(source, size), "units")
    classes = keep(rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("n"), F.first("unit").alias("unit")), "classes")
    named = classes.where("id IS NOT NULL")
    n_cells = min(1024, max(8, named.count() // cell_size))
    pivots = [np.frombuffer(r.unit) for r in named.orderBy(F.xxhash64("key"), "key").limit(n_cells).select("unit").collect()]
    if pivots:
        cells = keep(_cells(named, np.stack(pivots), float(np.sqrt(2 - 2 * cosine))), "cells")
        blocks = F.broadcast(cells.groupBy("cell").agg(
            F.ceil(F.sum(F.col("home").cast("int")) / BLOCK).alias("own"), F.ceil(F.count("*") / BLOCK).alias("all")))
        placed = cells.join(blocks, "cell")
        spread = lambda n: F.pmod(F.xxhash64("key"), F.col(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))
        own = placed.where("home").select("cell", "home", "id", "n", "unit", F.lit(0).alias("side"),
                                          spread("own").alias("a"), every("all").alias("b"))
        met = placed.where("own > 0").select("cell", "home", "id", "n", "unit", F.lit(1).alias("side"),
                                             every("own").alias("a"), spread("all").alias("b"))
        found = keep(own.unionByName(met).groupBy("cell", "a", "b").applyInArrow(
            _compare(size, cosine), "id long, links long, root long"), "links")
        groups = linked_groups(found, "id", "root").withColumnRenamed("node", "id")
        counts = found.groupBy("id").agg(F.sum("links").alias("links"))
        classes = classes.join(counts, "id", "left").join(groups, "id", "left")
    else:
        classes = classes.select("*", F.lit(0).alias("links"), F.col("id").alias("component"))
    known = keep(classes.select("key", "n", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).cast("long").alias("n_links"),
                                F.coalesce("component", "id").alias("component_id")), "groups")
    linked = join_groups(rows.where("key IS NOT NULL").select("id", "key"), known, "key", "n")
    alone = rows.where("key IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.select("id", "n_links", "component_id").unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
