"""Work on groups of rows that may be of any size: split cells, group-wise Arrow tables, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.common import stored


def in_cells(rows: DataFrame, key: str, row_id: str, size: str | None, limit: int) -> DataFrame:
    """Place the rows of each key into cells of bounded size in which all its pairs of rows meet.

    A key whose rows add up to more than `limit` is cut into k parts, and cell
    (i, j) gets parts i and j, so every pair shares a cell and no task needs a
    whole hot group. Keys with a single row have no pairs and are dropped.
    Adds `cell_i`, `cell_j` and `part`.
    """
    amount = F.sum(F.col(size).cast("long")) if size else F.count(F.lit(1))
    totals = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), amount.alias("_amount")).where("_rows > 1")
    parts = F.ceil(F.col("_amount") / limit).cast("int")
    cut = rows.join(totals.select(key, F.greatest(parts, F.lit(1)).alias("_parts")), key)
    cut = cut.withColumn("part", F.pmod(F.xxhash64(row_id), F.col("_parts")).cast("int"))
    cut = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    cells = cut.withColumns({"cell_i": F.least("part", "_other"), "cell_j": F.greatest("part", "_other")})
    return cells.drop("_parts", "_other")


def by_cell(cells: DataFrame, key: str, row_id: str) -> DataFrame:
    """Bring the rows of each cell together, in order; wide columns are best joined just before this."""
    return cells.repartition(key, "cell_i", "cell_j").sortWithinPartitions(key, "cell_i", "cell_j", row_id)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows of one cell at a time, from batches sorted by the key columns."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        codes = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in keys], axis=1)
        cuts = [0, *(np.flatnonzero((codes[1:] != codes[:-1]).any(axis=1)) + 1).tolist(), len(codes)]
        for a, b in zip(cuts, cuts[1:]):
            now = tuple(codes[a])
            if held and now != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = now
    if held:
        yield pa.Table.from_batches(held)


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); the component is its smallest node.

    Each round every node joins its neighbour of lowest rank, edges and labels
    are rewritten to what is left, and the graph shrinks by a constant factor.
    Ranks are ids first, which settles stars at once, then fresh hashes, which
    keeps long chains short. Nothing is gathered on the driver.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        rank = (lambda c: F.col(c)) if not turn else (lambda c, t=turn: F.xxhash64(F.lit(t), F.col(c)))
        ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                                              F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("e"))
        best = ends.select("e.*").groupBy("u").agg(F.min(F.struct(rank("v").alias("r"), F.col("v"))).alias("m"))
        joins = stored(best.select("u", F.least(
            F.col("m"), F.struct(rank("u").alias("r"), F.col("u").alias("v")))["v"].alias("to")), "joins")
        to = lambda c: joins.select(F.col("u").alias(c), F.col("to").alias(f"{c}_to"))
        edges = stored(edges.join(to("a"), "a").join(to("b"), "b").select(
            F.col("a_to").alias("a"), F.col("b_to").alias("b")).where("a <> b").distinct(), "edges")
        labels = stored(labels.join(to("label"), "label", "left").select(
            "node", F.coalesce("label_to", "label").alias("label")), "labels")
        turn += 1
    least = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(least, "label").select("node", "component")
