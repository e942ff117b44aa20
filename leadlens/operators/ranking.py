"""Top-k per group and positional numbering.

`top_n` is `row_number() <= n` over a window; Spark plans it with a
WindowGroupLimit on the map side, so each task keeps at most n rows per group
before the shuffle and a hot group costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.text import short_label
from leadlens.operators.sequence import HOT_ROWS, by_group_size
from leadlens.session import materialize


def top_n(df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first n rows of each key group in `order`, numbered 1..n in `rank_col`."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= n)


def rank_within(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Number all rows of each key group from 1 in `order`, as `rank`."""
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("int"))


def rank_by_leads(df: DataFrame, keys: list[str], item: str, n: int = 10) -> DataFrame:
    """Top n items per key by leads descending, ties to the smaller item text."""
    return top_n(df, keys, [F.col("leads").desc(), F.col(item).asc()], n)


def _dense_positions_by_range(df: DataFrame, keys: list[str], item: str) -> DataFrame:
    """0-based position of each row within its group in `item` order, for groups of any size.

    Rows are range-partitioned by (keys, item), so each partition holds a
    contiguous run of every group's order; rows are numbered inside their
    partition and the row counts of the group's earlier partitions are added.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *keys, item).withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy(*keys, "_pid").orderBy(item)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Rows and offsets must see the same partition boundaries, which are sampled: compute the rows once.
    rows = materialize(ranged.withColumn("_r", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(whole)))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.filter(F.col("_r") == 1).select(*keys, "_pid", "_n").withColumn(
        "_off", F.coalesce(F.sum("_n").over(before), F.lit(0))
    ).drop("_n")
    out = rows.join(pieces.hint("merge"), [*keys, "_pid"])
    return out.withColumn("idx", (F.col("_off") + F.col("_r") - 1).cast("int")).select(*df.columns, "idx")


def numbered_labels(df: DataFrame, keys: list[str], item: str = "combination", hot_rows: int = HOT_ROWS) -> DataFrame:
    """Number items of each key group from 0 in text order; label = '<idx>. <short label>'.

    Items must be distinct within a group. Groups up to `hot_rows` items use
    a window; larger ones are numbered by range partitioning, so no group is
    held by one task.
    """
    keys = list(keys)

    def plain(part: DataFrame) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(F.col(item).asc())
        return part.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))

    def big(part: DataFrame) -> DataFrame:
        return _dense_positions_by_range(part, keys, item)

    numbered = by_group_size(df, keys, plain, big, hot_rows)
    return numbered.withColumn("label", F.concat(F.col("idx").cast("string"), F.lit(". "), short_label(item)))
