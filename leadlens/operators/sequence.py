"""Ordered per-group operations that never put a whole group into one task.

Trends, lags, rolling frames and backtests need each group's rows in order
(by default ``(date, line_id)``). A plain ``Window.partitionBy(partner)``
sends all of an advertiser's rows to one task, and one advertiser may hold a
large share of all lines. Instead:

Groups small enough for one task (see `HOT_ROWS`) simply use a window; the few
larger ones are found with a partial count and cut into buckets of about
`BUCKET_ROWS` rows. Where to cut follows from row counts per day and range of
line ids, so there are few cuts, they are broadcast, and every row finds its
bucket without a shuffle. The last `lookback` rows of each bucket are copied
into the next one, so any frame reaching back that far sees all of its rows
inside one bucket.

One balanced shuffle replaces a skewed one; no task holds more than a bucket
of any group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leadlens.session import materialize

DEFAULT_ORDER = ("date", "line_id")
# Width of a piece in line_id values: a piece holds at most this many lines of a group per day.
SPLIT_SPAN = 1 << 20
# Rows per window bucket.
BUCKET_ROWS = 1 << 20

# Groups with more rows than this take the split path; smaller groups fit one task.
HOT_ROWS = 1 << 20
# At most this many hot keys are collected and broadcast; beyond it every group takes the split path.
MAX_HOT_GROUPS = 10_000

SEQ = "_seq"

# Hot keys found per plan of the key columns. The answer only chooses between two paths that
# return the same rows, so a stale entry can cost balance but never change a result.
_HOT_MEMO: dict = {}
_HOT_MEMO_SIZE = 256


def hot_group_keys(df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_ROWS) -> tuple[DataFrame | None, bool]:
    """(small DataFrame of keys with more than `hot_rows` rows, too_many).

    Row counts per group are a partial aggregate. At most `MAX_HOT_GROUPS`
    keys are ever brought back, so what is broadcast has a fixed bound;
    `too_many` is true when there are more hot groups than that.
    """
    keys = list(keys)
    key_plan = df.select(*keys)
    memo_key = (key_plan.semanticHash(), tuple(keys), hot_rows)
    if memo_key not in _HOT_MEMO:
        hot = key_plan.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > hot_rows)
        found = hot.select(*keys).limit(MAX_HOT_GROUPS + 1).collect()
        if len(_HOT_MEMO) >= _HOT_MEMO_SIZE:
            _HOT_MEMO.pop(next(iter(_HOT_MEMO)))
        _HOT_MEMO[memo_key] = (found, key_plan.schema)
    found, schema = _HOT_MEMO[memo_key]
    if len(found) > MAX_HOT_GROUPS:
        return None, True
    if not found:
        return None, False
    return df.sparkSession.createDataFrame(found, schema), False


def by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    plain: Callable[[DataFrame], DataFrame],
    big: Callable[[DataFrame], DataFrame],
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Apply `plain` to groups of at most `hot_rows` rows and `big` to the larger ones."""
    hot, too_many = hot_group_keys(df, keys, hot_rows)
    if too_many:
        return big(df)
    if hot is None:
        return plain(df)
    flagged = df.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), list(keys), "left")
    cold = flagged.filter(F.col("_hot").isNull()).select(*df.columns)
    warm = flagged.filter(F.col("_hot")).select(*df.columns)
    return plain(cold).unionByName(big(warm))


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = DEFAULT_ORDER,
    split: str = "line_id",
    split_span: int = SPLIT_SPAN,
) -> DataFrame:
    """Add `_seq`, the 1-based position of each row within its `keys` group in `order`.

    `order[0]` is the coarse sort column and `split` (an integer column) the
    next one, so that ``(order[0], split // split_span)`` cuts each group into
    contiguous runs. Key and order columns must be non-null.
    """
    keys = list(keys)
    piece = [*keys, order[0], "_piece"]
    inner = list(order[1:]) or [split]
    w = Window.partitionBy(*piece).orderBy(*inner)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (
        df.withColumn("_piece", F.floor(F.col(split) / F.lit(split_span)))
        .withColumn("_r", F.row_number().over(w))
        .withColumn("_n", F.count(F.lit(1)).over(whole))
    )
    before = Window.partitionBy(*keys).orderBy(order[0], "_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        rows.filter(F.col("_r") == 1)
        .select(*piece, "_n")
        .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    # Piece tables grow with the data (up to one row per row for sparse groups):
    # never broadcast them. The rows are already partitioned by the piece keys.
    return (
        rows.join(pieces.hint("merge"), piece)
        .withColumn(SEQ, (F.col("_off") + F.col("_r")).cast("long"))
        .drop("_piece", "_r", "_n", "_off")
    )


def bucket_cuts(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = DEFAULT_ORDER,
    split: str = "line_id",
    split_span: int = SPLIT_SPAN,
    bucket_rows: int = BUCKET_ROWS,
    lookback: int = 1,
) -> DataFrame:
    """Where to cut each group: (keys, _cuts), one (day, piece, before) per bucket but the first.

    `before` counts the group's rows ahead of the cut. Buckets hold about
    `bucket_rows` rows, and never fewer than `lookback` unless it is the last.
    """
    keys = list(keys)
    sizes = df.groupBy(*keys, F.col(order[0]).alias("_day"), F.floor(F.col(split) / F.lit(split_span)).alias("_piece")).agg(
        F.count(F.lit(1)).alias("_n"))
    ahead = Window.partitionBy(*keys).orderBy("_day", "_piece").rowsBetween(Window.unboundedPreceding, -1)
    at = F.struct(F.col("_day").alias("day"), F.col("_piece").alias("piece"), F.col("_before").alias("before"))
    buckets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(ahead), F.lit(0))).groupBy(
        *keys, F.floor(F.col("_before") / F.lit(bucket_rows)).alias("_b")).agg(F.min(at).alias("_at"), F.sum("_n").alias("_n"))
    # A bucket too small to look back into stays with the one before it.
    return buckets.where((F.col("_b") > 0) & (F.col("_n") >= lookback)).groupBy(*keys).agg(
        F.sort_array(F.collect_list("_at")).alias("_cuts"))


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    lookback: int,
    then: Callable[[WindowSpec], dict[str, Column]] | None = None,
    order: Sequence[str] = DEFAULT_ORDER,
    split: str = "line_id",
    split_span: int = SPLIT_SPAN,
    keep_seq: bool = False,
    bucket_rows: int = BUCKET_ROWS,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Evaluate window columns that look back at most `lookback` rows within each group.

    `columns(w)` receives an ordered window over one group (or one bucket of
    a large group) and returns named column expressions (lags, bounded row
    frames). `then(w)` may add columns that look back at those; `lookback` is
    the reach of both together. The result has the input columns plus the new
    ones, one row per input row. Key and order columns must be non-null in
    groups of more than `hot_rows` rows.
    """
    if lookback >= bucket_rows:
        raise ValueError("lookback must be smaller than bucket_rows")
    keys, base = list(keys), df.columns

    def add(part: DataFrame, w: WindowSpec) -> DataFrame:
        for step in (columns, then):
            if step is not None:
                part = part.select("*", *[c.alias(n) for n, c in step(w).items()])
        return part

    hot, too_many = hot_group_keys(df, keys, hot_rows)
    if hot is None and not too_many:
        w = Window.partitionBy(*keys).orderBy(*order)
        return add(df.withColumn(SEQ, F.row_number().over(w).cast("long")) if keep_seq else df, w)
    large = df if too_many else df.join(F.broadcast(hot), keys, "left_semi")
    cuts = F.broadcast(materialize(bucket_cuts(large, keys, order, split, split_span, bucket_rows, lookback)))
    piece = F.floor(F.col(split) / F.lit(split_span))
    reached = F.filter("_cuts", lambda c: (c["day"] < F.col(order[0])) | ((c["day"] == F.col(order[0])) & (c["piece"] <= piece)))
    bucket = F.when(F.col("_cuts").isNull(), 0).otherwise(F.size(reached)).alias("_bucket")
    before = F.coalesce(F.get("_cuts", F.col("_bucket") - 1)["before"], F.lit(0)).alias("_before")

    def placed(how: str) -> DataFrame:
        found = df.join(cuts, keys, how).select(*base, "_cuts", bucket)
        return found.select(*base, "_bucket", before, F.coalesce(F.size("_cuts"), F.lit(0)).alias("_last"))

    tails = last_rows(placed("inner").where("_bucket < _last"), [*keys, "_bucket"], lookback, order)
    rows = placed("left").select(*base, "_bucket", "_before", F.lit(False).alias("_carry")).unionByName(
        tails.select(*base, (F.col("_bucket") + 1).alias("_bucket"), F.lit(0).cast("long").alias("_before"), F.lit(True).alias("_carry")))
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    if keep_seq:
        own = F.row_number().over(w) - F.when(F.col("_bucket") > 0, lookback).otherwise(0)
        rows = rows.withColumn(SEQ, (F.col("_before") + own).cast("long"))
    return add(rows, w).where(~F.col("_carry")).drop("_bucket", "_before", "_carry")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = DEFAULT_ORDER,
    split: str = "line_id",
    split_span: int = SPLIT_SPAN,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Add prev_<c>, the value of `c` in the preceding row of the group, for each column."""
    return with_lookback(df, keys, lambda w: {f"prev_{c}": F.lag(c, 1).over(w) for c in columns},
                         lookback=1, order=order, split=split, split_span=split_span, hot_rows=hot_rows)


def last_rows(df: DataFrame, keys: Sequence[str], n: int, order: Sequence[str] = DEFAULT_ORDER,
              position: str = "position") -> DataFrame:
    """The last n rows of each group in `order`; `position` = 1 for the last row.

    Planned as a WindowGroupLimit: every map task keeps at most n rows per
    group before the shuffle, so a hot group ships no more than a small one.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn(position, F.row_number().over(w).cast("int")).filter(F.col(position) <= n)
