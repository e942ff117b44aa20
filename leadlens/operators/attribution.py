"""Attribution: credit each row's full results to every item of its targeting lists.

A single Generate over the cleaned rows - one scan, no shuffle. Measures are
copied to each item, not divided, so a dimension's totals can exceed the
advertiser's; an item listed twice counts twice; case is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.text import strip_ws

# (dimension name, cleaned list column) for the comma-joined targeting lists.
LIST_DIMENSIONS = (("locations", "locations"), ("primary", "primary_target"), ("secondary", "secondary_target"))
AD_DIMENSION = "ad"

ATTRIBUTED_COLUMNS = ("line_id", "date", "partner", "dimension", "position", "entity", "leads", "spend", "goals")


def _list_items(dimension: str, column: str) -> Column:
    """Array of (dimension, 1-based position, stripped piece) for every comma piece of `column`."""
    return F.transform(
        F.split(F.col(column), ",", -1),
        lambda piece, i: F.struct(
            F.lit(dimension).alias("dimension"),
            (i + 1).cast("int").alias("position"),
            strip_ws(piece).alias("entity"),
        ),
    )


def _ad_item() -> Column:
    return F.array(F.struct(
        F.lit(AD_DIMENSION).alias("dimension"), F.lit(1).cast("int").alias("position"), F.col("ad").alias("entity")
    ))


def _explode_items(rows: DataFrame, items: Column, extra: tuple[str, ...]) -> DataFrame:
    carry = ["line_id", "date", "partner", "leads", "spend", "goals", *extra]
    return (
        rows.select(*carry, F.explode(items).alias("item"))
        .filter(F.col("item.entity") != "")
        .select("line_id", "date", "partner", "item.dimension", "item.position", "item.entity",
                "leads", "spend", "goals", *extra)
    )


def attribute_dimensions(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Long attributed table: one row per non-empty list piece of locations / primary / secondary."""
    items = F.flatten(F.array(*[_list_items(d, c) for d, c in LIST_DIMENSIONS]))
    return _explode_items(rows, items, extra)


def entity_rows(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Attributed rows plus one 'ad' row per cleaned row with a non-blank ad (position 1)."""
    items = F.flatten(F.array(*[_list_items(d, c) for d, c in LIST_DIMENSIONS], _ad_item()))
    return _explode_items(rows, items, extra)


def combination_rows(rows: DataFrame) -> DataFrame:
    """One row per (cleaned row, dimension) with the whole unsplit list text as `combination`."""
    items = F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(c).alias("combination")) for d, c in LIST_DIMENSIONS
    ])
    return rows.select("line_id", "date", "partner", "leads", "spend", "goals", F.inline(items))
