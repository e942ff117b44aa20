"""Totals of any period from running totals.

A report request names an advertiser and an inclusive date range. Rows are
reduced once to one row per (advertiser, day, item) - targeting items, whole
lists, ads or the advertiser itself - and summed up day by day. A period's totals are then the running totals at its end less
those before its start: two lookups per item, however long the period is. All
sums are exact decimals, so the difference is exact as well.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.numbers import exact_values, parts_total, ratio_or_null, sum_exact
from leadlens.functions.text import strip_ws
from leadlens.operators.attribution import LIST_DIMENSIONS

ENTITY, COMBINATION, AD, ALL = "entity", "combination", "ad", "all"
KINDS = (ENTITY, COMBINATION, AD, ALL)
MEASURES = ("leads", "spend", "goals")
ITEM_KEYS = ("partner", "kind", "dimension", "item")
SUMS = ("row_count", *(f"{m}{part}" for m in MEASURES for part in ("", "_high", "_low")))


def _summed(items: DataFrame) -> DataFrame:
    """One row per (partner, date, dimension, item) from rows with an item `i` and exact values."""
    exact = [c for m in MEASURES for c in sum_exact([F.col(m), F.col(f"{m}_high"), F.col(f"{m}_low")], m)]
    return items.groupBy("partner", "date", "i.dimension", "i.item").agg(F.sum("row_count").alias("row_count"), *exact)


def _item(dimension: Column | str, item: Column) -> Column:
    return F.struct((F.lit(dimension) if isinstance(dimension, str) else dimension).alias("dimension"), item.alias("item"))


def _kind_items(rows: DataFrame, kind: str) -> DataFrame:
    if kind == ENTITY:
        # The same lists recur all day long: they are summed up before they are taken apart.
        pieces = F.transform(F.split("item", ",", -1), lambda piece: _item(F.col("dimension"), strip_ws(piece)))
        return _summed(_kind_items(rows, COMBINATION).select("partner", "date", *SUMS, F.explode(pieces).alias("i")).where("i.item != ''"))
    items = {
        COMBINATION: [_item(dimension, F.col(column)) for dimension, column in LIST_DIMENSIONS],
        AD: [_item("ad", F.col("ad"))],
        ALL: [_item("all", F.lit(""))],
    }[kind]
    # Values become decimals once per row, not once per item.
    exact = rows.select("partner", "date", F.lit(1).cast("long").alias("row_count"),
                        *[v for m in MEASURES for v in exact_values(m, m)], F.array(*items).alias("_items"))
    return _summed(exact.select("partner", "date", *SUMS, F.explode("_items").alias("i")))


def day_items(rows: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """One row per (partner, date, kind, dimension, item) with row count and exact sums.

    Empty list pieces are dropped from the 'entity' kind; whole lists and ads
    keep '' (a blank list is a combination of its own; blank ads count in
    totals). Each kind reads and sums only its own columns, so a filter on
    `kind` leaves out the work of the others.
    """
    parts = [_kind_items(rows, kind).select("partner", "date", F.lit(kind).alias("kind"), "dimension", "item", *SUMS)
             for kind in kinds]
    return reduce(DataFrame.unionByName, parts)


def running_items(days: DataFrame) -> DataFrame:
    """Per item and day, the totals up to and including that day, and the item's next day.

    An item has at most one row per calendar day, so no group grows with the data.
    """
    own = Window.partitionBy(*ITEM_KEYS).orderBy("date")
    up_to = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(*ITEM_KEYS, "date", F.lead("date").over(own).alias("next_date"),
                       *[F.sum(c).over(up_to).alias(c) for c in SUMS])


def totals_at(running: DataFrame, moments: DataFrame) -> DataFrame:
    """Running totals of every item at the dates asked for: rows (partner, at, item keys, sums).

    `moments` has (partner, at). Only advertisers asked for are looked up;
    items without rows up to a date have none for it.
    """
    asked = moments.groupBy("partner").agg(F.collect_set("at").alias("_dates"))  # calendar days, not requests
    valid = F.filter("_dates", lambda d: (d >= F.col("date")) & (F.col("next_date").isNull() | (d < F.col("next_date"))))
    found = running.join(asked, "partner").withColumn("_dates", valid).where(F.size("_dates") > 0)
    return found.select(*ITEM_KEYS, F.explode("_dates").alias("at"), *SUMS)


def between(running: DataFrame, spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact totals per key, item and span.

    `spans` has the keys, `partner`, `name` and the inclusive `start` and
    `end`. Items without rows in a span are not there.
    """
    edges = spans.select(*keys, "partner", "name", F.explode(F.array(
        F.struct(F.col("end").alias("at"), F.lit(True).alias("plus")),
        F.struct(F.date_sub("start", 1).alias("at"), F.lit(False).alias("plus")))).alias("_e")).select(
        *keys, "partner", "name", "_e.at", "_e.plus")
    found = edges.join(totals_at(running, edges.select("partner", "at")), ["partner", "at"])
    signed = [F.sum(F.when(F.col("plus"), F.col(c)).otherwise(-F.col(c))).alias(c) for c in SUMS]
    return found.groupBy(*keys, "name", "kind", "dimension", "item").agg(*signed).where("row_count > 0")


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests with both dates set and the end not before the start."""
    return requests.where("start_date <= end_date").select("request_id", "partner", "start_date", "end_date")


# A period: advertiser and inclusive date range. Requests that share one are answered once.
PERIOD_KEYS = ["_p_partner", "_p_start", "_p_end"]


def request_periods(requests: DataFrame) -> DataFrame:
    """Distinct periods of the valid requests."""
    return valid_requests(requests).select(
        F.col("partner").alias("_p_partner"), F.col("start_date").alias("_p_start"), F.col("end_date").alias("_p_end")
    ).distinct()


def attach_requests(per_period: DataFrame, requests: DataFrame) -> DataFrame:
    """Per-period results -> per-request results (request_id first, period keys dropped)."""
    req = valid_requests(requests).select(
        "request_id", F.col("partner").alias("_p_partner"), F.col("start_date").alias("_p_start"),
        F.col("end_date").alias("_p_end"),
    )
    out = req.join(per_period, PERIOD_KEYS)
    return out.select("request_id", *[c for c in per_period.columns if c not in PERIOD_KEYS])


def period_items(running: DataFrame, requests: DataFrame) -> DataFrame:
    """Totals per (period, kind, dimension, item) over the period's advertiser and days.

    Exact partner match (no trimming); unknown advertisers and empty periods
    give nothing. Requests sharing a period are computed once.
    """
    periods = request_periods(requests)
    spans = periods.select("*", F.col("_p_partner").alias("partner"), F.lit("period").alias("name"),
                           F.col("_p_start").alias("start"), F.col("_p_end").alias("end"))
    return between(running, spans, PERIOD_KEYS).select(
        *PERIOD_KEYS, "kind", "dimension", "item", "row_count", *[parts_total(m).alias(m) for m in MEASURES]
    ).withColumn("cost_per_lead", ratio_or_null("spend", "leads"))


def period_changes(running: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request and item: totals of the period and of the equally long one before it.

    Items with rows in either period are there, so new and gone ones are too.
    """
    req = valid_requests(requests)
    days = F.datediff("end_date", "start_date") + 1
    spans = req.select("request_id", "partner", F.explode(F.array(
        F.struct(F.lit("now").alias("name"), F.col("start_date").alias("start"), F.col("end_date").alias("end")),
        F.struct(F.lit("before").alias("name"), F.date_sub("start_date", days).alias("start"),
                 F.date_sub("start_date", 1).alias("end")))).alias("_s")).select("request_id", "partner", "_s.*")
    found = between(running, spans, ["request_id"])
    of = lambda m, name: F.coalesce(F.sum(F.when(F.col("name") == name, parts_total(m))), F.lit(0.0))  # one row each
    out = found.groupBy("request_id", "dimension", F.col("item").alias("entity")).agg(
        *[of(m, "now").alias(m) for m in MEASURES], *[of(m, "before").alias(f"previous_{m}") for m in MEASURES])
    return out.withColumns({
        "cost_per_lead": ratio_or_null("spend", "leads"),
        "previous_cost_per_lead": ratio_or_null("previous_spend", "previous_leads"),
        "leads_change": F.col("leads") - F.col("previous_leads")})
