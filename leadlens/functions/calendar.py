"""Calendar and harmonic (Fourier) terms of a date column."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HARMONIC_PERIODS = (7, 14, 30)
HARMONIC_ORDERS = (0, 1, 2)


def calendar_columns(date: str = "date") -> list[Column]:
    """day, day_of_week (Monday 0), month, quarter, year, is_weekend (0/1) as ints."""
    d = F.col(date)
    dow = F.weekday(d)
    return [
        F.dayofmonth(d).cast("int").alias("day"),
        dow.cast("int").alias("day_of_week"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        F.when(dow >= 5, 1).otherwise(0).cast("int").alias("is_weekend"),
    ]


def harmonic_names() -> list[str]:
    return [f"{fn}_{p}_{h}" for p in HARMONIC_PERIODS for h in HARMONIC_ORDERS for fn in ("sin", "cos")]


def harmonic_columns(date: str = "date") -> list[Column]:
    """sin_p_h and cos_p_h of 2*pi*h*dayofyear/p; the phase restarts every 1 January."""
    doy = F.dayofyear(F.col(date)).cast("double")
    out = []
    for p in HARMONIC_PERIODS:
        for h in HARMONIC_ORDERS:
            angle = F.lit(2 * math.pi * h) * doy / F.lit(float(p))
            out.append(F.sin(angle).alias(f"sin_{p}_{h}"))
            out.append(F.cos(angle).alias(f"cos_{p}_{h}"))
    return out
