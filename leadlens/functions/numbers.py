"""Numeric expressions: measure parsing, clipping and division with explicit zero rules.

Spark runs with ANSI mode on, where ``x / 0`` raises. Every ratio in the
library goes through one of the helpers below so that the zero cases are
spelled out once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.functions.text import strip_ws

CLIP = 1e30

# Characters deleted from a measure before it is read as a number.
MEASURE_SYMBOLS = "₹$,_%"

# Lower-cased texts that mean "no value" in a measure cell; they read as 0.
NULL_TOKENS = ("", "nan", "none", "#div/0!", "#value!")

# A plain decimal number: optional sign, digits with an optional point (or a
# point with digits), optional exponent. Hex floats and suffixes such as '5f'
# are deliberately not numbers.
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# What most measure cells hold: digits with an optional point, nothing to strip or remove.
PLAIN_RE = r"^[+-]?[0-9]++(\.[0-9]*+)?\z"
INFINITY_RE = r"^[+-]?(inf|infinity)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c: Column | str, bound: float = CLIP) -> Column:
    """Clip a non-NaN value to [-bound, bound]; null stays null."""
    return F.least(F.greatest(_col(c), F.lit(-bound)), F.lit(bound))


def _read_number(s: Column) -> Column:
    """Value of an already stripped text that is a decimal or an infinity, else null."""
    low = F.lower(s)
    return (
        F.when(s.rlike(DECIMAL_RE), clip(s.try_cast("double")))
        .when(low.rlike(INFINITY_RE), F.when(s.startswith("-"), F.lit(-CLIP)).otherwise(F.lit(CLIP)))
    )


def clean_measure(raw: Column | str) -> Column:
    """Messy measure text -> double: symbols removed, junk and blanks 0, clipped. Never null."""
    text = _col(raw)
    s = strip_ws(F.translate(strip_ws(text), MEASURE_SYMBOLS, ""))
    return F.coalesce(F.when(text.rlike(PLAIN_RE), clip(text.try_cast("double"))).otherwise(_read_number(s)), F.lit(0.0))


def measure_is_junk(raw: Column | str) -> Column:
    """True when `clean_measure` turned a present, non-placeholder value into 0."""
    s = strip_ws(F.translate(strip_ws(raw), MEASURE_SYMBOLS, ""))
    return _col(raw).isNotNull() & ~F.lower(s).isin(*NULL_TOKENS) & _read_number(s).isNull()


def coerce_measure(raw: Column | str) -> Column:
    """Plain numeric reading of saved text (no symbol removal); failures 0, clipped."""
    return F.coalesce(_read_number(strip_ws(raw)), F.lit(0.0))


# Measures at or beyond this magnitude (mostly clipped junk such as '1e40') are
# summed exactly as decimals, so that +1e30 and -1e30 cancel regardless of
# row order instead of absorbing the ordinary values added between them.
EXACT_SUM_FROM = 1e15


def stable_sum(c: Column | str) -> Column:
    """Order-independent sum of a measure column (null when all values are null)."""
    x = _col(c)
    big = F.abs(x) >= F.lit(EXACT_SUM_FROM)
    small_sum = F.sum(F.when(~big, x))
    dec = F.when(big, x.try_cast("decimal(38,0)"))
    plain_big = F.sum(F.when(big, x))
    # Values beyond decimal(38,0), or a decimal overflow, fall back to a plain double sum.
    big_sum = F.when(F.count(F.when(big & dec.isNull(), 1)) > 0, plain_big).otherwise(
        F.coalesce(F.try_sum(dec).cast("double"), plain_big)
    )
    return F.when(
        F.count(x) > 0, F.coalesce(small_sum, F.lit(0.0)) + F.coalesce(big_sum, F.lit(0.0))
    )


def stable_avg(c: Column | str) -> Column:
    """Mean of a measure column using `stable_sum`."""
    return stable_sum(c) / F.count(_col(c))


def exact_values(c: Column | str, prefix: str) -> list[Column]:
    """A measure as decimals that add up without rounding.

    Values below 1e15 are in `<prefix>`. Larger ones are kept apart as whole
    multiples of 1e15 (`<prefix>_high`) and the rest (`<prefix>_low`), so that
    none swallows the others and no sum overflows. Columns that do not apply
    to a value are null.
    """
    x = _col(c)
    big = F.abs(x) >= F.lit(EXACT_SUM_FROM)
    high = F.when(big, F.floor(x / F.lit(EXACT_SUM_FROM)))
    return [
        F.when(~big, x).cast("decimal(27,12)").alias(prefix),
        high.cast("decimal(20,0)").alias(f"{prefix}_high"),
        (x - high.cast("double") * F.lit(EXACT_SUM_FROM)).cast("decimal(27,12)").alias(f"{prefix}_low"),
    ]


def sum_exact(values: list[Column], prefix: str) -> list[Column]:
    """Sums of `exact_values` columns, or of such sums; 0 where no value applies."""
    names = (prefix, f"{prefix}_high", f"{prefix}_low")
    return [F.coalesce(F.sum(v), F.lit(0).cast("decimal(30,0)" if name.endswith("_high") else "decimal(37,12)")).alias(name)
            for v, name in zip(values, names)]


def sum_parts(c: Column | str, prefix: str) -> list[Column]:
    """Exact sums of a measure that can be added up and subtracted later without rounding (see `exact_values`)."""
    return sum_exact(exact_values(c, prefix), prefix)


def extreme_total(prefix: str) -> Column:
    """Sum of the values from 1e15 up, from `sum_parts` columns."""
    return F.col(f"{prefix}_high").cast("double") * F.lit(EXACT_SUM_FROM) + F.col(f"{prefix}_low").cast("double")


def parts_total(prefix: str) -> Column:
    """Sum of all values, from `sum_parts` columns."""
    return F.col(prefix).cast("double") + extreme_total(prefix)


def finite_or_zero(c: Column | str) -> Column:
    """Null, NaN and +-infinity become 0; finite values are clipped."""
    x = _col(c)
    bad = x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(clip(x))


def ratio_or_null(num: Column | str, den: Column | str) -> Column:
    """num / den when den > 0, else null (cost per lead of a total)."""
    d = _col(den)
    return F.when(d > 0, _col(num) / d)


def extended_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den with IEEE-style zero rules: x/0 is +-infinity, 0/0 is null (undefined)."""
    n, d = _col(num), _col(den)
    inf = F.lit(float("inf"))
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d != 0, n / d)
        .when(n > 0, inf)
        .when(n < 0, -inf)
    )


def mean_of_extended(total: Column, count: Column, pos_inf: Column, neg_inf: Column) -> Column:
    """Mean of terms that may be infinite, from their partial aggregates.

    `total` sums the finite terms, `count` counts all defined terms and
    `pos_inf` / `neg_inf` count the infinite ones. No terms, or both signs of
    infinity, give null; one infinite term makes the mean infinite.
    """
    inf = F.lit(float("inf"))
    return (
        F.when((count == 0) | ((pos_inf > 0) & (neg_inf > 0)), F.lit(None).cast("double"))
        .when(pos_inf > 0, inf)
        .when(neg_inf > 0, -inf)
        .otherwise(total / count)
    )


def extended_mean_parts(term: Column, prefix: str) -> list[Column]:
    """Aggregate expressions feeding `mean_of_extended` for one term column."""
    inf = float("inf")
    return [
        F.sum(F.when(F.abs(term) != F.lit(inf), term)).alias(f"{prefix}_sum"),
        F.count(term).alias(f"{prefix}_n"),
        F.count(F.when(term == F.lit(inf), 1)).alias(f"{prefix}_pinf"),
        F.count(F.when(term == F.lit(-inf), 1)).alias(f"{prefix}_ninf"),
    ]


def extended_mean_from(prefix: str) -> Column:
    """`mean_of_extended` over the columns written by `extended_mean_parts`."""
    return mean_of_extended(
        F.coalesce(F.col(f"{prefix}_sum"), F.lit(0.0)),
        F.col(f"{prefix}_n"),
        F.col(f"{prefix}_pinf"),
        F.col(f"{prefix}_ninf"),
    )
