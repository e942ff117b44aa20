"""Reference SQL (DuckDB dialect) for checking the Spark jobs.

The builders below state the cleaning and attribution rules a second time, in
plain SQL over the raw input tables, so that each job can be compared with an
independent formulation. `with_inputs(body)` prefixes a query body with the
shared CTEs: `cleaned` (cleaned campaign rows), `attributed` (list items) and
`entity_input` (list items plus ad rows).
"""

from __future__ import annotations

import re

from leadlens.functions.dates import ISO_DATE_RE, ISO_TIME_RE, US_RE
from leadlens.functions.numbers import DECIMAL_RE, INFINITY_RE
from leadlens.functions.text import WHITESPACE

WS = "'" + WHITESPACE.replace("'", "''") + "'"


def _strip(c: str) -> str:
    return f"trim({c}, {WS})"


def _full(pattern: str) -> str:
    return pattern.removeprefix("^").removesuffix("$")


def text_sql(c: str) -> str:
    s = _strip(c)
    return f"(CASE WHEN {s} IS NULL THEN '' WHEN {s} IN ('nan', 'None', 'NaN') THEN '' ELSE {s} END)"


def _number_sql(s: str) -> str:
    sign = f"(CASE WHEN {s} LIKE '-%' THEN -1e30 ELSE 1e30 END)"
    return (
        f"(CASE WHEN regexp_full_match({s}, '{_full(DECIMAL_RE)}') "
        f"THEN greatest(least(coalesce(try_cast({s} AS DOUBLE), {sign}), 1e30), -1e30) "
        f"WHEN regexp_full_match(lower({s}), '{_full(INFINITY_RE)}') THEN {sign} ELSE 0.0 END)"
    )


def measure_sql(c: str) -> str:
    s = _strip(f"translate({_strip(c)}, '₹$,_%', '')")
    return f"(CASE WHEN {c} IS NULL THEN 0.0 ELSE {_number_sql(s)} END)"


def coerce_sql(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL THEN 0.0 ELSE {_number_sql(_strip(c))} END)"


def date_sql(c: str) -> str:
    s = _strip(c)
    iso_d, iso_t, us = _full(ISO_DATE_RE), _full(ISO_TIME_RE), _full(US_RE)
    us_date = (
        f"try_cast(regexp_extract({s}, '([0-9]+)/([0-9]+)/([0-9]+)', 3) || '-' || "
        f"lpad(regexp_extract({s}, '([0-9]+)/([0-9]+)/([0-9]+)', 1), 2, '0') || '-' || "
        f"lpad(regexp_extract({s}, '([0-9]+)/([0-9]+)/([0-9]+)', 2), 2, '0') AS DATE)"
    )
    valid_time = f"regexp_full_match(substr({s}, 12), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
    return (
        f"(CASE WHEN regexp_full_match({s}, '{iso_d}') AND substr({s}, 1, 4) <> '0000' "
        f"THEN try_cast({s} AS DATE) "
        f"WHEN regexp_full_match({s}, '{iso_t}') AND substr({s}, 1, 4) <> '0000' AND {valid_time} "
        f"THEN try_cast(substr({s}, 1, 10) AS DATE) "
        f"WHEN regexp_full_match({s}, '{us}') AND right({s}, 4) <> '0000' THEN {us_date} END)"
    )


CLEANED_CTE = f"""
cleaned AS (
  SELECT * FROM (
    SELECT line_id, export_file, exported_at, line_no,
           {date_sql('date')} AS date,
           {text_sql('partner')} AS partner,
           {measure_sql('leads')} AS leads,
           {measure_sql('spend')} AS spend,
           {measure_sql('goals')} AS goals,
           {measure_sql('cost_per_lead')} AS reported_cost_per_lead,
           {measure_sql('impressions')} AS impressions,
           {text_sql('locations')} AS locations,
           {text_sql('primary_target')} AS primary_target,
           {text_sql('secondary_target')} AS secondary_target,
           {text_sql('ad')} AS ad
    FROM campaign_export) q
  WHERE date IS NOT NULL
)"""


def _pieces(dimension: str, column: str) -> str:
    return f"""
    SELECT line_id, date, partner, '{dimension}' AS dimension,
           CAST(unnest(range(1, len(string_split({column}, ',')) + 1)) AS INTEGER) AS position,
           unnest(string_split({column}, ',')) AS piece, leads, spend, goals
    FROM cleaned"""


ATTRIBUTED_CTE = f"""
attributed AS (
  SELECT line_id, date, partner, dimension, position, trim(piece, {WS}) AS entity, leads, spend, goals
  FROM ({_pieces('locations', 'locations')}
    UNION ALL {_pieces('primary', 'primary_target')}
    UNION ALL {_pieces('secondary', 'secondary_target')}) p
  WHERE trim(piece, {WS}) <> ''
),
entity_input AS (
  SELECT * FROM attributed
  UNION ALL
  SELECT line_id, date, partner, 'ad' AS dimension, CAST(1 AS INTEGER) AS position, ad AS entity, leads, spend, goals
  FROM cleaned WHERE ad <> ''
)"""


def exact_sum_sql(x: str) -> str:
    """Order-independent sum: magnitudes from 1e15 up are added exactly as decimals."""
    return (
        f"(CASE WHEN count({x}) > 0 THEN coalesce(sum(CASE WHEN abs({x}) < 1e15 THEN {x} END), 0) + "
        f"coalesce(CAST(sum(CASE WHEN abs({x}) >= 1e15 THEN CAST({x} AS DECIMAL(38,0)) END) AS DOUBLE), 0) END)"
    )


def expand_sums(body: str) -> str:
    """Replace every `exact_sum(expr)` (expr without parentheses) with `exact_sum_sql(expr)`."""
    return re.sub(r"exact_sum\(([^()]+)\)", lambda m: exact_sum_sql(m.group(1)), body)


def with_inputs(body: str) -> str:
    """Prefix a query body (which may start with its own WITH) with the shared CTEs."""
    return f"WITH {CLEANED_CTE},{ATTRIBUTED_CTE}\nSELECT * FROM (\n{expand_sums(body)}\n) result"


INF = "CAST('inf' AS DOUBLE)"


def ext_ratio_sql(n: str, d: str) -> str:
    """n / d with x/0 = +-infinity and 0/0 (or a null side) = null."""
    return (
        f"(CASE WHEN ({n}) IS NULL OR ({d}) IS NULL THEN NULL WHEN ({d}) <> 0 THEN ({n}) / ({d}) "
        f"WHEN ({n}) > 0 THEN {INF} WHEN ({n}) < 0 THEN -{INF} END)"
    )


def ext_mean_sql(x: str) -> str:
    """Mean that keeps infinities: null without terms or with both signs of infinity."""
    pinf = f"count(CASE WHEN {x} = {INF} THEN 1 END)"
    ninf = f"count(CASE WHEN {x} = -{INF} THEN 1 END)"
    return (
        f"(CASE WHEN count({x}) = 0 OR ({pinf} > 0 AND {ninf} > 0) THEN NULL "
        f"WHEN {pinf} > 0 THEN {INF} WHEN {ninf} > 0 THEN -{INF} "
        f"ELSE sum(CASE WHEN isfinite({x}) THEN {x} END) / count({x}) END)"
    )
