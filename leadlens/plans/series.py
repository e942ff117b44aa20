"""Per-row features and ordered per-advertiser analytics.

Order is always (date, line_id) within an advertiser; frames and lags count
rows, not days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.calendar import calendar_columns, harmonic_columns, harmonic_names
from leadlens.operators import scoring, timeseries
from leadlens.operators.sequence import last_rows
from leadlens.plans.common import cleaned_rows
from leadlens.plans.reference_sql import ext_mean_sql, ext_ratio_sql, with_inputs

W_PARTNER = "WINDOW w AS (PARTITION BY partner ORDER BY date, line_id)"


def measure_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean row-to-row percentage change of leads, spend and goals per advertiser (infinity kept)."""
    return timeseries.measure_trends(cleaned_rows(spark, base_dir))


def trend_sql_body(source: str, keys: str, window: str) -> str:
    lags = ", ".join(f"{m}, lag({m}) OVER w AS p_{m}" for m in ("leads", "spend", "goals"))
    steps = ", ".join(f"{ext_ratio_sql(m, 'p_' + m)} - 1 AS s_{m}" for m in ("leads", "spend", "goals"))
    means = ", ".join(f"100 * {ext_mean_sql('s_' + m)} AS {m}_trend" for m in ("leads", "spend", "goals"))
    return f"""
SELECT {keys}, {means} FROM (
  SELECT {keys}, {steps} FROM (SELECT {keys}, {lags} FROM {source} {window}) l) s
GROUP BY {keys}
"""


MEASURE_TRENDS_SQL = with_inputs(trend_sql_body("cleaned", "partner", W_PARTNER))


def rolling_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.rolling_features(cleaned_rows(spark, base_dir).select("line_id", "partner", "date", "leads", "spend", "goals"))


def _rolling(prefixes: tuple[str, ...]):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        cols = [f"{p}_{n}" for p in prefixes for n in timeseries.ROLLING_WINDOWS]
        return rolling_features(spark, base_dir).select("line_id", "partner", *cols)
    return job


rolling_lead_mean = _rolling(("leads_ma",))
rolling_lead_mean.__doc__ = "Trailing mean of leads over the last 3, 7, 14 and 30 rows; 0 until the frame is full."
rolling_lead_stddev = _rolling(("leads_std",))
rolling_lead_stddev.__doc__ = "Trailing sample deviation of leads over the last 3, 7, 14 and 30 rows; 0 until full."
rolling_cost_per_lead = _rolling(("cost_per_lead_ma",))
rolling_cost_per_lead.__doc__ = "Trailing mean of row-level cost per lead; 0 until full or when a frame row has no leads."
rolling_goal_rate = _rolling(("goal_rate_ma",))
rolling_goal_rate.__doc__ = "Trailing mean of row-level goals per lead; 0 until full or when a frame row has no leads."


def _rolling_exprs(kind: str) -> list[str]:
    parts = []
    for n in timeseries.ROLLING_WINDOWS:
        frame = f"(PARTITION BY partner ORDER BY date, line_id ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
        full = f"count(*) OVER {frame} = {n}"
        if kind == "leads_ma":
            parts.append(f"CASE WHEN {full} THEN avg(leads) OVER {frame} ELSE 0 END AS leads_ma_{n}")
        elif kind == "leads_std":
            parts.append(f"CASE WHEN {full} THEN stddev_samp(leads) OVER {frame} ELSE 0 END AS leads_std_{n}")
        else:
            num = "spend" if kind == "cost_per_lead_ma" else "goals"
            r = f"(CASE WHEN leads <> 0 THEN {num} / leads END)"
            parts.append(
                f"CASE WHEN {full} AND count({r}) OVER {frame} = {n} THEN avg({r}) OVER {frame} ELSE 0 END AS {kind}_{n}"
            )
    return parts


def _rolling_sql(kind: str) -> str:
    return with_inputs(f"SELECT line_id, partner, {', '.join(_rolling_exprs(kind))} FROM cleaned")


ROLLING_LEAD_MEAN_SQL = _rolling_sql("leads_ma")
ROLLING_LEAD_STDDEV_SQL = _rolling_sql("leads_std")
ROLLING_COST_PER_LEAD_SQL = _rolling_sql("cost_per_lead_ma")
ROLLING_GOAL_RATE_SQL = _rolling_sql("goal_rate_ma")


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day, weekday (Monday 0), month, quarter, year and weekend flag of each cleaned row."""
    return cleaned_rows(spark, base_dir).select("line_id", *calendar_columns())


CALENDAR_FEATURES_SQL = with_inputs("""
SELECT line_id, CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(year(date) AS INTEGER) AS year, CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM cleaned
""")


def harmonic_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sine and cosine of the day of year for 7-, 14- and 30-day cycles, harmonics 0-2."""
    return cleaned_rows(spark, base_dir).select("line_id", *harmonic_columns())


def _harmonic_exprs() -> list[str]:
    cols = []
    for name in harmonic_names():
        fn, p, h = name.split("_")
        cols.append(f"{fn}(2 * pi() * {h} * dayofyear(date) / {p}) AS {name}")
    return cols


def _harmonic_sql() -> str:
    return with_inputs(f"SELECT line_id, {', '.join(_harmonic_exprs())} FROM cleaned")


HARMONIC_FEATURES_SQL = _harmonic_sql()

TEMPORAL_COLUMNS = (
    ["line_id", "partner", "date", "leads", "spend", "goals",
     "day", "day_of_week", "month", "quarter", "year", "is_weekend"]
    + [f"{p}_{n}" for n in timeseries.ROLLING_WINDOWS for p in ("leads_ma", "leads_std", "cost_per_lead_ma", "goal_rate_ma")]
    + harmonic_names()
)


def temporal_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-row forecasting feature table: calendar, rolling and harmonic columns; gaps as 0."""
    rows = cleaned_rows(spark, base_dir).select("line_id", "partner", "date", "leads", "spend", "goals")
    feats = timeseries.rolling_features(rows)
    out = feats.select("*", *calendar_columns(), *harmonic_columns()).select(*TEMPORAL_COLUMNS)
    ints = {"day", "day_of_week", "month", "quarter", "year", "is_weekend"}
    doubles = [c for c in TEMPORAL_COLUMNS[3:] if c not in ints]
    return out.select(
        *[F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0)).alias(c) if c in doubles else F.col(c)
          for c in TEMPORAL_COLUMNS]
    )


def _temporal_sql() -> str:
    calendar = ("CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, "
                "CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter, "
                "CAST(year(date) AS INTEGER) AS year, "
                "CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend")
    rolling = [e for k in ("leads_ma", "leads_std", "cost_per_lead_ma", "goal_rate_ma") for e in _rolling_exprs(k)]
    inner = ", ".join(["line_id", "partner", "date", "leads", "spend", "goals", calendar, *rolling, *_harmonic_exprs()])
    ints = {"day", "day_of_week", "month", "quarter", "year", "is_weekend"}
    outer = ", ".join(
        c if c in ("line_id", "partner", "date") or c in ints
        else f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END AS {c}"
        for c in TEMPORAL_COLUMNS
    )
    return with_inputs(f"SELECT {outer} FROM (SELECT {inner} FROM cleaned) f")


TEMPORAL_FEATURES_SQL = _temporal_sql()


def detect_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Autocorrelation of leads at lags 7, 14 and 30 rows per advertiser, flagged above 0.3."""
    return timeseries.seasonality(cleaned_rows(spark, base_dir))


DETECT_SEASONALITY_SQL = with_inputs(f"""
WITH l AS (
  SELECT partner, leads, lag(leads, 7) OVER w AS l7, lag(leads, 14) OVER w AS l14, lag(leads, 30) OVER w AS l30
  FROM cleaned {W_PARTNER}),
p AS (
  SELECT partner, 7 AS lag, CASE WHEN l7 IS NOT NULL THEN leads END AS x, l7 AS y FROM l
  UNION ALL SELECT partner, 14, CASE WHEN l14 IS NOT NULL THEN leads END, l14 FROM l
  UNION ALL SELECT partner, 30, CASE WHEN l30 IS NOT NULL THEN leads END, l30 FROM l),
c AS (
  SELECT partner, lag, CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
                            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
  FROM p GROUP BY partner, lag)
SELECT partner, CAST(lag AS INTEGER) AS lag, correlation, coalesce(abs(correlation) > 0.3, false) AS seasonal FROM c
""")


def detect_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose leads lie more than two sample deviations from their advertiser's mean."""
    found = timeseries.anomalies(cleaned_rows(spark, base_dir).select("partner", "line_id", "date", "leads"))
    desc = F.format_string(
        "Leads of %s differ from the mean of %.2f by more than two standard deviations (%.2f)",
        F.col("leads").cast("string"), F.col("mean_leads"), F.col("stddev_leads"),
    )
    return found.select("partner", "line_id", "date", "leads", "mean_leads", "stddev_leads", desc.alias("description"))


DETECT_ANOMALIES_SQL = with_inputs("""
WITH s AS (SELECT partner, exact_sum(leads) / count(*) AS mean_leads, stddev_samp(leads) AS stddev_leads
           FROM cleaned GROUP BY partner)
SELECT c.partner, c.line_id, c.date, c.leads, s.mean_leads, s.stddev_leads
FROM cleaned c JOIN s ON c.partner = s.partner
WHERE s.stddev_leads > 0 AND abs(c.leads - s.mean_leads) > 2 * s.stddev_leads
""")


def recent_rows(spark: SparkSession, base_dir: str, n: int = 30) -> DataFrame:
    """The last n rows of each advertiser; position 1 is the latest."""
    rows = cleaned_rows(spark, base_dir).select("partner", "line_id", "date", "leads", "spend", "goals")
    return last_rows(rows, ["partner"], n).select("partner", "position", "line_id", "date", "leads", "spend", "goals")


RECENT_ROWS_SQL = with_inputs("""
SELECT partner, CAST(position AS INTEGER) AS position, line_id, date, leads, spend, goals FROM (
  SELECT *, row_number() OVER (PARTITION BY partner ORDER BY date DESC, line_id DESC) AS position FROM cleaned) r
WHERE position <= 30
""")


def best_weekdays(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three weekdays (Monday 0) with the highest mean leads per advertiser."""
    return scoring.best_weekdays(cleaned_rows(spark, base_dir)).select("partner", "rank", "weekday", "avg_leads")


BEST_WEEKDAYS_SQL = with_inputs("""
SELECT partner, CAST(rank AS INTEGER) AS rank, weekday, avg_leads FROM (
  SELECT *, row_number() OVER (PARTITION BY partner ORDER BY avg_leads DESC, weekday) AS rank FROM (
    SELECT partner, CAST(isodow(date) - 1 AS INTEGER) AS weekday, exact_sum(leads) / count(*) AS avg_leads
    FROM cleaned GROUP BY partner, isodow(date)) m) r
WHERE rank <= 3
""")


def optimal_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exact spend value with the highest mean leads per advertiser."""
    return scoring.optimal_spend(cleaned_rows(spark, base_dir))


OPTIMAL_SPEND_SQL = with_inputs("""
SELECT partner, spend AS optimal_spend, avg_leads FROM (
  SELECT *, row_number() OVER (PARTITION BY partner ORDER BY avg_leads DESC, spend) AS rn FROM (
    SELECT partner, spend, exact_sum(leads) / count(*) AS avg_leads FROM cleaned GROUP BY partner, spend) m) r
WHERE rn = 1
""")


def strength_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-component 0-100 strength score per advertiser."""
    return scoring.strength_scores(cleaned_rows(spark, base_dir)).select(
        "partner", *scoring.COMPONENTS, "score"
    )


def score_sql_body(source: str, keys: str, order: str, extra: str = "") -> str:
    inf = "CAST('inf' AS DOUBLE)"
    step = f"{ext_ratio_sql('leads', 'pl')} - 1"
    comps = f"""
    CASE WHEN {ext_ratio_sql('mean', 'mx')} IS NOT NULL
         THEN greatest(least({ext_ratio_sql('mean', 'mx')}, 1), 0) END AS lead_volume,
    {ext_ratio_sql('1.0', '1.0 + ' + ext_ratio_sql('cpl_mean', 'cpl_min'))} AS cost_efficiency,
    rate_mean AS goal_rate,
    {ext_ratio_sql('1.0', '1.0 + ' + ext_ratio_sql('sd', 'mean'))} AS consistency,
    1 + g AS growth"""
    total = ("100 * (0.25 * lead_volume + 0.25 * cost_efficiency + 0.20 * goal_rate"
             " + 0.15 * consistency + 0.15 * growth)")
    return f"""
WITH l AS (SELECT *, lag(leads) OVER (PARTITION BY {keys} ORDER BY {order}) AS pl FROM {source}),
a AS (
  SELECT {keys}, count(*) AS row_count, exact_sum(leads) / count(*) AS mean, max(leads) AS mx,
         avg(CASE WHEN leads <> 0 THEN spend / leads END) AS cpl_mean,
         min(CASE WHEN leads <> 0 THEN spend / leads END) AS cpl_min,
         avg(CASE WHEN leads <> 0 THEN goals / leads END) AS rate_mean,
         stddev_samp(leads) AS sd, {ext_mean_sql('(' + step + ')')} AS g
  FROM l GROUP BY {keys}),
c AS (SELECT {keys}, row_count, {comps} FROM a)
SELECT {keys}, row_count, lead_volume, cost_efficiency, goal_rate, consistency, growth,
       CASE WHEN lead_volume IS NULL OR cost_efficiency IS NULL OR goal_rate IS NULL OR consistency IS NULL
                 OR growth IS NULL OR isnan({total}) THEN NULL
            ELSE greatest(least({total}, 100), 0) END AS score {extra}
FROM c
""".replace("{inf}", inf)


STRENGTH_SCORE_SQL = with_inputs(
    "SELECT partner, lead_volume, cost_efficiency, goal_rate, consistency, growth, score FROM ("
    + score_sql_body("cleaned", "partner", "date, line_id") + ") s"
)


def combination_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean results per exact (partner, locations, primary, secondary) combination."""
    keys = ["partner", "locations", "primary_target", "secondary_target"]
    return scoring.combination_metrics(cleaned_rows(spark, base_dir), keys)


COMBINATION_METRICS_SQL = with_inputs(f"""
WITH l AS (SELECT *, lag(leads) OVER (PARTITION BY partner, locations, primary_target, secondary_target
                                      ORDER BY date, line_id) AS pl FROM cleaned)
SELECT partner, locations, primary_target, secondary_target, count(*) AS row_count,
       exact_sum(leads) / count(*) AS avg_leads, exact_sum(spend) / count(*) AS avg_cost,
       {ext_mean_sql(ext_ratio_sql('goals', 'leads'))} AS conversion_rate,
       {ext_mean_sql('(' + ext_ratio_sql('leads', 'pl') + ' - 1)')} AS lead_change
FROM l GROUP BY partner, locations, primary_target, secondary_target
""")


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the flat 30-row mean forecast with a two-sigma band against each next row."""
    return timeseries.backtest_mean_band(cleaned_rows(spark, base_dir).select("partner", "date", "line_id", "leads"))


FORECAST_BACKTEST_SQL = with_inputs(f"""
WITH f AS (
  SELECT partner, leads, count(*) OVER h AS k, avg(leads) OVER h AS m, stddev_samp(leads) OVER h AS s
  FROM cleaned WINDOW h AS (PARTITION BY partner ORDER BY date, line_id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT partner, count(*) AS points, avg(abs(leads - m)) AS mae,
       avg(CASE WHEN leads >= greatest(0, m - 2 * s) AND leads <= m + 2 * s THEN 1.0 ELSE 0.0 END) AS coverage
FROM f WHERE k = 30 GROUP BY partner
""")
