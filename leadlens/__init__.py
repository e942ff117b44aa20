"""Campaign analytics on Spark.

Cleans advertiser campaign exports, credits results to targeting items, and
computes rankings, trends, rolling features, scores, anomalies, forecasts and
reports for every advertiser in one distributed job.

Layout:
    functions/  column expressions (cleaning rules, safe division, labels)
    sources/    readers and writers (export lines, uploaded CSV bytes, tables)
    operators/  DataFrame -> DataFrame building blocks
    plans/      named jobs: read the input tables, run operators, return a DataFrame
    streaming/  Structured Streaming versions of the ingest and totals jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
