"""Document quality classifier: regularised quadratic discriminant analysis.

Both classes are Gaussians over transformed statistics of the whole text. The
class means and covariances come from one aggregate over the labelled rows;
covariances are shrunk towards a diagonal so that they can always be
factorised. The Cholesky factors are computed once, and a document's score is
the logistic of the difference of the two log densities.

Defined cases: a null text is scored as the empty text; repeated rows score
alike; without labels of both classes every score is the share of good labels
(0.5 without any label); an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import read_documents, stored
from leadlens.llm.quality_votes import with_stats

THRESHOLD = 0.3
#: Weight of the diagonal in each covariance, and a floor for its variances.
SHRINKAGE = 0.1
LEAST_VARIANCE = 0.5
#: Every fifth document, by a checksum of its id, is held out from training.
FOLDS = 5
_STATS = "_quality"


def features() -> list[Column]:
    """Text statistics on scales where both classes are roughly bell-shaped."""
    c = lambda name: F.col(f"{_STATS}.{name}").cast("double")
    share = lambda a, b: F.log(0.02 + c(a) / F.greatest(c(b), F.lit(1.0)))
    return [
        F.log1p(c("n_words")), share("n_symbols", "n_words"), share("n_repeat_words", "n_words"),
        share("n_dup_lines", "n_lines"), share("capitals", "letters"), share("marks", "word_chars"),
        share("letters", "word_chars"), F.log((1 + c("word_chars")) / (1 + c("n_words"))),
        F.log((1 + c("n_lines")) / (1 + c("n_words"))),
    ]


def class_moments(rows: DataFrame) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Count, mean and covariance of the features per class, from sums of products."""
    x = features()
    d = len(x)
    named = rows.select("quality", *[c.alias(f"x{i}") for i, c in enumerate(x)])
    sums = [F.sum(f"x{i}").alias(f"s{i}") for i in range(d)]
    products = [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}_{j}") for i in range(d) for j in range(i + 1)]
    out = {}
    for r in named.groupBy("quality").agg(F.count(F.lit(1)).alias("n"), *sums, *products).collect():
        mean = np.array([r[f"s{i}"] for i in range(d)]) / r["n"]
        second = np.array([[r[f"p{max(i, j)}_{min(i, j)}"] for j in range(d)] for i in range(d)]) / r["n"]
        out[r["quality"]] = (r["n"], mean, second - np.outer(mean, mean))
    return out


def log_density(mean: np.ndarray, covariance: np.ndarray) -> Column:
    """Gaussian log density of the features: z = W (x - mean) with W the inverse Cholesky factor."""
    diagonal = np.maximum(np.diag(covariance), LEAST_VARIANCE)
    shrunk = (1 - SHRINKAGE) * covariance + SHRINKAGE * np.diag(diagonal)
    shrunk[np.diag_indices_from(shrunk)] = np.maximum(np.diag(shrunk), diagonal)
    factor = np.linalg.cholesky(shrunk)
    whiten = np.linalg.inv(factor)
    x = features()
    total = F.lit(-float(np.log(np.diag(factor)).sum()))
    for i in range(len(x)):
        z = F.lit(-float(whiten[i] @ mean))
        for j in range(i + 1):
            z = z + F.lit(float(whiten[i, j])) * x[j]
        total = total - 0.5 * z * z
    return total


def quality_score(labelled: DataFrame) -> Column:
    """Score column, fitted on rows of `with_stats` that have a 0/1 `quality`."""
    moments = class_moments(labelled.where(F.col("quality").isin(0, 1)))
    if len(moments) < 2:
        return F.lit(float(next(iter(moments), 0.5)))
    (n0, m0, c0), (n1, m1, c1) = moments[0], moments[1]
    odds = float(np.log(n1 / n0)) + log_density(m1, c1) - log_density(m0, c0)
    return 1 / (1 + F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), odds))))


def held_out() -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; labels of held-out documents are never read."""
    stats = stored(with_stats(read_documents(spark, base_dir).select("doc_id", "text")).drop("text"), "model-stats")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "quality")
    score = quality_score(stats.where(~held_out()).join(labels, "doc_id"))
    return stats.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
