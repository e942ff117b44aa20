"""Rule-based document quality by weak supervision, in DataFrame functions only.

Each rule looks at one statistic of a text and votes good, bad or abstains.
No rule is trusted outright: expectation-maximisation estimates from the whole
corpus how each rule votes on good and on bad documents, and a document is kept when
the posterior probability of good quality, given all its votes, is at least
one half. The hard limits of `base_failed` reject a document regardless.

Defined cases: a null or blank text has no words and fails the base limits; an
empty table gives an empty result; repeated rows are judged alike; columns of
the input are passed through by `keep_good` whatever their names are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import SPACE_CHARS, plain_names, read_documents, stored, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
KEEP_AT = 0.5
STEPS = 40
#: Documents added to every count of votes, so that no chance is 0.
SMOOTHING = 1.0
#: Share of good documents that the estimate starts from.
PRIOR = 0.85

#: name: (statistic, good below, bad from); between the two the rule abstains.
RULES = {
    "symbols": ("symbols_per_word", 0.05, 0.2),
    "repetition": ("repeated_share", 0.15, 0.35),
    "line_copies": ("copied_line_share", 0.1, 0.3),
    "capitals": ("capital_share", 0.2, 0.5),
    "marks": ("mark_share", 0.08, 0.2),
    "word_length": ("length_offset", 2.5, 5.0),
}
_STATS = "_quality"


def text_stats(text: Column) -> Column:
    """Struct of word, symbol, line and repetition counts of a text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.translate(x, SPACE_CHARS, "") != "")
    dense = F.translate(text, SPACE_CHARS, "")
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return F.struct(
        words(text).alias("w"),
        F.length(dense).cast("long").alias("word_chars"),
        (F.length(dense) - F.length(F.translate(dense, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        letters.alias("letters"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("capitals"),
        F.length(F.regexp_replace(text, r"[^!?;:=_~^+\\/\[\]{}|#*$%&<>]+", "")).alias("marks"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )


def repeated_words(w: Column) -> Column:
    """Number of words inside 3-word windows that occur twice or more in the text.

    Windows are compared by a 64-bit hash: they are sorted with their places,
    equal neighbours are repeats, and the places they cover are counted once.
    """
    n = F.size(w)
    hashes = F.transform(F.slice(w, 1, F.greatest(n - 2, F.lit(0))), lambda x, i: F.struct(
        F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
    return F.sort_array(hashes)


def with_stats(docs: DataFrame) -> DataFrame:
    """`docs` with one more struct column holding the statistics that the rules use."""
    c = lambda name: F.col(f"{_STATS}.{name}")
    out = docs.withColumn(_STATS, text_stats(F.col("text")))
    out = out.withColumn(f"{_STATS}_sorted", repeated_words(c("w")))
    pairs = F.col(f"{_STATS}_sorted")
    hit = F.filter(
        F.transform(pairs, lambda x, k: F.when(
            x["h"].eqNullSafe(F.get(pairs, k - 1)["h"]) | x["h"].eqNullSafe(F.get(pairs, k + 1)["h"]), x["i"])),
        lambda i: i.isNotNull())
    out = out.withColumn(f"{_STATS}_places", F.sort_array(hit))
    covered = F.aggregate(
        F.col(f"{_STATS}_places"), F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
        lambda a: a["n"])
    plain = ["word_chars", "n_symbols", "n_lines", "n_dup_lines", "letters", "capitals", "marks"]
    return out.withColumn(_STATS, F.struct(
        F.size(c("w")).cast("long").alias("n_words"), *[c(p).alias(p) for p in plain],
        covered.alias("n_repeat_words"))).drop(f"{_STATS}_sorted", f"{_STATS}_places")


def base_failed() -> Column:
    c = lambda name: F.col(f"{_STATS}.{name}")
    return (c("n_words") < MIN_WORDS) | (100 * c("n_repeat_words") > 50 * c("n_words"))


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 good, 0 bad, -1 abstains."""
    c = lambda name: F.col(f"{_STATS}.{name}").cast("double")
    share = lambda a, b: c(a) / F.greatest(c(b), F.lit(1.0))
    stats = {
        "symbols_per_word": share("n_symbols", "n_words"),
        "repeated_share": share("n_repeat_words", "n_words"),
        "copied_line_share": share("n_dup_lines", "n_lines"),
        "capital_share": share("capitals", "letters"),
        "mark_share": share("marks", "word_chars"),
        "length_offset": F.abs(share("word_chars", "n_words") - 5.5),
    }
    return {name: F.when(stats[s] < good, 1).when(stats[s] >= bad, 0).otherwise(-1)
            for name, (s, good, bad) in RULES.items()}


def estimate(counts: dict[tuple[int, ...], int]) -> tuple[float, list[dict[int, float]]]:
    """Prior log-odds of good quality, and the log-odds that each rule's votes add.

    Expectation-maximisation over vote patterns: each rule has its own chances
    to vote good, bad or to abstain on good and on bad documents. A bad vote
    never speaks for a document and a good vote never against it.
    """
    prior, total = PRIOR, sum(counts.values())
    chance = {True: [{1: 0.85, -1: 0.1, 0: 0.05} for _ in RULES], False: [{1: 0.4, -1: 0.2, 0: 0.4} for _ in RULES]}

    def weights() -> list[dict[int, float]]:
        ratio = [{v: math.log(g[v] / b[v]) for v in g} for g, b in zip(chance[True], chance[False])]
        return [{1: max(0.0, r[1]), -1: r[-1], 0: min(0.0, r[0])} for r in ratio]

    for _ in range(STEPS if total else 0):
        seen = {kind: [dict.fromkeys((1, -1, 0), SMOOTHING) for _ in RULES] for kind in chance}
        good_sum, added, start = 0.0, weights(), math.log(prior / (1 - prior))
        for pattern, n in counts.items():
            good = 1 / (1 + math.exp(-start - sum(w[v] for w, v in zip(added, pattern))))
            good_sum += n * good
            for j, v in enumerate(pattern):
                seen[True][j][v] += n * good
                seen[False][j][v] += n * (1 - good)
        prior = min(0.98, max(0.5, good_sum / total))
        chance = {kind: [{v: x / sum(s.values()) for v, x in s.items()} for s in rules] for kind, rules in seen.items()}
    return math.log(prior / (1 - prior)), weights()


def good_probability(stats: DataFrame) -> Column:
    """Posterior probability of good quality as a column over `with_stats` rows.

    The corpus is reduced to counts per vote pattern (at most 3 to the number
    of rules), which is all that the estimate needs.
    """
    cast = votes()
    rows = stats.select(*[v.alias(k) for k, v in cast.items()]).groupBy(*cast).count().collect()
    start, added = estimate({tuple(r[k] for k in cast): r["count"] for r in rows})
    odds = F.lit(start)
    for vote, weight in zip(cast.values(), added):
        odds = odds + F.when(vote == 1, weight[1]).when(vote == 0, weight[0]).otherwise(weight[-1])
    return 1 / (1 + F.exp(-odds))


def judge(stats: DataFrame) -> DataFrame:
    """Add `base_failed`, `good_probability` and `kept` to rows of `with_stats`."""
    p = good_probability(stats)
    return stats.withColumns({"base_failed": base_failed(), "good_probability": p}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("good_probability") >= KEEP_AT))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged.

    The statistics are stored beside the texts first: both the estimate and the
    filter use them, and a filter on computed columns would compute them again.
    """
    plain = plain_names(docs, "text")
    stats = stored(with_stats(plain), "judged-documents")
    kept = stats.where(~base_failed() & (good_probability(stats) >= KEEP_AT))
    return kept.select(*plain.columns).toDF(*docs.columns)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and verdict for every document."""
    narrow = stored(with_stats(read_documents(spark, base_dir).select("doc_id", "text")).drop("text"), "quality-stats")
    c = lambda name: F.col(f"{_STATS}.{name}").alias(name)
    return judge(narrow).select(
        "doc_id", *map(c, ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed", "kept", "good_probability")
