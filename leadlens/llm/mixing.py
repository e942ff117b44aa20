"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled but repeatable order,
served twice at most. A document's virtual finish time is the number of words
that its source has sent by then, divided by the source's weight; all queues
are merged by that time and cut where the total budget is spent. A source
that runs out leaves its share to the others, which is what makes a target
stop at twice the source's size.

Defined cases: documents without a source form one source, last in order; a
null or blank text has size 0 and nothing is taken from it; repeated rows
queue one after the other; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.common import plain_names, read_documents, running_total, stored, word_count

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
PASSES = 2
#: Each source's queue is cut into this many consecutive parts, as a power of two.
PART_BITS = 10


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """Weight, size and target of each source, from rows of (_source, _size).

    One row per source: the windows over all of them handle a small table.
    The queues end at the virtual time at which the budget is spent: sources
    are ordered by when they run out, and the first that lasts settles it.
    """
    by_source = sizes.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    cycle = F.array(*[F.lit(w) for w in weights])
    ranked = by_source.withColumn("_rank", F.row_number().over(everything.orderBy("_source")) - 1)
    ranked = ranked.withColumn("weight", F.get(cycle, F.col("_rank") % len(weights)).cast("double"))
    most = F.col("source_size") * F.lit(float(PASSES))
    ranked = ranked.withColumns({"_most": most, "_out": most / F.col("weight")})
    order = everything.orderBy("_out", "_rank")
    earlier = F.coalesce(F.sum("_most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * budget
    ranked = ranked.withColumn("_end", (total - earlier) / left)
    end = F.min(F.when(F.col("_end") <= F.col("_out"), F.struct("_out", "_rank", "_end"))).over(everything)["_end"]
    ranked = ranked.withColumn("_end", F.coalesce(end, F.col("_out")))
    return ranked.select("_source", "source_size", "weight",
                         F.least(F.col("_most"), F.col("_end") * F.col("weight")).alias("target"))


def queue_documents(rows: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """Add `taken` and `virtual_finish` to rows of (doc_id, _source, _size, ...)."""
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    queued = running_total(
        rows.withColumn("_key", key), "_source", [F.col("_key"), F.col("doc_id"), F.col("_size")],
        F.shiftright(F.col("_key"), 64 - PART_BITS), "_size", "_before")
    served = F.lit(0).cast("long")
    for turn in range(PASSES):
        left = F.floor("target") - F.col("source_size") * turn - F.col("_before")
        served = served + F.greatest(F.lit(0), F.least(F.col("_size"), left))
    return queued.join(targets, "_source").withColumns({
        "taken": served.cast("long"),
        "virtual_finish": (F.col("_before") + F.col("_size")) / F.col("weight"),
    }).drop("_key", "_before")


def source_name(source: Column) -> Column:
    """Never-null key that sorts by code point with missing sources last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus with the columns of `docs`: each document as often as it was taken, in queue order.

    The one document of a source at which the budget ends is rounded to whole
    copies, so texts are never cut.
    """
    plain = plain_names(docs, "doc_id", "source", "text")
    rows = plain.withColumns({"_source": source_name(plain["source"]), "_size": word_count(plain["text"])})
    targets = stored(source_targets(rows.select("_source", "_size")), "source-targets")
    queued = queue_documents(rows, targets)
    copies = F.round(F.col("taken") / F.greatest(F.col("_size"), F.lit(1))).cast("int")
    repeated = queued.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(PASSES)))).where(F.col("_copy") <= copies)
    turn = F.col("virtual_finish") + (F.col("_copy") - 1) * F.col("source_size") / F.col("weight")
    return repeated.orderBy(turn, "doc_id").select(*plain.columns).toDF(*docs.columns)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of every document, in the order of the merged queues."""
    docs = read_documents(spark, base_dir)
    rows = stored(docs.select("doc_id", source_name(docs["source"]).alias("_source"),
                              word_count(docs["text"]).alias("_size")), "mix-sizes")
    mixed = queue_documents(rows, stored(source_targets(rows), "source-targets"))
    return mixed.orderBy("virtual_finish", "doc_id").select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", "taken", "virtual_finish")
