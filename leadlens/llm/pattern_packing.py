"""Pack token pieces into sequences of fixed length by patterns of few pieces.

Only the histogram of piece lengths matters for how well sequences can be
filled, and it has at most as many entries as a sequence has tokens. Patterns
of two to five lengths that nearly fill a sequence are enumerated, and
non-negative least squares finds how often to repeat each so that together
they use up the histogram. Repeats are rounded down, and what is left over is
packed largest first, again as repeated patterns. The plan is small at any
corpus size; each piece finds its place in it from its rank among the pieces
of its length.

Defined cases: a null text is the empty text, which is one piece holding the
end id; only documents longer than a sequence are cut; repeated rows are
packed separately; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.common import read_documents, stored
from leadlens.llm.tokenizing import slices, word_encoder

CAPACITY = 4096
#: Second pieces tried for each first piece, spread over the lengths that fit.
PARTNERS = 10
STEPS = 300

PIECE_SCHEMA = "piece int, start long, length long, ids binary, task int, nth long"


def enumerate_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns of up to five lengths, longest first; unused places are 0."""
    fits = np.zeros(capacity + 1, np.int64)
    fits[lengths] = lengths
    fits = np.maximum.accumulate(fits)  # the largest length that fits into each room
    rows = [np.array([lengths, fits[capacity - lengths]])]
    for share in np.linspace(0.15, 1, PARTNERS):
        second = fits[((capacity - lengths) * share).astype(np.int64)]
        rows.append(np.array([lengths, second]))
    pairs = np.concatenate(rows, axis=1)
    columns = [pairs[0], pairs[1]]
    room = capacity - pairs.sum(axis=0)
    for _ in range(3):
        columns.append(fits[room])
        room = room - columns[-1]
    patterns = np.sort(np.stack(columns, axis=1), axis=1)[:, ::-1]
    return np.unique(patterns[room <= capacity // 128], axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose lengths add up to the histogram in the least-squares sense."""
    weight = 1 / np.sqrt(np.maximum(histogram, 1.0))
    weight[0] = 0.0

    def back(h: np.ndarray) -> np.ndarray:
        return (h * weight)[patterns].sum(axis=1)

    repeats = np.full(len(patterns), histogram[1:].sum() / max(1, 3 * len(patterns)))
    target = back(histogram * weight)
    for _ in range(STEPS):
        made = np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(histogram))
        repeats = repeats * target / np.maximum(back(made * weight), 1e-12)
    return repeats


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Repeated patterns that use every piece exactly once: (repeats, ((length, pieces of it), ...))."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    plan = []

    def use(repeats: int, items: Counter) -> None:
        plan.append((repeats, tuple(sorted(items.items(), reverse=True))))
        for length, n in items.items():
            left[length] -= repeats * n

    lengths = np.flatnonzero(left)
    if len(lengths):
        patterns = enumerate_patterns(lengths, capacity)
        repeats = np.floor(fit_repeats(patterns, left.astype(float)))
        for i in np.flatnonzero(repeats):
            items = Counter(x for x in patterns[i].tolist() if x)
            most = min(int(repeats[i]), *(int(left[x]) // n for x, n in items.items()))
            if most > 0:
                use(most, items)
    rest = np.flatnonzero(left).tolist()
    while rest:
        items, room, at = Counter(), capacity, len(rest) - 1
        while at >= 0:
            n = min(room // rest[at], int(left[rest[at]]))
            if n:
                items[rest[at]] = n
                room -= n * rest[at]
            at = min(at, bisect_right(rest, room)) - 1
        use(min(int(left[x]) // n for x, n in items.items()), items)
        rest = [x for x in rest if left[x]]
    return plan


def _cut(path: str, end_id: int, capacity: int, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = word_encoder(path), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "_text", 4 << 20):
                ids, lengths = encoder.encode(part.column("_text"))
                ids = np.insert(ids, np.cumsum(lengths), np.uint32(end_id)).astype("<u4")
                lengths = lengths + 1
                pieces = -(-lengths // capacity)
                row = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                size = np.minimum(capacity, lengths[row] - piece * capacity)
                # nth: how many pieces of the same length this task has made before.
                order = np.argsort(size, kind="stable")
                run_start = np.searchsorted(size[order], size[order], "left")
                nth = np.empty(len(row), np.int64)
                nth[order] = seen[size[order]] + np.arange(len(row)) - run_start
                seen += np.bincount(size, minlength=capacity + 1)
                bounds = np.concatenate(([0], np.cumsum(size))) * 4
                binary = pa.Array.from_buffers(pa.binary(), len(row), [
                    None, pa.py_buffer(bounds.astype(np.int32).tobytes()), pa.py_buffer(ids.tobytes())])
                kept = part.select(keep).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(piece, pa.int32()), pa.array(piece * capacity, pa.int64()),
                     pa.array(size, pa.int64()), binary, pa.array(np.full(len(row), task), pa.int32()),
                     pa.array(nth, pa.int64())],
                    [*keep, "piece", "start", "length", "ids", "task", "nth"])
    return run


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Encode each document, end it with `end_id` and cut what exceeds a sequence; stored with its ids."""
    rows = docs.select("doc_id", F.col("text").alias("_text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    pieces = rows.mapInArrow(_cut(tokenizer, end_id, capacity, ["doc_id"]), f"doc_id {kind}, {PIECE_SCHEMA}")
    return stored(pieces, "token-pieces")


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Replace `task` and `nth` of cut pieces by `sequence_id` and `offset`."""
    spark = pieces.sparkSession
    counts = stored(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots, used, first = [], Counter(), 0
    for repeats, items in plan_sequences(histogram, capacity):
        offset = 0
        for length, n in items:
            slots.append((length, used[length], repeats * n, n, first, offset))
            used[length] += repeats * n
            offset += n * length
        first += repeats
    plan = spark.createDataFrame(
        slots, "length long, first long, pieces long, each long, sequence long, offset long")
    # The plan has at most a few slots per pattern, whatever the corpus size.
    by_length = plan.groupBy("length").agg(F.sort_array(F.collect_list(
        F.struct("first", "pieces", "each", "sequence", "offset"))).alias("_slots"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    ranked = pieces.join(starts, ["length", "task"]).join(F.broadcast(by_length), "length")
    rank = F.col("nth") + F.col("_before")
    ranked = ranked.withColumn("_rank", rank).withColumn("_slot", F.get(F.filter(
        "_slots", lambda s: (s["first"] <= F.col("_rank")) & (F.col("_rank") < s["first"] + s["pieces"])), F.lit(0)))
    within = F.col("_rank") - F.col("_slot.first")
    return ranked.withColumns({
        "sequence_id": F.col("_slot.sequence") + F.floor(within / F.col("_slot.each")),
        "_offset": F.col("_slot.offset") + (within % F.col("_slot.each")) * F.col("length"),
    }).drop("task", "nth", "_before", "_slots", "_rank", "_slot").withColumnRenamed("_offset", "offset")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """The packed sequences, one row per piece: its token ids and where they lie in which sequence.

    `ids` holds little-endian unsigned 32-bit numbers. A sequence is the ids
    of its pieces in the order of `offset`, without gaps.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return place_pieces(cut_documents(docs, tokenizer, end_id)).select(
        "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    return pack_documents(read_documents(spark, base_dir)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
