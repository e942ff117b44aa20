"""Link near-equal vectors through spherical-cap filters.

A filter is a direction; it holds every vector whose cosine with it exceeds a
threshold, a cap of the sphere. Directions are products of two short random
codes in a rotated space, so the caps that hold a vector are listed by
decoding: only first halves that can still reach the threshold are continued.
Close vectors share caps with high probability, unrelated ones seldom do.
Vectors meet per cap, cosines are computed exactly in double precision, and a
pair counts in the first cap that it shares.

The threshold follows the number of vectors, so that a cap holds about
`CAP_SIZE` unrelated vectors at any scale. Caps of one code come in clumps, but
codes are turned independently, so the chances to overlook a pair multiply over
the codes. Each code's chance is measured with random pairs at exactly the
wanted cosine, and codes are added until their product is at most `MISS`.

Defined cases: vectors that are null, zero or hold null or non-finite
components link with nothing; vectors of different length are never linked;
equal vectors are compared once and linked with each other; an empty table
gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import stored
from leadlens.llm.groups import by_cell, connected, in_cells, runs

COSINE = 0.95
CAP_SIZE = 64
MISS = 1e-5
#: Code books are sized for about this many codes; clumps make it some more.
CODES = 40
#: Random pairs with which the codes are measured.
PROBES = 1000
#: Shorter vectors are filled up with zeros, which changes no cosine.
LEAST_DIMENSIONS = 16
#: Vectors compared with each other in one cell.
CELL_ROWS = 4096


class CapPlan(NamedTuple):
    """Least cosine of a vector with a cap's direction, half codes per code book, and codes."""

    least: float
    halves: int
    codes: int


def _tail(t: float | np.ndarray, d: int) -> np.ndarray:
    """The chance that a coordinate of a random unit vector in d dimensions is at least t."""
    angle = np.linspace(0, math.pi, 20_001)
    density = np.sin(angle) ** (d - 2)
    below = np.concatenate(([0.0], np.cumsum(density[1:] + density[:-1])))
    return np.interp(np.arccos(np.clip(t, -1, 1)), angle, below / below[-1])


def _codes(d: int, halves: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Rotation and two code books of one code after the other, the same at every call."""
    rng, cut = np.random.default_rng(d), (d + 1) // 2
    while True:
        rotation = np.linalg.qr(rng.standard_normal((d, d)))[0]
        books = [rng.standard_normal((halves, k)) for k in (cut, d - cut)]
        yield rotation, [b * math.sqrt(b.shape[1] / d) / np.linalg.norm(b, axis=1, keepdims=True) for b in books]


def _held(unit: np.ndarray, rotation: np.ndarray, books: list[np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, cap) of every cap of one code that holds a unit vector."""
    turned, cut = unit @ rotation, books[0].shape[1]
    first, second = turned[:, :cut] @ books[0].T, turned[:, cut:] @ books[1].T
    row, i = np.nonzero(first >= (least - second.max(axis=1))[:, None])
    hit, j = np.nonzero(second[row] >= (least - first[row, i])[:, None])
    return row[hit], i[hit] * len(books[1]) + j


def _probes(d: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Random pairs of unit vectors at exactly this cosine."""
    x, y = np.random.default_rng([d, PROBES]).standard_normal((2, PROBES, d))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    return x, cosine * x + math.sqrt(1 - cosine ** 2) * y


def cap_plan(n: int, d: int, cosine: float = COSINE) -> CapPlan:
    """The caps for n vectors in d dimensions."""
    share, d = min(0.05, CAP_SIZE / max(n, 1)), max(d, LEAST_DIMENSIONS)
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if _tail(middle, d) > share else (low, middle)
    # How much of a cap that holds one vector of a pair also holds the other.
    angle = np.linspace(0, math.acos(low), 2001)[1:]
    both = _tail((low - cosine * np.cos(angle)) / (math.sqrt(1 - cosine ** 2) * np.sin(angle)), d - 1)
    caps = math.log(1 / MISS) / float(np.average(both, weights=np.sin(angle) ** (d - 2))) / share
    halves = max(4, math.ceil(math.sqrt(caps / CODES)))
    x, y = _probes(d, cosine)
    missed, codes = 1.0, 0
    for code in _codes(d, halves):
        if missed <= MISS:
            break
        (row, cap), (other_row, other_cap) = _held(x, *code, low), _held(y, *code, low)
        shared = np.intersect1d(row * halves ** 2 + cap, other_row * halves ** 2 + other_cap)
        missed *= 1 - len(np.unique(shared // halves ** 2)) / PROBES
        codes += 1
    return CapPlan(low, halves, codes)


def caps_of(unit: np.ndarray, plan: CapPlan) -> tuple[np.ndarray, np.ndarray]:
    """(row, cap) of every cap that holds a unit vector, by rows."""
    unit = np.pad(unit, ((0, 0), (0, max(0, LEAST_DIMENSIONS - unit.shape[1]))))
    rows, caps = [], []
    for number, code in enumerate(islice(_codes(unit.shape[1], plan.halves), plan.codes)):
        row, cap = _held(unit, *code, plan.least)
        rows.append(row)
        caps.append(number * plan.halves ** 2 + cap)
    row, cap = np.concatenate(rows), np.concatenate(caps)
    order = np.lexsort((cap, row))
    return row[order], cap[order]


def _unpack(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision from the stored components."""
    raw = np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)
    raw = raw / np.abs(raw).max(axis=1, keepdims=True)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for v in batch.column("vector").to_pylist():
            ok = v and all(x is not None and math.isfinite(x) for x in v) and any(v)
            out.append(np.asarray(v, np.float64).tobytes() if ok else None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(out, pa.binary())], ["vec_id", "vector"])


def _list_caps(plans: dict[int, CapPlan]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 1024) for i in range(0, whole.num_rows, 1024)):
                size = np.array([len(v) for v in batch.column("vector").to_pylist()])
                for n in np.unique(size):
                    part = batch.take(pa.array(np.flatnonzero(size == n)))
                    row, cap = caps_of(_unpack(part.column("vector")), plans[n // 8])
                    ends = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=part.num_rows))))
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(cap * 8192 + n // 8, pa.int64()))
                    yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "caps"])
    return run


def _link(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs(batches, ["cap", "cell_i", "cell_j"]):
            unit, ids = _unpack(cell["vector"]), cell["a"].to_numpy()
            near = unit @ unit.T >= cosine
            np.fill_diagonal(near, False)
            if cell["cell_i"][0] != cell["cell_j"][0]:  # pairs inside a part belong to its own cell
                part = cell["part"].to_numpy()
                near &= part[:, None] != part[None, :]
            used = np.flatnonzero(near.any(axis=1))
            if not len(used):
                continue
            near, ids = near[np.ix_(used, used)], ids[used]
            # Pairs that share an earlier cap are counted there.
            lists = [np.asarray(cell["caps"][int(i)].values) for i in used]
            row = np.repeat(np.arange(len(used)), [len(x) for x in lists])
            cap = np.concatenate(lists)
            row, cap = row[cap < cell["cap"][0].as_py()], cap[cap < cell["cap"][0].as_py()]
            names, code = np.unique(cap, return_inverse=True)
            member = np.zeros((len(used), len(names)), np.float32)
            member[row, code] = 1
            counted = near & ~(member @ member.T > 0)
            links = counted @ cell["copies"].to_numpy()[used].astype(np.int64)
            root = np.arange(len(ids))
            while True:  # lowest place reachable; ids ascend with places
                lower = np.minimum(root, np.where(near, root[None, :], len(ids)).min(axis=1))
                if (lower == root).all():
                    break
                root = lower[lower]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(ids[root]), pa.array(links, pa.int64())], ["a", "b", "links"])
    return run


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links and component of each row of (vec_id, vector array)."""
    raw = stored(vectors.mapInArrow(_usable, "vec_id long, vector binary"), "vectors")
    classes = stored(raw.where("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("a"), F.count(F.lit(1)).alias("copies")), "vector-classes")
    lengths = classes.groupBy((F.length("vector") / 8).cast("int").alias("d")).count().collect()
    plans = {r["d"]: cap_plan(r["count"], r["d"], cosine) for r in lengths}
    schema = "vector binary, a long, copies long, caps array<long>"
    held = classes.mapInArrow(_list_caps(plans), schema).withColumn("cap", F.explode("caps"))
    found = stored(by_cell(in_cells(held, "cap", "a", None, CELL_ROWS // 2), "cap", "a").mapInArrow(
        _link(cosine), "a long, b long, links long"), "vector-links")
    direct = found.groupBy("a").agg(F.sum("links").alias("links"))
    groups = connected(found).select(F.col("node").alias("a"), "component")
    known = classes.join(direct, "a", "left").join(groups, "a", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "a").alias("component_id"))
    return raw.join(known, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate links of every embedding; the smallest id of each component is kept."""
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return link_vectors(rows).withColumn("kept", F.col("vec_id") == F.col("component_id"))
