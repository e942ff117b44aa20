"""A Merkle manifest of a dataset, and proofs that single rows belong to it.

Every row becomes a leaf digest. The leaves of a language, in order of their
ids, are paired level by level until one digest, the subroot, is left; the
subroots of all languages, in order, are paired likewise into the root. Every
digest names its content, so one that is known to be right vouches for all
below it.

The manifest keeps records from a digest to its children six levels below (64
of them); the digests in between follow from the children. Rows are proved by
descent: starting at the root, each step looks the digests at hand up in the
records and picks the children by the next six binary digits of the rows'
ranks, collecting the digests that were not picked on the way. Rows that share
a path share the lookup. Reversed, the collected digests lead from a row back
to the root.

Defined cases: a null value has a digest of its own, unlike any text; rows
without an id come first in their language, rows without a language form a
group of their own, first in order; rows with equal ids are ordered by digest
and each has its own leaf; an empty table has no root, and proofs over it are
empty; columns other than the five that are hashed do not matter.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.llm.common import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGIT = 6


class Manifest(NamedTuple):
    """All tables of a manifest.

    `leaves` has one ranked row per row of the dataset, `trees` the number and
    subroot of every language, `root` one row. `top` and `below` are records
    from digests to children, lowest level first: of the tree over subroots
    and of the trees under them.
    """

    leaves: DataFrame
    trees: DataFrame
    root: DataFrame
    top: list[DataFrame]
    below: list[DataFrame]


def joined_digest(digests: list[str]) -> str:
    """Digest of digests, taken as hexadecimal text one after the other."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def leaf_digest(values: dict[str, Column]) -> Column:
    """Digest of a row: for every field a dash if null, else its length in bytes, a colon and the value."""
    texts = [values[f].cast("string") for f in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _ranked(rows: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Add `rank` (from 0, by `order`) and `total` within each value of `key`.

    The rows are sorted by range once and stored; ranks follow from their
    places and the small table of rows per key and file part.
    """
    placed = stored(rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order).withColumn(
        "_at", F.monotonically_increasing_id()), name).withColumn("_part", F.shiftright("_at", 33))
    counts = placed.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    mine = Window.partitionBy(key)
    before = F.sum("_rows").over(mine.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = stored(counts.select(key, "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                                  F.sum("_rows").over(mine).alias("total")), f"{name}-parts")
    return placed.join(starts, [key, "_part"]).withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def tree_levels(nodes: list[str], height: int) -> list[list[str]]:
    """Digests of a tree level by level, from its lowest nodes up; a last node without a partner is hashed alone."""
    levels = [nodes]
    for _ in range(height):
        below = levels[-1]
        levels.append([joined_digest(below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def _collapse(done: int):
    """A block of up to 64 neighbouring nodes as one record, `done` levels above the leaves."""
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        total, children = block["total"][0].as_py(), block["digest"].to_pylist()
        height = min(DIGIT, max(0, (total - 1).bit_length() - done))
        return pa.table({
            "tree": block["tree"][:1], "rank": block["block"][:1], "total": block["total"][:1],
            "digest": [tree_levels(children, height)[-1][0]], "height": pa.array([height], pa.int32()),
            "children": pa.array([children], pa.list_(pa.string()))})
    return run


def _in_blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.shiftright("rank", DIGIT)).groupBy("tree", "block")


def _records(nodes: DataFrame) -> list[DataFrame]:
    """Records of all trees over rows (tree, rank, total, digest), lowest first; the last has one row per tree."""
    largest, records = nodes.agg(F.max("total")).first()[0] or 0, []
    while not records or largest > 1 << DIGIT * len(records):
        blocks = _in_blocks(nodes.select("tree", "rank", "total", "digest"))
        nodes = stored(blocks.applyInArrow(
            _collapse(DIGIT * len(records)),
            "tree long, rank long, total long, digest string, height int, children array<string>"), "manifest-records")
        records.append(nodes)
    return records


def build_manifest(docs: DataFrame, received: dict[str, str] | None = None) -> Manifest:
    """The manifest of `docs`.

    `received` names columns of `docs` that hold other values of a field, as
    they came back from elsewhere; a leaf whose digest they change carries the
    changed digest as `claimed`.
    """
    values = {f: F.col(f) for f in FIELDS}
    digest = leaf_digest(values)
    claimed = leaf_digest(values | {f: F.col(c) for f, c in (received or {}).items()})
    language = F.coalesce(F.concat(F.lit("1"), F.col("lang").cast("string")), F.lit("0"))  # null before all others
    rows = docs.select("doc_id", language.alias("language"), digest.alias("digest"), F.nullif(claimed, digest).alias("claimed"))
    leaves = _ranked(rows, "language", ["doc_id", "digest"], "manifest-leaves")
    trees = _ranked(leaves.select("language").distinct().withColumn("tree", F.lit(0).cast("long")), "tree", ["language"],
                    "manifest-languages").select("language", F.col("rank").alias("number"), F.col("total").alias("trees"))
    trees = stored(trees, "manifest-trees")
    leaves = leaves.join(trees.select("language", F.col("number").alias("tree")), "language").drop("language")
    below = _records(leaves)
    subroots = below[-1].select(F.col("tree").alias("number"), F.col("digest").alias("subroot"))
    trees = trees.join(subroots, "number")
    top = _records(trees.select(F.lit(0).cast("long").alias("tree"), F.col("number").alias("rank"),
                                F.col("trees").alias("total"), F.col("subroot").alias("digest")))
    return Manifest(leaves, trees, top[-1].select(F.col("digest").alias("root")), top, below)


def _siblings(levels: list[list[str]], place: int) -> list[str]:
    """What a node is joined with on its way up: the partner's digest after its side, or an equals sign for none."""
    steps = []
    for level in levels[:-1]:
        partner = place ^ 1
        steps.append(("<" if partner < place else ">") + level[partner] if partner < len(level) else "=")
        place >>= 1
    return steps


_NODE = "tree long, rank long, digest string, root string, subroot string, path array<string>"


def _descend(found: pa.Table, requests: pa.Table) -> pa.Table:
    """From the record of one block to those of its children that are asked for, with their way back up."""
    if not found.num_rows or not requests.num_rows:
        return pa.table({c: pa.array([], t) for c, t in _ARROW.items()})
    top = found.slice(0, 1).to_pylist()[0]
    levels = tree_levels(top["children"], top["height"])
    ranks = requests["rank"].to_pylist()
    places = [r % (1 << DIGIT) for r in ranks]
    n = len(ranks)
    return pa.table({
        "tree": requests["tree"], "rank": requests["rank"], "digest": [levels[0][p] for p in places],
        "root": [top["root"]] * n, "subroot": pa.array([top["subroot"]] * n, pa.string()),
        "path": pa.array([_siblings(levels, p) + top["path"] for p in places], pa.list_(pa.string()))})


_ARROW = {"tree": pa.int64(), "rank": pa.int64(), "digest": pa.string(), "root": pa.string(), "subroot": pa.string(),
          "path": pa.list_(pa.string())}


def fold(digest: str, path: list[str]) -> str:
    """The root that a digest and its siblings lead to."""
    for step in path:
        side, other = step[0], step[1:]
        digest = joined_digest([other, digest] if side == "<" else [digest, other])
    return digest


def _prove(found: pa.Table, leaves: pa.Table) -> pa.Table:
    """The last step of the descent, with each leaf's proof hashed and followed back to the root."""
    nodes = _descend(found, leaves)
    claimed = [c or d for c, d in zip(leaves["claimed"].to_pylist(), nodes["digest"].to_pylist())]
    paths = nodes["path"].to_pylist()
    return pa.table({
        "doc_id": leaves["doc_id"], "leaf": nodes["digest"], "subroot": nodes["subroot"], "root": nodes["root"],
        "proof_sha256": pa.array([joined_digest([step[1:] for step in path]) for path in paths], pa.string()),
        "folded_root": pa.array([fold(c, path) for c, path in zip(claimed, paths)], pa.string())})


def _step(nodes: DataFrame, records: DataFrame, requests: DataFrame, run, schema: str) -> DataFrame:
    """Look the nodes up by digest and hand each record to the requests below it."""
    known = records.select("digest", "height", "children").dropDuplicates(["digest"])
    found = nodes.withColumnRenamed("rank", "block").join(known, "digest").groupBy("tree", "block")
    return found.cogroup(_in_blocks(requests)).applyInArrow(run, schema)


def prove_rows(manifest: Manifest) -> DataFrame:
    """For every leaf its digest, subroot, root, hashed proof and the root that its claimed digest leads to.

    `verified` tells whether that root is the manifest's own.
    """
    zero = F.lit(0).cast("long")
    nodes = manifest.root.select(zero.alias("tree"), zero.alias("rank"), F.col("root").alias("digest"), "root",
                                 F.lit(None).cast("string").alias("subroot"), F.array().cast("array<string>").alias("path"))
    numbers = manifest.trees.select(zero.alias("tree"), F.col("number").alias("rank"))
    for level in range(len(manifest.top) - 1, -1, -1):
        asked = numbers.select("tree", F.shiftright("rank", DIGIT * level).alias("rank")).distinct()
        nodes = _step(nodes, manifest.top[level], asked, _descend, _NODE)
    nodes = nodes.select(F.col("rank").alias("tree"), zero.alias("rank"), "digest", "root", F.col("digest").alias("subroot"), "path")
    for level in range(len(manifest.below) - 1, 0, -1):
        asked = manifest.leaves.select("tree", F.shiftright("rank", DIGIT * level).alias("rank")).distinct()
        nodes = _step(nodes, manifest.below[level], asked, _descend, _NODE)
    id_type = manifest.leaves.schema["doc_id"].dataType.simpleString()
    proofs = _step(nodes, manifest.below[0], manifest.leaves.select("tree", "rank", "doc_id", "claimed"), _prove,
                   f"doc_id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
