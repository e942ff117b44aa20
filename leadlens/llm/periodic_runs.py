"""Find periodic runs of words in texts by string synchronising sets.

A run is a longest stretch of consecutive words that repeats with some smallest
period, at least three times and over at least 24 words. Comparing every pair
of places would take the square of a text's length, so for every scale t = 8,
16, 32, ... only a few places are kept: those where the hash of the next t
words is the least within reach. Whether a place is kept depends only on the
2t words that follow it, so in a run the kept places repeat with the run's
period. Two kept places with equal context, 3t to 6t words apart, propose
their distance as a period, and the stretch around them is grown to both
sides. Regions that repeat with a period of t / 3 or less have no usable least
hash; periods below 24 are therefore found directly, by comparing the words
with themselves moved by that period. Every stretch is checked word by word.

All texts of an Arrow batch are searched together, with a separator that
equals no word between them; tasks hold one slice of texts at a time.

Defined cases: a null or blank text has no words and no runs; repeated rows are
searched alike; an empty table gives an empty result; other columns of the
input pass through, whatever their names are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from leadlens.llm.tokenizing import slices

LEAST_LENGTH = 24
LEAST_REPEATS = 3
FIRST_SCALE = 8
#: Runs this short still make a region too periodic for the first scale.
SHORT = 8
RUN_TYPE = "array<struct<start:long,length:long,period:long>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_NEVER = np.uint64(2**64 - 1)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """64-bit names of pairs; the order of the pair matters."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(1)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _direct_runs(x: np.ndarray, period: int) -> np.ndarray:
    """(start, end, period) of stretches that repeat with a small period."""
    same = np.flatnonzero(x[:-period] == x[period:]) if len(x) > period else np.empty(0, np.int64)
    if not len(same):
        return np.empty((0, 3), np.int64)
    cut = np.flatnonzero(np.diff(same) > 1)
    first, last = same[np.r_[0, cut + 1]], same[np.r_[cut, len(same) - 1]]
    runs = np.stack([first, last + 1 + period, np.full(len(first), period)], axis=1)
    return runs[runs[:, 1] - runs[:, 0] >= max(SHORT, LEAST_REPEATS * period)]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Of stretches with the same ends, the one with the smallest period; the others are its multiples."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _kept_places(names: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising set: places whose next `scale` words, or those after them, have the least name in reach."""
    names = names.copy()
    periodic = runs[(runs[:, 2] * 3 <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    if len(periodic):
        edge = np.zeros(len(names) + 1, np.int64)
        np.add.at(edge, periodic[:, 0], 1)
        np.add.at(edge, np.minimum(periodic[:, 1] - scale + 1, len(names)), -1)
        names[np.cumsum(edge[:-1]) > 0] = _NEVER
    least, width = names, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])  # over scale + 1 places
    n = len(least)
    return np.flatnonzero(((least == names[:n]) | (least == names[scale:scale + n])) & (least != _NEVER))


def _grow(levels: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words agree from i and j on, and how many before them."""
    ahead, behind = np.zeros(len(i), np.int64), np.zeros(len(i), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        names, step, more = levels[k], 1 << k, True
        while more:
            fits = j + ahead < len(names)
            after = fits & (names[np.where(fits, i + ahead, 0)] == names[np.where(fits, j + ahead, 0)])
            fits = i - behind >= step
            before = fits & (names[np.where(fits, i - behind - step, 0)] == names[np.where(fits, j - behind - step, 0)])
            ahead += step * after
            behind += step * before
            more = k == len(levels) - 1 and bool(after.any() or before.any())  # below the longest step, one step is enough
    return ahead, behind


def _scale_runs(levels: list[np.ndarray], scale: int, runs: np.ndarray) -> np.ndarray:
    """(start, end, period) of stretches whose period is 3 to 6 times the scale."""
    places = _kept_places(levels[scale.bit_length() - 1], scale, runs)
    context = levels[scale.bit_length()]
    places = places[places < len(context)]
    places = places[np.argsort(context[places], kind="stable")]
    names, found, step = context[places], [], 1
    while step < len(places):
        apart = places[step:] - places[:-step]
        near = (names[step:] == names[:-step]) & (apart < 6 * scale)
        if not near.any():
            break
        near &= apart >= 3 * scale
        found.append(np.stack([places[:-step][near], places[step:][near]], axis=1))
        step += 1
    if not found:
        return np.empty((0, 3), np.int64)
    i, j = np.concatenate(found).T
    ahead, behind = _grow(levels, i, j)
    grown = np.unique(np.stack([i - behind, j + ahead, j - i], axis=1), axis=0)
    return grown[grown[:, 1] - grown[:, 0] >= LEAST_REPEATS * grown[:, 2]]


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """(start, end, period) of every run, by start and period.

    `words` are word numbers with a different negative number after each text;
    `longest` is the number of words in the longest text.
    """
    runs = [np.empty((0, 3), np.int64), *(_direct_runs(words, p) for p in range(1, min(3 * FIRST_SCALE, longest // 3 + 1)))]
    runs = _smallest_periods(np.concatenate(runs))
    scale, levels = FIRST_SCALE, []
    if 3 * LEAST_REPEATS * scale <= longest:
        levels = [_mix(words.astype(np.uint64), words.astype(np.uint64))]
    while 3 * LEAST_REPEATS * scale <= longest:
        while len(levels) <= min(longest.bit_length() - 1, scale.bit_length() + 2):
            last, step = levels[-1], 1 << (len(levels) - 1)
            levels.append(_mix(last[:-step], last[step:]))
        more = _scale_runs_exact(words, levels, scale, runs)
        runs = _smallest_periods(np.concatenate([runs, more]))
        scale *= 2
    runs = runs[runs[:, 1] - runs[:, 0] >= LEAST_LENGTH]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _scale_runs_exact(words: np.ndarray, levels: list[np.ndarray], scale: int, runs: np.ndarray) -> np.ndarray:
    """Runs of one scale whose words were compared themselves, not only their names."""
    found = _scale_runs(levels, scale, runs)
    good = [bool((words[a:b - p] == words[a + p:b]).all()) for a, b, p in found.tolist()]
    return found[np.array(good, bool)]


def _numbered(split: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts, each followed by its own separator, and where each text starts."""
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    flat = pa.array([w for words in split for w in words], pa.large_binary())
    codes = pc.dictionary_encode(flat).indices.to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]]) if len(split) else sizes
    numbers = np.empty(len(codes) + len(split), np.int64)
    ends = starts + sizes
    inside = np.ones(len(numbers), bool)
    inside[ends] = False
    numbers[inside], numbers[ends] = codes, -1 - np.arange(len(split))
    return numbers, starts


def _search(texts: pa.Array) -> tuple[list[int], list[list[dict]], list[str]]:
    """Word count, runs and hash of the collapsed text, for every text."""
    split = [t.encode().split() if t else [] for t in texts.to_pylist()]  # bytes split at ASCII white space alone
    runs: list[list[dict]] = [[] for _ in split]
    # Texts of like length are searched together, so that a long one does not make the others go through its scales.
    order = sorted((i for i, w in enumerate(split) if len(w) >= LEAST_LENGTH), key=lambda i: len(split[i]).bit_length())
    while order:
        same = len(split[order[0]]).bit_length()
        group = [i for i in order if len(split[i]).bit_length() == same]
        order = order[len(group):]
        numbers, starts = _numbered([split[i] for i in group])
        found = find_runs(numbers, max(len(split[i]) for i in group))
        owner = np.searchsorted(starts, found[:, 0], side="right") - 1
        for k, (a, b, p) in zip(owner.tolist(), found.tolist()):
            runs[group[k]].append({"start": a - int(starts[k]), "length": b - a, "period": p})
    return [len(w) for w in split], runs, [_collapsed(w, r) for w, r in zip(split, runs)]


def _collapsed(words: list[bytes], runs: list[dict]) -> str:
    """Hash of the text without the repeats: of every run, the words after its first period go."""
    if runs:
        keep = np.ones(len(words), bool)
        for r in runs:
            keep[r["start"] + r["period"]:r["start"] + r["length"]] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return hashlib.sha256(b" ".join(words)).hexdigest()


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """`docs` without its text, with `run_words`, `runs` (by start, then period) and `collapsed_sha256`.

    The last is the hash of the text that is left when every run keeps only its first period.
    """
    rows = docs.toDF(*["text" if c == "text" else f"c{i}" for i, c in enumerate(docs.columns)])
    keep = [c for c in rows.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, runs, hashes = _search(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(_RUN)),
                     pa.array(hashes, pa.string())], [*keep, "run_words", "runs", "collapsed_sha256"])

    schema = "".join(f"{c} {rows.schema[c].dataType.simpleString()}, " for c in keep)
    found = rows.mapInArrow(run, f"{schema}run_words long, runs {RUN_TYPE}, collapsed_sha256 string")
    return found.toDF(*[c for c in docs.columns if c != "text"], "run_words", "runs", "collapsed_sha256")
