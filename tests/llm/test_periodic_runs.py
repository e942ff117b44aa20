"""Periodic word runs against brute force; all texts are made up."""

import hashlib
import random

import pyarrow as pa
import pytest

from leadlens.llm import periodic_runs


def brute_force(w):
    found = {}
    for p in range(1, len(w) // 3 + 1):
        i = 0
        while i < len(w) - p:
            start = i
            while i < len(w) - p and w[i] == w[i + p]:
                i += 1
            if i > start and i + p - start >= max(24, 3 * p):
                found.setdefault((start, i + p), p)
            i += 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def repetitive(rng):
    words = []
    while len(words) < rng.choice([30, 100, 400, 900]):
        words += [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(1, 40))]
        at = rng.randrange(len(words))
        words += (words[at:at + rng.randint(1, 120)] * rng.randint(2, 6))[:rng.randint(1, 500)]
    return [str(x) for x in words[:1500]]


@pytest.mark.parametrize("seed", range(4))
def test_runs_match_brute_force(seed):
    rng = random.Random(seed)
    texts = [repetitive(rng) for _ in range(40)]
    a, b = ["0"], ["0", "1"]
    while len(b) < 1200:  # repeats everywhere, but never for long
        a, b = b, b + a
    texts += [b, ["x"] * 700, (["x"] * 99 + ["y"]) * 7, [*"abcdefgh"] * 3, [*"abcdefgh"] * 2]
    _, runs, hashes = periodic_runs._search(pa.array([" ".join(t) for t in texts]))
    for words, found, collapsed in zip(texts, runs, hashes):
        want = brute_force(words)
        assert [(r["start"], r["length"], r["period"]) for r in found] == want
        gone = {i for s, n, p in want for i in range(s + p, s + n)}
        assert collapsed == hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in gone).encode()).hexdigest()


def test_columns_pass_and_odd_texts_have_no_runs(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, " \t\n", "c"), (4, "no\xa0break " * 30, "d"), (4, "no\xa0break " * 30, "d"), (None, "y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = periodic_runs.find_periodic_runs(docs)
    assert got.columns == ["doc_id", "runs", "run_words", "runs", "collapsed_sha256"]
    found = got.toDF("doc_id", "label", "n", "runs", "hash").collect()
    assert [(r["doc_id"], r["label"], r["n"], len(r["runs"])) for r in found] == [
        (1, "a", 0, 0), (2, "b", 0, 0), (3, "c", 0, 0), (4, "d", 30, 1), (4, "d", 30, 1), (None, None, 1, 0)]
    assert periodic_runs.find_periodic_runs(docs.limit(0)).count() == 0


def test_a_very_long_text_is_searched_whole():
    words = [str(i) for i in range(60_000)] + [f"r{i}" for i in range(20_000)] * 3 + ["end"]
    _, runs, _ = periodic_runs._search(pa.array([" ".join(words)]))
    assert runs == [[{"start": 60_000, "length": 60_000, "period": 20_000}]]
