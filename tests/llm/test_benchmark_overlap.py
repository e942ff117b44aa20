"""Benchmark passages in documents against brute force; all texts are made up."""

import hashlib
import random
import re

import pytest

from leadlens.llm import benchmark_overlap as overlap

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def plain_words(text):
    lower = (text or "").translate(str.maketrans(overlap.ascii_uppercase, overlap.ascii_lowercase))
    return [w for w in re.split(overlap.GAPS, lower) if w]


def brute_force(text, items):
    w, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        x = plain_words(item)
        for k in range(max(1, len(x) - 9) if x else 0):
            window = x[k:k + 10]
            for i in range(len(w) - len(window) + 1):
                if w[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found |= {str(item_id)} - {"None"}
    return len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(2)
    vocabulary = ["the", "of", "And", "É", "naïve", "x1", *(f"w{i}" for i in range(30))]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.choice([1, 2, 3, 9, 10, 11, 30]))) for i in range(12)]
    items += [(12, items[5][1]), (12, items[5][1]), (None, text(12)), (20, None), (21, " ?! "), (22, "a a a a a a a a a a a")]
    texts = [f"{text(20)} {t}! {text(8)}" for _, t in items if t] + [items[5][1].upper(), None, "", "of", "a-" * 40, text(3000)]
    return items, [*texts, texts[0]]


def test_matches_brute_force(spark, made_up):
    items, texts = made_up
    docs = spark.createDataFrame([(i if i else None, t, "en", "s", 1) for i, t in enumerate(texts)], DOCS)
    docs = docs.selectExpr("*", "1 AS token", "2 AS place", "'x' AS spans", "3 AS item_id")  # names used inside
    got = overlap.mark_overlaps(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"]: tuple(r)[1:] for r in got.collect()} == {
        i if i else None: brute_force(t, items) for i, t in enumerate(texts)}
    assert got.count() == len(texts)


def test_repeated_rows_are_judged_alike(spark, made_up):
    items, _ = made_up
    docs = spark.createDataFrame([(1, items[5][1], "en", "s", 1)] * 3, DOCS)
    rows = overlap.mark_overlaps(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(rows) == 3 and len(set(rows)) == 1 and rows[0]["n_hit"] == rows[0]["n_words"]


def test_empty_tables(spark, made_up):
    items = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some words here", "en", "s", 1)], DOCS)
    assert [tuple(r)[:4] for r in overlap.mark_overlaps(docs, items).collect()] == [(1, 3, 0, 0)]
    assert overlap.mark_overlaps(docs.limit(0), spark.createDataFrame(made_up[0], items.schema)).count() == 0


def test_registered_job_reads_both_tables(spark, made_up, tmp_path):
    items, texts = made_up
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    for r in overlap.benchmark_overlap(spark, str(tmp_path)).collect():
        want = brute_force(texts[r["doc_id"]], items)
        assert tuple(r)[1:] == (*want, want[1] > 0)
