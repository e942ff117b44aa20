"""The manifest and its proofs against a tree built in plain Python; all rows are made up."""

import hashlib

import pytest

from leadlens.llm.dataset_manifest import build_manifest, prove_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def whole_tree(nodes):
    """The root, and for every node the (is left, digest) steps up to it."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, mine in enumerate(steps):
            other = at[k] ^ 1
            mine.append((other < at[k], nodes[other] if other < len(nodes) else ""))
            at[k] //= 2
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], steps


def expected(rows, received):
    languages = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r[0], leaf(r), leaf(received(r))) for r in rows if r[2] == x) for x in languages]
    trees = [whole_tree([x[1] for x in g]) for g in groups]
    root, tops = whole_tree([t[0] for t in trees])
    for group, (subroot, steps), top in zip(groups, trees, tops):
        for (doc_id, own, now), path in zip(group, steps):
            for left, other in path + top:
                now = digest(other, now) if left else digest(now, other)
            yield doc_id, own, subroot, root, digest(*(d for _, d in path + top)), now, now == root


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 64}, {"en": 65, None: 3}, {"en": 4200, "de": 129, "É": 1, "": 2, None: 64}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rows, doc_id = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            doc_id += 7
            rows.append((doc_id * 31 % 50_021, None if doc_id % 5 == 0 else "s", lang, None if doc_id % 3 == 0 else doc_id,
                         None if doc_id % 11 == 0 else "é" * (doc_id % 4)))
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "n_chars + if(doc_id % 4 = 0, 1, 0) AS back", "'x' AS digest", "1 AS rank", "2 AS tree")  # names used inside
    changed = lambda r: r if r[0] % 4 or r[3] is None else (*r[:3], r[3] + 1, r[4])
    got = prove_rows(build_manifest(docs, {"n_chars": "back"})).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, changed))


def test_repeated_rows_and_missing_ids_have_their_own_leaves(spark):
    rows = [(None, "s", "en", 1, "a")] * 70 + [(1, "s", "en", 1, "b")] * 140
    got = prove_rows(build_manifest(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(got) == 210 and all(r["verified"] for r in got)
    assert {r["root"] for r in got} == {whole_tree([leaf(r) for r in rows])[0]}


def test_an_empty_table_has_no_root(spark):
    manifest = build_manifest(spark.createDataFrame([], SCHEMA))
    assert manifest.root.count() == 0 and prove_rows(manifest).count() == 0
