"""Corpus operators against brute force, on small texts made up for the tests."""

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from leadlens.llm import (
    grammar_files, mixing, pattern_packing, personal_data, quality_model, quality_votes,
    token_counts, vector_links,
)
from leadlens.llm.groups import connected
from leadlens.llm.tokenizing import token_counter, word_encoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 160))) for _ in range(25)]
    near = texts[0].split()
    near[30] = "changed"
    passage = " ".join(rng.choices(words, k=14))
    return [*texts, texts[0], " ".join(near), f"{texts[3]} {passage}", f"{passage}. {texts[4][:90]}", None, "", "  \n ",
            "One", "a b\tc", "spam " * 300, "É è <|endoftext|> ñ\xa0x\x85y  z", " ".join(texts) * 3,
            "Write to made.up@mail.example.com or +1 (555) 010-9999, 10.0.0.300 and 10.0.0.30, 4539 1488 0343 6467"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i + 1, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_token_counts_match_the_library(docs, texts, tmp_path):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    want = {i + 1: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}
    for _ in range(2):  # the second run reads its counts from the cache
        got = by_id(token_counts.count_tokens(docs, path, f"counts-{tmp_path.name}"))
        assert {k: r["n_tokens"] for k, r in got.items()} == want


def test_encoders_match_the_library_on_odd_white_space():
    odd = ["a  b \x1c c\x85d\xa0e", "don't, STOP!!! it's.", "x<|endoftext|> y", "<|ENDOFTEXT|>", "　１２ ½ q", "á, é.  "]
    counter, encoder = token_counter(f"{TOKENIZERS}/byte_bpe_50k.json"), word_encoder(f"{TOKENIZERS}/word_bpe_49k.json")
    assert counter.count(odd) == [len(counter.tokenizer.encode(t, add_special_tokens=False)) for t in odd]
    ids, lengths = encoder.encode(pa.array([*odd, None]))
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in odd]
    assert ids.tolist() == sum(want, []) and lengths.tolist() == [*map(len, want), 0]


def test_word_encoder_matches_the_library_on_capitals_with_marks():
    encoder = word_encoder(f"{TOKENIZERS}/word_bpe_49k.json")
    marks = [*map(chr, range(0x300, 0x370)), "\u0323\u030c", "\u20d7"]
    texts = [f"Some {letter}{mark}x, {letter}{mark}. AND {letter.lower()}{mark}x"
             for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" for mark in marks]
    ids, lengths = encoder.encode(pa.array(texts))
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert lengths.tolist() == [*map(len, want)] and ids.tolist() == sum(want, [])


def test_quality_statistics_and_filter(docs, texts):
    got = by_id(quality_votes.judge(quality_votes.with_stats(docs)).select("doc_id", "_quality.*", "kept", "base_failed"))
    for i, text in enumerate(texts):
        w = WORD.findall(text or "")
        windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(3)}
        assert (got[i + 1]["n_words"], got[i + 1]["n_repeat_words"]) == (len(w), len(repeated))
    assert got[1]["kept"] and got[texts.index("spam " * 300) + 1]["base_failed"]
    assert quality_votes.keep_good(docs).columns == docs.columns


def test_classifier_separates_held_out_labels(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = quality_model.quality_scores(spark, base).where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows)


def test_mix_reaches_its_targets(docs):
    rows = docs.select("doc_id", mixing.source_name(docs["source"]).alias("_source"), mixing.word_count(docs["text"]).alias("_size"))
    got = mixing.queue_documents(rows, mixing.source_targets(rows)).collect()
    assert all(0 <= r["taken"] <= 2 * r["_size"] for r in got)
    for source in {r["_source"] for r in got}:
        mine = [r for r in got if r["_source"] == source]
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= 1
    assert abs(sum(r["taken"] for r in got) - 1.5 * sum(r["_size"] for r in got)) <= 5


def test_token_files_round_trip(docs, texts):
    path, start = f"{TOKENIZERS}/word_bpe_49k.json", 0
    library = Tokenizer.from_file(path)
    got = by_id(grammar_files.read_token_files(grammar_files.write_token_files(docs, path, 2)))
    for i, text in enumerate(texts):
        want = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[i + 1]["start"], bytes(got[i + 1]["ids"])) == (start, want.tobytes())
        start += len(want)


def test_reading_token_blocks_keeps_no_memory():
    ids, lengths = np.arange(200_000, dtype=np.uint32) % 50_000, [50_000, 0, 150_000]
    rules, expands, seq = grammar_files.compress(ids, 50_000)
    block = pa.RecordBatch.from_pylist([{
        "shard": 0, "block": 0, "shard_start": 5, "first_symbol": 50_000, "doc_ids": [1, 2, None], "lengths": lengths,
        "rules": rules.tobytes(), "expands": expands.tobytes(), "before": 10,
        "symbols": grammar_files.pack_symbols(seq, 50_000 + len(rules))}], grammar_files._ARROW_BLOCK.append(pa.field("before", pa.int64())))
    read = lambda: [row for batch in grammar_files._read_blocks([block]) for row in batch.to_pylist()]
    assert [(r["doc_id"], r["start"], r["n_tokens"]) for r in read()] == [(1, 15, 50_000), (2, 50_015, 0), (None, 50_015, 150_000)]
    assert b"".join(r["ids"] for r in read()) == ids.tobytes()
    tracemalloc.start()
    try:
        held = tracemalloc.get_traced_memory()[0]
        for _ in range(5):
            read()
        assert tracemalloc.get_traced_memory()[0] - held < ids.nbytes
    finally:
        tracemalloc.stop()


def test_grammar_decodes_any_range():
    ids = np.tile(np.arange(50, dtype=np.uint32), 200)
    rules, expands, seq = grammar_files.compress(ids, 100)
    assert len(seq) < len(ids) / 4 and (grammar_files.expand(seq, rules, 100) == ids).all()
    assert (grammar_files.decode_range(rules, expands, seq, 100, 777, 1234) == ids[777:1234]).all()


@pytest.mark.parametrize("first_symbol", [1000, 65_530, 200_000])
def test_grammar_leaves_no_frequent_pair(first_symbol):
    rng = np.random.default_rng(2)
    phrases = rng.integers(0, 1000, (300, 100))
    ids = np.concatenate([*phrases[rng.integers(0, 300, 12_000)], np.full(5001, 7)]).astype(np.uint32)
    rules, _, seq = grammar_files.compress(ids, first_symbol)
    pairs = Counter(zip(seq[:-1].tolist(), seq[1:].tolist()))
    assert len(rules) and max(pairs.values()) < grammar_files.LEAST_REPEATS
    for n in range(len(seq) - 9, len(seq) + 1):
        raw = grammar_files.pack_symbols(seq[:n], first_symbol + len(rules))
        assert (grammar_files.unpack_symbols(raw, first_symbol + len(rules)) == seq[:n]).all()
    assert (grammar_files.expand(seq, rules, first_symbol) == ids).all()


def test_packing_uses_every_piece_once(docs):
    rows = pattern_packing.pack_documents(docs).collect()
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 4096 and len(ends) <= -(-sum(ends.values()) // 4096) + 1


def test_packed_sequences_hold_the_tokens_of_every_text(docs, texts):
    rows = pattern_packing.pack_documents(docs).collect()
    sequences = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        sequences[r["sequence_id"]] += bytes(r["ids"])
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        ids = np.frombuffer(sequences[r["sequence_id"]], "<u4")[r["offset"]:r["offset"] + r["length"]]
        found[r["doc_id"]] += ids.tolist()
    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    for i, text in enumerate(texts):
        assert found[i + 1] == [*library.encode(text or "", add_special_tokens=False).ids, 1]


def test_personal_data_spans(docs, texts):
    found = by_id(personal_data.find_spans(docs.select("doc_id", "text")))[len(texts)]["found"]
    strict = [(personal_data.KINDS[s["kind"]], texts[-1][s["start"]:s["end"]]) for s in found if s["pattern"] < 0]
    assert strict == [("email", "made.up@mail.example.com"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.30"),
                      ("card", "4539 1488 0343 6467")]
    masked = by_id(personal_data.mask_personal_data(docs))
    assert "[email]" in masked[len(texts)]["text"] and masked[1]["text"] == texts[0]


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((300, 16))
    x[100:160] = x[:60] + 0.15 * rng.standard_normal((60, 16))
    x[200] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    got = {r["vec_id"]: r for r in vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, vector array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert sum(got[i]["n_links"] for i in range(300)) >= 0.98 * want.sum() > 0
    assert all(got[i]["n_links"] <= want[i] for i in range(300)) and got[901]["component_id"] == 901


@pytest.mark.parametrize(("n", "d"), [(10_000, 64), (2_000_000, 64), (2_000_000, 3)])
def test_near_vectors_share_a_cap_at_any_scale(n, d):
    rng = np.random.default_rng(8)
    x, y = rng.standard_normal((2, 4000, d))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.95 * x + np.sqrt(1 - 0.95 ** 2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    plan = vector_links.cap_plan(n, d)
    held = [set(zip(*(part.tolist() for part in vector_links.caps_of(v, plan)))) for v in (x, y)]
    assert len({row for row, _ in held[0] & held[1]}) == 4000


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)]
    got = {r["node"]: r["component"] for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {got[i] for i in range(10, 41)} == {10} and {got[i] for i in range(100, 130)} == {100}


def test_personal_data_job_counts_every_kind(spark, docs, texts, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = by_id(personal_data.personal_data(spark, str(tmp_path)))
    assert tuple(got[len(texts)][f"n_{kind}"] for kind in personal_data.KINDS) == (1, 1, 1, 1)
    assert sum(r["n_email"] + r["n_ip"] + r["n_card"] + r["n_phone"] for r in got.values()) == 4


def test_stages_keep_the_document_columns(spark, docs):
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    assert kept.where("doc_id = 26").count() == 0  # an exact copy of document 1
