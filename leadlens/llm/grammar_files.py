"""Token-id files compressed by Re-Pair grammars.

Documents are written in ascending id order, cut into shards by range. Inside
a shard, blocks of ids are compressed by replacing frequent id pairs with new
symbols until no frequent pair is left; a block stores its rules, the number of ids that
each new symbol expands to, and the shortened sequence. Any range of ids can
then be decoded by looking up the symbols that cover it. Blocks are rows of a
Parquet dataset, so writes are atomic and any file system will do.

Defined cases: a null text is the empty text, which still gets its end id;
documents with a null id come first; repeated rows are written one after the
other; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.common import read_documents, stored
from leadlens.llm.tokenizing import release_memory, slices, word_encoder

BLOCK_IDS = 1 << 20
#: A pair becomes a rule when a block holds it at least this often.
LEAST_REPEATS = 24
_BUCKET_BITS = 20

BLOCK_SCHEMA = ("shard int, block int, shard_start long, first_symbol int, doc_ids array<long>, lengths array<int>, "
                "rules binary, expands binary, symbols binary")


def _bucket(pair: np.ndarray) -> np.ndarray:
    return ((pair * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)


def pair_up(seq: np.ndarray, next_symbol: int) -> tuple[np.ndarray, np.ndarray]:
    """One round: replace the frequent pairs of `seq`; returns the shorter sequence and the new rules."""
    pair = (seq[:-1].astype(np.uint64) << np.uint64(32)) | seq[1:]
    bucket = _bucket(pair)
    often = np.bincount(bucket, minlength=1 << _BUCKET_BITS) >= LEAST_REPEATS
    at = np.flatnonzero(often[bucket])
    pair, bucket = pair[at], bucket[at]
    in_order = np.sort(pair)
    starts = np.flatnonzero(np.concatenate((in_order[:1] == in_order[:1], in_order[1:] != in_order[:-1])))
    counts = np.diff(np.append(starts, len(in_order)))
    best = np.argsort(-counts, kind="stable")
    keys = in_order[starts[best[counts[best] >= LEAST_REPEATS]]]
    # A bucket names one pair, its most frequent; others get their turn in a later round.
    keys = keys[np.sort(np.unique(_bucket(keys), return_index=True)[1])]
    named = np.full(1 << _BUCKET_BITS, -1, np.int64)
    named[_bucket(keys)] = np.arange(len(keys))
    rule = named[bucket]
    same = rule >= 0
    same[same] = keys[rule[same]] == pair[same]
    at, new = at[same], rule[same] + next_symbol
    # Where pairs overlap in a row, every other one is replaced, from the left.
    apart = np.concatenate((at[:1] >= 0, np.diff(at) > 1))
    pick = (np.arange(len(at)) - np.flatnonzero(apart)[np.cumsum(apart) - 1]) % 2 == 0
    at, new = at[pick], new[pick]
    out = seq.copy()
    out[at] = new
    keep = np.ones(len(seq), bool)
    keep[at + 1] = False
    rules = np.stack([keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)], axis=1)
    return out[keep], rules.astype(np.uint32)


def compress(ids: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rules (two symbols each), the number of ids each expands to, and the shortened sequence."""
    seq, rules, expands = ids.astype(np.uint32), np.zeros((0, 2), np.uint32), np.zeros(0, np.int64)
    while len(seq) > 1:
        seq, new = pair_up(seq, first_symbol + len(rules))
        if not len(new):
            break
        known = np.concatenate((np.ones(first_symbol, np.int64), expands))
        expands = np.concatenate((expands, known[new].sum(axis=1)))
        rules = np.concatenate((rules, new))
    return rules, expands.astype(np.uint32), seq


def pack_symbols(seq: np.ndarray, symbols: int) -> bytes:
    """The lower 16 bits of each symbol, then one plane for each higher bit that this many symbols need."""
    planes = [np.packbits((seq >> bit & 1).astype(np.uint8)) for bit in range(16, (symbols - 1).bit_length())]
    return b"".join([seq.astype("<u2").tobytes(), *(p.tobytes() for p in planes)])


def unpack_symbols(raw: bytes | pa.Buffer, symbols: int) -> np.ndarray:
    """The sequence behind `pack_symbols`."""
    planes = max(0, (symbols - 1).bit_length() - 16)
    eights, rest = divmod(len(raw), 16 + planes)  # bytes that eight symbols take
    n = 8 * eights + max(0, rest - planes) // 2
    seq = np.frombuffer(raw, "<u2", n).astype(np.uint32)
    for i, plane in enumerate(np.frombuffer(raw, np.uint8, offset=2 * n).reshape(planes, -(-n // 8))):
        seq |= np.unpackbits(plane, count=n).astype(np.uint32) << np.uint32(16 + i)
    return seq


def expand(seq: np.ndarray, rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids behind a sequence of symbols."""
    while len(seq) and int(seq.max()) >= first_symbol:
        made = seq >= first_symbol
        out = np.repeat(seq, 1 + made)
        at = np.flatnonzero(made)
        at = at + np.arange(len(at))
        pair = rules[seq[made].astype(np.int64) - first_symbol]
        out[at], out[at + 1] = pair[:, 0], pair[:, 1]
        seq = out
    return seq


def decode_range(rules: np.ndarray, expands: np.ndarray, seq: np.ndarray, first_symbol: int, start: int, stop: int):
    """Ids start..stop of a block, expanding only the symbols that cover them."""
    sizes = np.ones(len(seq), np.int64)
    made = seq >= first_symbol
    sizes[made] = expands[seq[made].astype(np.int64) - first_symbol]
    ends = np.cumsum(sizes)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[a - 1]) if a else 0
    return expand(seq[a:b], rules, first_symbol)[start - skipped:stop - skipped]


def _write_blocks(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, block, start = word_encoder(path), TaskContext.get().partitionId(), 0, 0
        first_symbol = encoder.vocab_size
        docs: list[int | None] = []
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            rules, expands, seq = compress(np.concatenate([ids for ids, _ in held]), first_symbol)
            row = {"shard": shard, "block": block, "shard_start": start, "first_symbol": first_symbol, "doc_ids": docs,
                   "lengths": np.concatenate([n for _, n in held]), "rules": rules.tobytes(),
                   "expands": expands.tobytes(), "symbols": pack_symbols(seq, first_symbol + len(rules))}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW_BLOCK)

        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                ids, lengths = encoder.encode(part.column("text"))
                held.append((np.insert(ids, np.cumsum(lengths), np.uint32(end_id)), lengths + 1))
                docs.extend(part.column("doc_id").to_pylist())
                if sum(len(ids) for ids, _ in held) >= BLOCK_IDS:
                    yield flush()
                    block, start = block + 1, start + sum(len(ids) for ids, _ in held)
                    docs, held = [], []
                    release_memory()
        if docs:
            yield flush()
        docs, held = [], []
        release_memory()
    return run


_ARROW_BLOCK = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("shard_start", pa.int64()), ("first_symbol", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
    ("rules", pa.binary()), ("expands", pa.binary()), ("symbols", pa.binary())])


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode, order and compress the documents; returns the written blocks, read back."""
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    ordered = rows.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(_write_blocks(tokenizer, end_id), BLOCK_SCHEMA), "token-blocks")


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            at = lambda name: batch.column(name)[row]
            first = at("first_symbol").as_py()
            rules = np.frombuffer(at("rules").as_buffer(), np.uint32).reshape(-1, 2)
            ids = expand(unpack_symbols(at("symbols").as_buffer(), first + len(rules)), rules, first)
            lengths = np.asarray(at("lengths").values, np.int64)
            ends = np.cumsum(lengths)
            # Arrow never lets go of slices of a memoryview, so the ids are handed over as one buffer.
            places = pa.py_buffer((4 * np.append(0, ends)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                at("doc_ids").values.cast(pa.int64()),
                pa.array(ends - lengths + at("shard_start").as_py() + at("before").as_py(), pa.int64()),
                pa.array(lengths, pa.int64()),
                pa.Array.from_buffers(pa.binary(), len(lengths), [None, places, pa.py_buffer(ids.astype("<u4"))]),
            ], ["doc_id", "start", "n_tokens", "ids"])
            del ids
            release_memory()


def read_token_files(blocks: DataFrame) -> DataFrame:
    """One row per document: its id, where its ids start in the whole corpus, how many, and the ids."""
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(starts), "shard").mapInArrow(
        _read_blocks, "doc_id long, start long, n_tokens long, ids binary")


def token_files(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and return position, length and checksum of each as read back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    blocks = write_token_files(read_documents(spark, base_dir), tokenizer, end_id=2)
    return read_token_files(blocks).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
