"""Token counts per document, from a cache keyed by content.

Counts are stored under the digest of a text and the digest of the tokenizer
file with its library version. A run joins the corpus with the stored counts,
encodes each distinct unseen text once and appends the new counts, so a rerun
after a small change encodes only what changed, and a new tokenizer never
reads counts of an old one. Only digests travel for known texts; equal texts
are reduced to one before the shuffle.

Defined cases: a null text counts as the empty text (no tokens); repeated rows
each get their count; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import append_batch, folder_key, read_batches, read_documents
from leadlens.llm.tokenizing import slices, token_counter

CACHE_SCHEMA = "digest binary, n_tokens long"


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file and the library that reads it."""
    import tokenizers

    with open(path, "rb") as f:
        return hashlib.sha256(f.read() + tokenizers.__version__.encode()).hexdigest()[:24]


def content_digest(text: Column) -> Column:
    """SHA-256 of the text as the tokenizer sees it: byte-level tokenizers have no normaliser, so all of it."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _encode_misses(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(path)
        for batch in batches:
            for part in slices(batch, "text"):
                counts = counter.count(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("digest"), pa.array(counts, pa.int64())],
                                                 ["digest", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """`docs` without its text, with `n_bytes` and `n_tokens`; new counts are added to the table `cache`."""
    spark = docs.sparkSession
    name = f"{cache}/{tokenizer_version(tokenizer)}"
    text = F.coalesce(F.col("text"), F.lit(""))
    distinct = docs.select(content_digest(F.col("text")).alias("digest"), text.alias("text")).groupBy("digest").agg(
        F.first("text").alias("text"))
    misses = distinct.join(read_batches(spark, name, CACHE_SCHEMA), "digest", "left_anti")
    append_batch(misses.mapInArrow(_encode_misses(tokenizer), CACHE_SCHEMA), name)
    counts = read_batches(spark, name, CACHE_SCHEMA).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    rest = [docs[c] for c in docs.columns if c not in ("text", "digest", "n_bytes", "n_tokens")]
    keyed = docs.select(*rest, F.octet_length(text).cast("long").alias("n_bytes"),
                        content_digest(F.col("text")).alias("digest"))
    return keyed.join(counts, "digest").drop("digest")


def token_counts(spark: SparkSession, base_dir: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes, tokens and whether the text exceeds `limit` tokens, for every document."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    out = count_tokens(docs, tokenizer, f"token-counts-{folder_key(base_dir)}")
    return out.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
