"""Prepare a document corpus for training: judge, deduplicate, mask, mix and pack.

Each stage takes the documents that its predecessor kept. `run` writes every
stage's result to the shared checkpoint folder and reads it back, so a lost
executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import read_documents, stored
from leadlens.llm.mixing import mix_documents
from leadlens.llm.pattern_packing import pack_documents
from leadlens.llm.personal_data import mask_personal_data
from leadlens.llm.quality_votes import keep_good
from leadlens.llm.shingle_links import keep_one_per_group


def drop_poor_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of documents whose 5-word shingles are at least 80% equal, one stays."""
    return keep_one_per_group(docs, width=5, percent=80)


def mask_private_parts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Personal data is replaced by its kind; documents stay."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sources are cut or repeated to their target sizes; a repeated document is a repeated row."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Training sequences: the token ids of all rows in pieces, each with its place in a sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("personal data", mask_private_parts),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of `base_dir`; returns the packed pieces."""
    docs = read_documents(spark, base_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
