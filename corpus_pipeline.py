"""From crawled documents to packed training sequences, in five stages.

Each stage works on all that the one before it kept, and its result is written to the shared folder
before the next one starts, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.llm.common import documents
from vacancylake.llm.exact_dedup import without_copies
from vacancylake.llm.language_id import known_languages
from vacancylake.llm.near_dedup import one_of_each_group
from vacancylake.llm.packing import pack_documents
from vacancylake.llm.repeated_passages import without_repeats
from vacancylake.llm.tokens import tokenizer_json
from vacancylake.session import materialize


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in some language; those without letters go."""
    return known_languages(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, which share most of their runs of five words."""
    return one_of_each_group(docs, words=5)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that repeat elsewhere; n_chars follows the text."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their token ids, packed into sequences."""
    return pack_documents(docs, tokenizer_json("byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passages", drop_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
