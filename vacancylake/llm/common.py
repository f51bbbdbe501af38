"""Small pieces the text operators share: table access, kept columns, batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# The characters that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def with_neutral_names(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` on documents whose columns other than doc_id and text can't clash with names it adds.

    ``work`` returns the same columns in the same order, and they get their own names back.
    """
    names = [name if name in ("doc_id", "text") else f"column_{i}" for i, name in enumerate(docs.columns)]
    return work(docs.toDF(*names)).toDF(*docs.columns)


def release_memory() -> None:
    """Give back what Arrow holds in reserve: Spark keeps a worker for later tasks, and its memory with it."""
    pa.default_memory_pool().release_unused()


def text_blocks(batches: Iterator[pa.RecordBatch], max_chars: int = 4_000_000) -> Iterator[tuple[list, list[str]]]:
    """(ids, texts) of consecutive rows of about ``max_chars`` characters; a null text is empty.

    The first column holds the ids, the second the texts. One text is never cut, so a block
    exceeds the size by at most its last text.
    """
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py() or ""
            ids.append(key)
            texts.append(text)
            size += len(text)
            if size >= max_chars:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts
    release_memory()
