"""A small documents table with odd rows, made up for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, __starts int"


def made_up_rows() -> list[tuple]:
    """Texts of random words with copies, near copies, shared passages, repeats, and odd rows.

    The columns ``kept`` and ``__starts`` are there to clash with names that operators use.
    """
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghiklmnoprstuvwy", k=draw.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    texts = [prose(draw.randint(60, 200)) for _ in range(40)]
    passage = prose(60)
    texts += [f"{prose(30)}\n{passage}\n{prose(30)}" for _ in range(4)]
    texts += [texts[0], texts[0].replace(" ", "\n", 3), texts[1] + " end", "x" + texts[1][1:], "é" * 300, "ab " * 500]
    texts += [None, None, "", " ", "\n", "one", "One", "12 345 !!", prose(30_000), "á \U0001f600 <|endoftext|>"]
    rows = [(i, text, "en" if i % 2 else None, None if i % 5 == 0 else "s", None, "clash", i) for i, text in enumerate(texts)]
    return [*rows, rows[3], (None, texts[4], None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
