"""Licence statements against plain Python loops, on texts made up for these tests."""

from __future__ import annotations

import random
import re

from vacancylake.llm.license_signatures import signatures
from vacancylake.llm.licenses import PHRASES, document_licenses, license_statements

SCHEMA = "doc_id bigint, text string, words int, places string, matches string"


def words_of(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_phrases(words: list[str]) -> list[tuple[int, str]]:
    parts = {tuple(phrase.split()): label for phrase, label in PHRASES.items()}
    return [(i, label) for i in range(len(words)) for part, label in parts.items() if tuple(words[i : i + len(part)]) == part]


COMPILED = [(rule, re.compile(f"(?:{rule.pattern})(?![^ ])")) for rule in signatures()]


def plain_statements(words: list[str]) -> list[tuple]:
    found = []
    for i in range(len(words)):
        ahead = " ".join(words[i : i + 48])
        for rule, pattern in COMPILED:
            match = pattern.match(ahead)
            if match:
                found.append((i, i + len(match[0].split(" ")), rule.label, rule.score))
                break
    return [m for m in found if not any(o[0] < m[0] and o[1] >= m[1] for o in found)]


def made_up_texts() -> list[str | None]:
    draw = random.Random(4)
    parts = [
        "GNU General Public License, version 3", "gnu general public license", "GPLv2 or later", "GPL-3.0-only", "LGPL 2.1",
        "MIT License", "MIT-License", "the MIT x11 license", "Apache License, Version 2.0", "apache\nlicense", "Apache 2.0",
        "CC BY-NC 4.0", "CC\tBY", "cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0", "BSD 3-Clause", "mit", "cc", "by",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file", "öffentlich", "license", "İ", "K",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "Apache Licenseé", "GNU",
    ]
    texts = [" ".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(80)]
    return [*texts, None, "", " .,\n", "MIT License", "word " * 3000 + "mit license", "mit license " * 500, "no licence here"]


def test_equals_plain_loops(spark):
    texts = made_up_texts()
    rows = [(i, text, 1, "clash", None) for i, text in enumerate(texts)]
    got = license_statements(spark.createDataFrame([*rows, rows[0], (None, "CC BY", 0, "", "")], SCHEMA)).collect()
    assert len(got) == len(rows) + 2
    for row in got:
        words = words_of("CC BY" if row.doc_id is None else texts[row.doc_id])
        assert row.n_words == len(words)
        assert [tuple(p) for p in row.phrases] == plain_phrases(words)
        assert [tuple(s) for s in row.statements] == plain_statements(words)


def test_signatures_are_usable():
    rules = signatures()
    assert len(rules) > 300
    assert all(rule.first_word.isalnum() and "," not in rule.label and 0 < rule.score <= 1 for rule in rules)
    known = {
        "this file is under the gnu general public license version 2 or any later version": "gpl-2.0-or-later",
        "gplv3": "gpl-3.0",
        "creative commons attribution sharealike 4 0": "cc-by-sa-4.0",
        "mozilla public license v2 0": "mpl-2.0",
    }
    for text, label in known.items():
        assert [s[2] for s in plain_statements(text.split())] == [label]


def test_stays_in_generated_and_builtin_code_without_shuffle(spark, docs, no_docs):
    plan = license_statements(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
    assert license_statements(docs).count() == docs.count()
    assert license_statements(no_docs).count() == 0


def test_stored_documents(spark, sf_tiny):
    got = document_licenses(spark, sf_tiny)
    assert got.where("n_base > 0 AND (base_labels = '' OR first_word > last_word OR score = 0)").count() == 0
    assert got.where("n_base = 0 AND (base_labels <> '' OR first_word IS NOT NULL)").count() == 0
