"""Licence statements in texts, found by ordered signatures.

A text's words are runs of digits, letters and characters outside ASCII, with A-Z in lower case. A quick search
for the signatures' beginnings picks the texts that can hold a statement. There, each word that starts a
signature is tested against the signatures with that first word; the first that matches gives the statement.
A statement that lies inside another one is dropped. All of it works within a row on built-in functions, so
nothing is shuffled and one text's statements never meet another's.

A null or empty text has no words and no statements. Repeated rows are each reported, null ids too, and columns
other than the id and the text are ignored.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.functions.text import with_value
from vacancylake.llm.common import documents
from vacancylake.llm.license_signatures import Signature, signatures

# Characters between words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Words that a signature can look at; the longest notice takes fewer.
SPAN = 48
# Phrases that are always looked for, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

WORD_END = "(?![^ ])"


def _n_words(text: Column) -> Column:
    """Words of a text with single spaces between them."""
    return F.when(text == "", 0).otherwise(F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("long")


def _rules(rules: list[Signature]) -> Column:
    """Map from a first word to its signatures in order, as a constant."""
    by_word = defaultdict(list)
    for rule in rules:
        by_word[rule.first_word].append({"label": rule.label, "pattern": f"^(?:{rule.pattern}){WORD_END}", "score": rule.score})
    return F.from_json(F.lit(json.dumps(by_word)), "map<string, array<struct<label: string, pattern: string, score: double>>>")


def _gate(rules: list[Signature]) -> str:
    """The first two words of every signature and phrase; only the first where a group follows it.

    They are grouped by their first letters, so that most words are passed over after one comparison.
    """
    by_letters: dict[str, dict[str, list[str]]] = defaultdict(lambda: defaultdict(list))
    for pattern in dict.fromkeys([*PHRASES, *(rule.pattern for rule in rules)]):
        two = " ".join(pattern.split(" ")[:2])
        start = re.match("[a-z0-9]+", two)[0] if "(" in two else two
        by_letters[start[0]][start[1]].append(start[2:])
    groups = [
        f"{first}(?:{'|'.join(f'{second}(?:{"|".join(dict.fromkeys(rest))})' for second, rest in seconds.items())})"
        for first, seconds in by_letters.items()
    ]
    return f"(?<![^ ])(?:{'|'.join(groups)}){WORD_END}"


def _phrase_label(text: Column) -> Column:
    out = F.lit(None).cast("string")
    for phrase, label in PHRASES.items():
        out = F.when(text.rlike(f"^{phrase}{WORD_END}"), label).otherwise(out)
    return out


def _first_match(place: Column, table: Column) -> Column:
    """The statement at a place by the first signature that matches; its label is null if none does."""
    tried = F.transform(
        table[F.substring_index(place["text"], " ", 1)],
        lambda rule: F.struct(rule["label"], rule["score"], F.regexp_substr(place["text"], rule["pattern"]).alias("match")),
    )
    return with_value(
        F.get(F.filter(tried, lambda t: t["match"].isNotNull()), F.lit(0)),
        lambda best: F.struct(
            place["start"].alias("start"),
            (place["start"] + _n_words(best["match"])).alias("end"),
            best["label"].alias("label"),
            best["score"].alias("score"),
        ),
    )


def _not_enclosed(matches: Column) -> Column:
    """The matches that lie in no other one. Starts differ, so an enclosing one is among the SPAN before."""

    def enclosed(match: Column, i: Column) -> Column:
        before = F.slice(matches, F.greatest(i - SPAN + 1, F.lit(1)), F.least(i, F.lit(SPAN)))
        return F.exists(before, lambda other: other["end"] >= match["end"])

    return F.filter(matches, lambda match, i: ~enclosed(match, i))


def _found(words: Column, first_words: list[str], table: Column) -> Column:
    """The phrases and statements among a text's words."""
    starts = F.filter(F.transform(words, lambda word, i: F.when(word.isin(first_words), i)), lambda i: i.isNotNull())
    ahead = lambda i: F.struct(i.cast("long").alias("start"), F.array_join(F.slice(words, i + 1, SPAN), " ").alias("text"))

    def judged(places: Column) -> Column:
        phrases = F.transform(places, lambda p: F.struct(p["start"].alias("start"), _phrase_label(p["text"]).alias("label")))
        matches = F.filter(F.transform(places, lambda p: _first_match(p, table)), lambda s: s["label"].isNotNull())
        return F.struct(
            F.filter(phrases, lambda p: p["label"].isNotNull()).alias("phrases"), with_value(matches, _not_enclosed).alias("statements")
        )

    return with_value(F.transform(starts, ahead), judged)


def license_statements(docs: DataFrame, rules: list[Signature] | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, the ``phrases`` and the ``statements`` in its text.

    A phrase has its place ``start`` and its ``label``. A statement covers the words from ``start`` to before
    ``end``, and has a ``label`` and a ``score`` from 0 to 1.
    """
    rules = signatures() if rules is None else rules
    table, gate = _rules(rules), _gate(rules)
    first_words = sorted({rule.first_word for rule in rules} | {phrase.split(" ")[0] for phrase in PHRASES})

    def scanned(spaced: Column) -> Column:
        words = F.split(F.translate(spaced, ascii_uppercase, ascii_lowercase), " ")
        found = F.when(F.lower(spaced).rlike(gate), with_value(words, lambda w: _found(w, first_words, table)))
        return F.struct(_n_words(spaced).alias("n_words"), found.alias("found"))

    spaced = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), SEPARATORS, " "))
    texts = docs.select("doc_id", with_value(spaced, scanned).alias("scan"))
    found = texts.schema["scan"].dataType["found"].dataType
    listed = lambda name: F.coalesce(F.col(f"scan.found.{name}"), F.array().cast(found[name].dataType)).alias(name)
    return texts.select("doc_id", "scan.n_words", listed("phrases"), listed("statements"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document of a folder names; ``score`` is that of the surest statement."""
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return license_statements(documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        listed(F.col("phrases.label")).alias("base_labels"),
        listed(F.concat("phrases.label", "statements.label")).alias("labels"),
        F.coalesce(F.array_max("statements.score"), F.lit(0.0)).alias("score"),
    )
