"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A three-letter window is bound into one vector: the letters'
vectors, shifted by their place, are multiplied. A text is the sum of its windows, a language the sum
of its training texts, and a text gets the language whose profile has the largest cosine with it.

Profiles are learned from a bounded sample: at most about ``MAX_TEXTS_PER_LANGUAGE`` labelled texts of
each language, chosen by a hash of their id. Every text is then judged whole.

A text that is null or has no letter is ``und`` with score 0, as is every text if no row has a label.
Ties go to the language first in the alphabet. Null ids and repeated rows are judged like any others.
An empty table gives an empty result. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.llm.common import documents, text_blocks

DIMENSIONS = 1024
LETTERS = 64
MAX_TEXTS_PER_LANGUAGE = 10_000
SEED = 20_240_607
UNKNOWN = "und"
GUESS = pa.struct([("lang", pa.string()), ("score", pa.float64())])


@lru_cache(maxsize=1)
def _letter_classes() -> np.ndarray:
    """Class of each code point: 0 for what is no letter, 1 to 26 for a to z, the others share 27 to 63."""
    classes = np.zeros(0x110000, dtype=np.int32)
    for point in range(0x110000):
        if chr(point).isalpha():
            classes[point] = point - 96 if 97 <= point <= 122 else 27 + point % (LETTERS - 27)
    return classes


@lru_cache(maxsize=1)
def _placed_letters() -> np.ndarray:
    """Vectors of all letters at the first, second and third place of a window."""
    letters = np.random.default_rng(SEED).choice(np.array([-1, 1], dtype=np.int8), (LETTERS, DIMENSIONS))
    return np.stack([np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1), letters])


def _bound_vectors(windows: np.ndarray) -> np.ndarray:
    """One vector for each three-letter window."""
    first, second, third = _placed_letters()
    bound = first[windows // LETTERS**2] * second[windows // LETTERS % LETTERS] * third[windows % LETTERS]
    return bound.astype(np.float32)


def letter_windows(text: str) -> np.ndarray:
    """The three-letter windows of a text as numbers; words are one gap apart. Without letters, none."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4")
    letters = _letter_classes()[points]
    letters = letters[(letters > 0) | np.append(letters[1:] > 0, True)]
    if len(letters) < 3:
        return letters[:0]
    return letters[:-2] * LETTERS**2 + letters[1:-1] * LETTERS + letters[2:]


def vector_length(windows: np.ndarray) -> float:
    """Length of the sum of the windows' vectors; those of different windows are all but orthogonal."""
    ordered = np.sort(windows)
    ends = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True))
    counts = np.diff(ends, prepend=-1).astype(np.float64)
    return float(np.sqrt(DIMENSIONS * (counts @ counts)))


def language_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A profile for each language in ``labelled`` (doc_id, text, lang); languages are few.

    Tasks add up how much each window weighs in a language's texts. A profile is the sum of the windows'
    vectors with these weights, which equals the sum of the texts' vectors at length 1.
    """
    known = labelled.where("lang is not null and text is not null")
    share = known.groupBy("lang").agg((MAX_TEXTS_PER_LANGUAGE / F.count(F.lit(1))).alias("share"))
    place = F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = known.join(F.broadcast(share), "lang").where(place < F.col("share")).select("lang", "text")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights: dict[str, np.ndarray] = {}
        for languages, texts in text_blocks(batches):
            for language, text in zip(languages, texts, strict=True):
                if len(windows := letter_windows(text)):
                    own = weights.setdefault(language, np.zeros(LETTERS**3))
                    np.add.at(own, windows, 1 / vector_length(windows))
        for language, own in weights.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": [language] * len(used), "letters": used, "weight": own[used]})

    parts = sample.mapInArrow(weigh, "lang string, letters bigint, weight double")
    # At most languages x 64^3 rows.
    weights = parts.groupBy("lang", "letters").agg(F.sum("weight").alias("weight")).toPandas()
    profiles = {}
    for language, rows in weights.sort_values(["lang", "letters"]).groupby("lang"):
        profile = np.zeros(DIMENSIONS)
        for at in range(0, len(rows), 4096):
            part = rows.iloc[at : at + 4096]
            profile += part["weight"].to_numpy() @ _bound_vectors(part["letters"].to_numpy())
        profiles[language] = profile / np.linalg.norm(profile)
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with lang_pred and score, the cosine with the language's profile, between 0 and 1.

    The product of a text's vector with a profile is the sum of its windows' products, so these are
    computed once, for all windows there are.
    """
    names = list(profiles)
    matrix = np.array([profiles[name] for name in names], dtype=np.float32).reshape(-1, DIMENSIONS).T
    every = np.arange(LETTERS**3)
    products = np.concatenate([_bound_vectors(every[at : at + 4096]) @ matrix for at in range(0, len(every), 4096)])

    def guess(text: str) -> dict:
        windows = letter_windows(text)
        if not names or not len(windows):
            return {"lang": UNKNOWN, "score": 0.0}
        likeness = sum(products[windows[at : at + 100_000]].sum(axis=0) for at in range(0, len(windows), 100_000))
        best = int(likeness.argmax())
        return {"lang": names[best], "score": min(1.0, max(0.0, float(likeness[best]) / vector_length(windows)))}

    @F.arrow_udf("struct<lang:string,score:double>")
    def guesses(texts: pa.Array) -> pa.Array:
        return pa.array([guess(text.as_py() or "") for text in texts], GUESS)

    found = docs.withColumn("__guess", guesses.asNondeterministic()(docs["text"]))
    return found.select(*docs.columns, F.col("__guess.lang").alias("lang_pred"), F.col("__guess.score").alias("score"))


def is_held_out(doc_id: F.Column) -> F.Column:
    """Whether a document is set aside to measure accuracy: a quarter of them, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned without the documents that are held out."""
    docs = documents(spark, folder)
    profiles = language_profiles(docs.where(~is_held_out(docs["doc_id"])))
    found = identify_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose text has a language, all columns as they were: those without letters go.

    If no language can be learned because no row has a label, every text with a letter stays.
    """
    profiles = language_profiles(docs)
    names = [f"column_{i}" for i in range(len(docs.columns))]
    found = identify_language(docs.toDF(*names).withColumnRenamed(names[docs.columns.index("text")], "text"), profiles)
    has_language = F.col("lang_pred") != UNKNOWN if profiles else F.col("text").rlike(r"\p{L}")
    return found.where(has_language).drop("lang_pred", "score").toDF(*docs.columns)
