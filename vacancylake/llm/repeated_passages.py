"""Remove passages that occur elsewhere: selected places of all documents, sorted by hash.

A byte goes if a string of ``LENGTH`` bytes around it also starts anywhere else, in the same document or
another. Suffixes of all positions would be many times the input, so only anchors are sorted: each such
string has one, the place in it where the hash of ``GRAM`` bytes is least. Equal strings have equal anchors.
Neighbouring strings with one anchor form a stretch.

Anchors are ordered by the hash of their ``GRAM`` bytes, then by that of their stretch, which brings equals
together: sampled splitters deal them out by range, each range is sorted in its task and neighbours are compared there, and runs that reach the edge of a range are
compared across it. Ties are broken by place, so a passage that a third of all documents share is spread
over many ranges. A stretch that occurs twice as a whole is decided by this. Stretches that share an
anchor but differ, as at the ends of a passage, are looked at string by string in the same way.

Strings are compared by 64-bit hashes. Matches never cross documents. A null text counts as empty.
Repeated rows are copies of each other, so all of their strings repeat. Null ids are kept. An empty table
gives an empty result. ``without_repeats`` leaves further columns as they were.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType

from vacancylake.llm.common import documents, release_memory, with_neutral_names
from vacancylake.session import materialize

LENGTH = 200
GRAM = 80
SLICE = 1 << 20  # positions looked at together in a long text
BASE = 0x9E3779B97F4A7C15
KEY = ["doc_key", "text_hash"]
STRETCH = pa.schema([("doc_key", pa.int64()), ("text_hash", pa.int64()), ("first", pa.int32()), ("n", pa.int32()), ("gram", pa.int64()), ("string", pa.int64())])
STRETCH_TYPES = "doc_key bigint, text_hash bigint, first int, n int, gram bigint, string bigint"


@lru_cache(maxsize=1)
def _constants() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte value, and powers of BASE and of its inverse modulo 2^64."""
    size = SLICE + LENGTH + 1
    powers = lambda base: np.cumprod(np.array([1] + [base] * size, dtype=np.uint64))
    bytes_ = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
    return bytes_, powers(BASE), powers(pow(BASE, -1, 2**64))


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``_hashes`` takes the hash of any stretch."""
    values, _, inverse = _constants()
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * inverse[: len(data)])])


def _hashes(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hashes of the bytes from each start to each end."""
    mixed = (sums[end] - sums[start]) * _constants()[1][: len(sums)][start]
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def stretches(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """(first start, number of starts, hash at the anchor, hash of the stretch) of a text's strings."""
    for at in range(0, len(text) - LENGTH + 1, SLICE):
        data = np.frombuffer(text, np.uint8, count=min(SLICE + LENGTH - 1, len(text) - at), offset=at)
        starts, width = len(data) - LENGTH + 1, LENGTH - GRAM + 1
        sums = _sums(data)
        grams = _hashes(sums, slice(0, len(data) - GRAM + 1), slice(GRAM, None))
        # Least hash of each window, leftmost first: the place stands in the low bits.
        least = (grams & np.uint64(2**64 - 2**24)) | np.arange(len(grams), dtype=np.uint64)
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        anchor = (least & np.uint64(2**24 - 1)).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        n = np.diff(np.append(first, starts))
        whole = _hashes(sums, first, first + n + LENGTH - 1) + n.astype(np.uint64)
        yield first + at, n, grams[anchor[first]].view(np.int64), whole.view(np.int64)


def string_hashes(text: bytes, first: int, n: int) -> np.ndarray:
    """Hash of each of the ``n`` strings that start from ``first`` on."""
    sums = _sums(np.frombuffer(text, np.uint8, count=n + LENGTH - 1, offset=first))
    return _hashes(sums, slice(0, n), slice(LENGTH, None)).view(np.int64)


def _rows(key: int, text_hash: int, *columns: np.ndarray) -> pa.RecordBatch:
    same = [pa.array([v] * len(columns[0]), pa.int64()) for v in (key, text_hash)]
    return pa.RecordBatch.from_arrays([*same, *(pa.array(c, f.type, safe=False) for c, f in zip(columns, list(STRETCH)[2:], strict=True))], schema=STRETCH)


def _gathered(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of a useful size."""
    held, size = [], 0
    for batch in rows:
        held.append(batch)
        size += batch.num_rows
        if size > 50_000:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()
    release_memory()


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text_hash, text in zip(*batch.columns, strict=True):
                for columns in stretches((text.as_py() or "").encode("utf-8")):
                    yield _rows(key.as_py(), text_hash.as_py(), *columns)

    yield from _gathered(found())


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of its run for each row, and the first row of each run, where all columns are equal."""
    change = np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))
    return np.cumsum(change) - 1, np.flatnonzero(change)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a sorted range that may repeat, with what their neighbours say.

    twice: an equal string stands in the range. leads: it is the first of its equals here. differ: the
    anchor leads different strings. Rows whose run touches the edge of the range say so.
    """
    table = pa.Table.from_batches(batches, STRETCH)
    if not table.num_rows:
        return
    gram, string = table["gram"].to_numpy(), table["string"].to_numpy()
    of_string, string_first = _runs(gram, string)
    of_gram, gram_first = _runs(gram)
    edge = lambda run: (run == 0) | (run == run[-1])
    flags = {
        "twice": np.diff(np.append(string_first, len(gram)))[of_string] > 1,
        "leads": np.isin(np.arange(len(gram)), string_first),
        "differ": (np.diff(np.append(np.unique(of_gram[string_first], return_index=True)[1], len(string_first))) > 1)[of_gram],
        "string_edge": edge(of_string),
        "gram_edge": edge(of_gram),
    }
    for name, flag in flags.items():
        table = table.append_column(name, pa.array(flag))
    yield from table.filter(pa.array(flags["twice"] | flags["differ"] | flags["gram_edge"])).combine_chunks().to_batches()


def _repeating(found: DataFrame, label: str) -> DataFrame:
    """The rows whose string or anchor occurs elsewhere: twice (the whole string), differ, leads."""
    ordered = found.repartitionByRange("gram", "string", *KEY, "first").sortWithinPartitions("gram", "string")
    flags = "twice boolean, leads boolean, differ boolean, string_edge boolean, gram_edge boolean"
    near = materialize(ordered.mapInArrow(_compare_neighbours, f"{STRETCH_TYPES}, {flags}"), label)
    # At most two runs of each kind touch the edges of a range.
    strings = near.where("string_edge").groupBy("gram", "string").agg((F.count(F.lit(1)) > 1).alias("twice_across"))
    grams = near.where("gram_edge").groupBy("gram").agg((F.min("string") != F.max("string")).alias("differ_across"))
    across = near.join(F.broadcast(strings), ["gram", "string"], "left").join(F.broadcast(grams), "gram", "left")
    either = lambda name: F.col(name) | F.coalesce(f"{name}_across", F.lit(False))
    return across.select(*STRETCH.names, either("twice").alias("twice"), "leads", either("differ").alias("differ"))


def _document_key(docs: DataFrame) -> list[F.Column]:
    """The doc_id, or a hash of the text where it is null, and 24 bits of hash to tell apart rows of one id.

    The key goes with every string that is compared, so it is kept short.
    """
    text_hash = F.xxhash64(docs["text"])
    return [F.coalesce(docs["doc_id"].cast("bigint"), text_hash), text_hash.bitwiseAND(0xFFFFFF)]


def repeated_starts(docs: DataFrame) -> DataFrame:
    """Runs of places where a repeated string starts: doc_key, text_hash, first, n."""
    keyed = docs.select(*(c.alias(k) for c, k in zip(_document_key(docs), KEY, strict=True)), docs["text"])
    near = _repeating(keyed.mapInArrow(_find_stretches, STRETCH_TYPES), "stretches")
    open_ = near.where("differ and (leads or not twice)").groupBy(*KEY).agg(F.collect_list(F.struct("first", "n")).alias("open"))
    texts = keyed.join(open_, KEY)

    def hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for key, text_hash, text, places in zip(*batch.columns, strict=True):
                    data = text.as_py().encode("utf-8")
                    for place in {(p["first"], p["n"]) for p in places.as_py()}:
                        hashes = string_hashes(data, *place)
                        first = np.arange(len(hashes)) + place[0]
                        yield _rows(key.as_py(), text_hash.as_py(), first, np.ones(len(first)), hashes, np.zeros(len(first)))

        yield from _gathered(found())

    strings = texts.select(*KEY, "text", "open").mapInArrow(hash_strings, STRETCH_TYPES)
    single = _repeating(strings, "strings").where("twice")
    return near.where("twice").select(*KEY, "first", "n").unionByName(single.select(*KEY, "first", "n"))


def _removed_spans(starts: list[dict], size: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by the strings at these starts."""
    spans: list[tuple[int, int]] = []
    for first, end in sorted({(s["first"], min(size, s["first"] + s["n"] + LENGTH - 1)) for s in starts}):
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((first, end))
    return spans


def _cut(docs: DataFrame, rest: F.Column) -> DataFrame:
    """``docs`` with ``rest``, a function of text and starts, as column __rest."""
    starts = repeated_starts(docs).groupBy(*KEY).agg(F.collect_set(F.struct("first", "n")).alias("starts"))
    starts = starts.select(*(F.col(c).alias(f"__{c}") for c in [*KEY, "starts"]))
    key, text_hash = _document_key(docs)
    same = (key == starts["__doc_key"]) & (text_hash == starts["__text_hash"])
    return docs.join(starts, same, "left").withColumn("__rest", rest(docs["text"], F.col("__starts")))


def _kept(text: str | None, starts: list[dict] | None) -> tuple[bytes, int, int, int]:
    """The bytes that stay, and the numbers of bytes, removed bytes and removed runs."""
    data = (text or "").encode("utf-8")
    spans = _removed_spans(starts or [], len(data))
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
    return kept, len(data), len(data) - len(kept), len(spans)


MEASURES = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])


@F.arrow_udf(from_arrow_type(MEASURES))
def _measure(texts: pa.Array, starts: pa.Array) -> pa.Array:
    found = []
    for text, own in zip(texts, starts, strict=True):
        kept, *counts = _kept(text.as_py(), own.as_py())
        found.append(dict(zip(MEASURES.names, [*counts, hashlib.sha256(kept).hexdigest()], strict=True)))
    return pa.array(found, MEASURES)


@F.arrow_udf(StringType())
def _remaining(texts: pa.Array, starts: pa.Array) -> pa.Array:
    # A cut through a character drops the rest of it.
    return pa.array([_kept(t.as_py(), s.as_py())[0].decode("utf-8", "ignore") for t, s in zip(texts, starts, strict=True)], pa.string())


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages; those of which nothing is left go."""
    return with_neutral_names(docs, _without_spans)


def _without_spans(docs: DataFrame) -> DataFrame:
    cut = _cut(docs, _remaining.asNondeterministic())
    text = F.when(F.col("__starts").isNull(), docs["text"]).otherwise(F.col("__rest"))
    rest = cut.withColumn("__rest", text).where("__starts is null or trim(__rest) != ''")
    return rest.select([F.col("__rest").alias(c) if c == "text" else docs[c] for c in docs.columns])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what remains."""
    return _cut(documents(spark, folder).select("doc_id", "text"), _measure.asNondeterministic()).select("doc_id", "__rest.*")
