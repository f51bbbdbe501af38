"""Near-duplicate groups by bottom-k sketches.

A document is the set of its distinct shingles, runs of a given number of words, hashed by one function. A
text of fewer words is one shingle. Longer shingles tell more texts apart. Two documents are linked
if they share at least ``MIN_LIKENESS`` percent of their union, and a group is all that links reach.

The ``SKETCH`` least hashes of a set are its sketch. Inverted lists hold the documents by neighbouring
retained values: two sets that share 80 percent miss each other in all lists about twice in a million
cases. A list yields pairs with its first document, not all pairs. The union's sketch estimates
the likeness, and the full sets confirm it. Then only lists that still hold several groups are looked at
again, across groups, so no link between groups is lost and a group of copies costs its size, not its square.

A frequent passage puts many texts in one list that are no near copies. They are told apart inside the list by
parities: each shingle turns one of ``PARITY_BITS`` bits, so two sets differ in at least as many shingles as their
parities in bits. A pair whose parities differ too much for a link never leaves the list, and no link is lost by it.

Equal sets are one class and are compared once. A text without words is linked with nothing. Upper and
lower case of A to Z are equal. Rows that share a doc_id are one document; a row with a null doc_id joins
the group of its equals but links nothing. An empty table gives an empty result. ``one_of_each_group``
leaves further columns as they were.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vacancylake.llm.common import documents, text_blocks
from vacancylake.session import materialize

MIN_LIKENESS = 80
SKETCH = 24
# Likeness by sketch below which a pair isn't compared in full: five standard deviations under the limit.
MIN_ESTIMATE = 0.4
# Enough to tell apart sets of up to about 2,000 shingles; longer ones are left to the estimate.
PARITY_BITS = 1024
PIECE = 1_000_000  # bytes of a text that are hashed at once
BASE = np.uint64(0x9E3779B97F4A7C15)
# A random odd number for each byte, and 0 for those between words.
BYTE_VALUES = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64) | np.uint64(1)
BYTE_VALUES[list(b"\t\n\v\f\r ")] = 0
IN_WORD = BYTE_VALUES > 0
SETS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("same", pa.int64()), ("sketch", pa.list_(pa.int64())), ("parities", pa.list_(pa.int64())), ("shingles", pa.list_(pa.int32()))])


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, in order: its bytes as digits of a number, in a few passes over arrays.

    Nothing is kept from text to text, and a long text is taken piece by piece, so that workers stay small.
    """
    data = np.frombuffer(text.encode("utf-8").lower(), np.uint8)  # on bytes, lower() touches ASCII only
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), PIECE)), len(starts)))
    found = [np.empty(0, np.uint64)]
    for first, last in zip(cuts, cuts[1:]):
        own = starts[first:last] - starts[first]
        values = BYTE_VALUES[data[starts[first] : ends[last - 1]]]
        place = np.arange(len(values)) - np.repeat(own, np.diff(own, append=len(values)))
        powers = np.cumprod(np.full(place.max() + 1, BASE))
        found.append(np.add.reduceat(values * powers[place], own))
    return np.concatenate(found)


def shingle_hashes(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``size`` words."""
    ends = word_hashes(text)
    count = max(min(1, len(ends)), len(ends) - size + 1)
    codes = ends[:count]
    for i in range(1, len(ends) - count + 1):
        codes = _mix(codes) + ends[i : i + count]
    return np.unique(_mix(codes).view(np.int64))


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of the hashes falls on each of ``PARITY_BITS`` places, 64 places to a number."""
    odd = np.bincount(shingles & (PARITY_BITS - 1), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per row: doc_id, number of shingles, a hash of the set, its sketch, its parities, and all shingles in 32 bits."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_blocks(batches, 1_000_000):
            sets = [shingle_hashes(text, words) for text in texts]
            yield pa.RecordBatch.from_arrays([
                pa.array(keys, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxh3_64_intdigest(s.tobytes()) - 2**63 for s in sets], pa.int64()),
                pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64())),
                pa.array([parities(s) for s in sets], pa.list_(pa.int64())),
                pa.array([s.astype(np.int32) for s in sets], pa.list_(pa.int32())),
            ], schema=SETS)

    types = "doc_id bigint, n bigint, same bigint, sketch array<bigint>, parities array<bigint>, shingles array<int>"
    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(hash_texts, types)


def _linked(pairs: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets share enough: estimated by the union's sketch, then counted."""
    side = lambda table, name, *columns: table.select(F.col("doc_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))
    drawn = pairs.join(side(sketches, "a", "sketch", "n"), "a").join(side(sketches, "b", "sketch", "n"), "b")
    drawn = drawn.where(F.least("n_a", "n_b") * 100 >= MIN_LIKENESS * F.greatest("n_a", "n_b"))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    likely = materialize(drawn.where(shared >= MIN_ESTIMATE * F.size(union)).select("a", "b", "n_a", "n_b"), "likely-pairs")
    full = likely.join(side(sets, "a", "shingles"), "a").join(side(sets, "b", "shingles"), "b")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return full.where(both * 100 >= MIN_LIKENESS * (F.col("n_a") + F.col("n_b") - both)).select("a", "b").distinct()


def _across_groups(mixed: DataFrame) -> DataFrame:
    """The pairs (a, b) of different groups that share a list and whose sizes and parities allow a link.

    ``mixed`` holds list, doc_id, n, parities, root, and the list's largest group as main. Sets of n_x and n_y
    shingles are linked if they differ in at most a share of n_x + n_y, (100 - 80) / (100 + 80) of it.
    """
    x, y = mixed.where("root != main").alias("x"), mixed.alias("y")
    once = (F.col("y.root") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id"))
    near_size = F.least("x.n", "y.n") * 100 >= MIN_LIKENESS * F.greatest("x.n", "y.n")
    differ = sum(F.bit_count(F.get("x.parities", F.lit(i)).bitwiseXOR(F.get("y.parities", F.lit(i)))) for i in range(PARITY_BITS // 64))
    near = differ * (100 + MIN_LIKENESS) <= (F.col("x.n") + F.col("y.n")) * (100 - MIN_LIKENESS)
    pairs = x.join(y, (F.col("x.list") == F.col("y.list")) & (F.col("x.root") != F.col("y.root")) & once & near_size & near)
    return pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) of every node in ``edges`` (a, b): the root is the least node it is connected with.

    Edges are redirected to the least neighbour, first from larger nodes, then from smaller ones, until
    every node points at its root. Each pass is written, so a lost executor costs one pass at most.
    """
    def redirect(links: DataFrame, larger: bool) -> DataFrame:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = both.join(least, "a")
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        return moved.where("a != b").distinct()

    links = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        links = materialize(redirect(redirect(links, True), False), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def near_duplicates(docs: DataFrame, words: int = 2) -> DataFrame:
    """One row per document: the size of its set, its group's least doc_id, and whether it is that one.

    ``words`` is the number of words in a shingle.
    """
    sets = materialize(shingle_sets(docs, words), "shingle-sets")
    classes = sets.where("n > 0").groupBy("same", "n").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"), F.first("parities").alias("parities"))
    classes = materialize(classes, "set-classes")
    sketches = classes.where("doc_id is not null and n > 1").select("doc_id", "n", "sketch", "parities")
    neighbours = F.transform(F.sequence(F.lit(0), F.size("sketch") - 2), lambda i: F.xxhash64(F.get("sketch", i), F.get("sketch", i + 1)))
    lists = sketches.select(F.explode(neighbours).alias("list"), "doc_id", "n")
    sizes = lists.groupBy("list").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("held")).where("held > 1")
    entries = materialize(lists.join(sizes.select("list", "a"), "list"), "inverted-lists")

    # Each document with the list head that it shares most lists with.
    overlaps = entries.where("a != doc_id").groupBy("a", F.col("doc_id").alias("b")).agg(F.count(F.lit(1)).alias("shared"))
    nearest = overlaps.groupBy("b").agg(F.max_by("a", F.struct("shared", -F.col("a"))).alias("a"))
    links = materialize(_linked(nearest, sketches, sets), "linked")
    groups = connected(links)

    # What lists still hold of different groups, but for members of the list's largest share.
    placed = entries.join(groups, entries["doc_id"] == groups["node"], "left").select("list", "doc_id", "n", F.coalesce("root", "doc_id").alias("root"))
    members = placed.groupBy("list", "root").agg(F.count(F.lit(1)).alias("members"))
    main = members.groupBy("list").agg(F.max_by("root", "members").alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    mixed = placed.join(main.select("list", "main"), "list").join(sketches.select("doc_id", "parities"), "doc_id")
    across = _across_groups(materialize(mixed, "mixed-lists"))
    groups = connected(links.unionByName(_linked(across, sketches, sets)))

    of_class = classes.select("same", "n", F.col("doc_id").alias("node")).join(groups, "node", "left")
    found = sets.select("doc_id", "n", "same").join(of_class, ["same", "n"], "left")
    component = F.coalesce("root", "node", "doc_id")
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def one_of_each_group(docs: DataFrame, words: int = 2) -> DataFrame:
    """The documents with the first of each near-duplicate group left, all columns as they were."""
    gone = near_duplicates(docs, words).where("not kept").select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["__gone"], "left_anti")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group stays."""
    return near_duplicates(documents(spark, folder), words=2)
