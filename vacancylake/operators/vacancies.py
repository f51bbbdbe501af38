"""Advertisements that announce the same vacancy, by an exact similarity join of their texts.

Two texts match when they share at least 0.7 of all their phrases of three words. Equal sets of phrases are
merged first. In the rest, phrases are ordered from rare to frequent: two matching sets must share one of their
first phrases in that order, so only those few are indexed, and sizes and places rule out some pairs that meet.
Parities rule out most others before they are stored as pairs: each phrase turns one of ``PARITY_BITS`` bits, so
two sets differ in at least as many phrases as their parities in bits.

A phrase may still be shared by many near copies. So each text is first compared with one head per phrase, which
joins most copies at once; only pairs from different groups are then compared in full, and of those at least one
side lies outside the phrase's largest group. No pair is skipped that could join two groups. Phrases are compared
by 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.text import with_value
from vacancylake.operators.components import connected_components
from vacancylake.session import materialize

PHRASE_WORDS = 3
# Smallest share of common phrases, in tenths.
SHARED_TENTHS = 7
# Enough to tell apart texts of up to about 700 phrases.
PARITY_BITS = 512


def words_of(text: Column) -> Column:
    """Runs of Unicode letters and digits, case ignored."""
    return F.regexp_extract_all(F.lower(F.upper(text)), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def _phrases(words: Column) -> Column:
    """Distinct hashes of each run of three words; empty for fewer words."""
    starts = F.when(F.size(words) >= PHRASE_WORDS, F.sequence(F.lit(1), F.size(words) - (PHRASE_WORDS - 1)))
    return F.coalesce(F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, PHRASE_WORDS)))), F.array().cast("array<bigint>"))


def _index(sets: DataFrame) -> DataFrame:
    """(phrase, id, n, place, alone, parities): the first phrases of each set, rare ones first, that some other set shares.

    A set of n phrases can only match one that holds ceil(0.7 n) of them, so one of its first
    n - ceil(0.7 n) + 1 is shared. Phrases of a single set come first in the order and need no entry; ``alone``
    is their number, and ``parities`` are those of all other phrases, 64 to a number.
    """
    phrases = sets.select("id", "n", F.explode("phrases").alias("phrase"))
    shared = phrases.groupBy("phrase").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    odd = [F.expr(f"coalesce(bit_xor(CASE WHEN (phrase >> 6) & {PARITY_BITS // 64 - 1} = {i} THEN 1L << cast(phrase & 63 AS int) END), 0L)") for i in range(PARITY_BITS // 64)]
    ranked = phrases.join(shared, "phrase").groupBy("id", "n").agg(
        F.array_sort(F.collect_list(F.struct("texts", "phrase"))).alias("ranked"), F.array(*odd).alias("parities")
    )
    alone = F.col("n") - F.size("ranked")
    first = F.col("n") - F.expr(f"({SHARED_TENTHS} * n + 9) div 10") + 1
    kept = F.slice("ranked", F.lit(1), F.greatest(first - alone, F.lit(0)).cast("int"))
    entries = ranked.select("id", "n", alone.alias("alone"), "parities", F.posexplode(kept).alias("at", "entry"))
    return entries.select("entry.phrase", "id", "n", (F.col("alone") + F.col("at") + 1).alias("place"), "alone", "parities")


def _may_match() -> Column:
    """Whether sizes, the phrases left after the places where x and y meet, and parities allow a match."""
    sizes = F.least("x.n", "y.n") * 10 >= F.greatest("x.n", "y.n") * SHARED_TENTHS
    reach = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) + 1
    odd = (F.bit_count(F.get("x.parities", F.lit(i)).bitwiseXOR(F.get("y.parities", F.lit(i)))) for i in range(PARITY_BITS // 64))
    differ = sum(odd, F.col("x.alone") + F.col("y.alone"))
    both = F.col("x.n") + F.col("y.n")
    return sizes & (reach * (10 + SHARED_TENTHS) >= both * SHARED_TENTHS) & (differ * (10 + SHARED_TENTHS) <= both * (10 - SHARED_TENTHS))


def _matching(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets match."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("phrases").alias(f"of_{name}"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    every = F.size("of_a") + F.size("of_b") - common
    return pairs.distinct().join(side("a"), "a").join(side("b"), "b").where(common * 10 >= every * SHARED_TENTHS).select("a", "b")


def similar_sets(sets: DataFrame) -> DataFrame:
    """(id, component) of the sets (id, n, phrases) that match another one, directly or through others."""
    index = materialize(_index(sets), "phrase-index")
    heads = index.groupBy("phrase").agg(F.min_by(F.struct("id", "n", "place", "alone", "parities"), F.struct("n", "id")).alias("head")).select("phrase", "head.*")
    to_head = index.alias("x").join(heads.alias("y"), "phrase").where((F.col("x.id") != F.col("y.id")) & _may_match())
    links = materialize(_matching(to_head.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")), sets), "links-to-heads")

    found = connected_components(links)
    grouped = index.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = grouped.groupBy("phrase", "component").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("phrase").agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.count(F.lit(1)).alias("groups"))
    open_lists = grouped.join(largest.where("groups > 1"), "phrase")
    x, y = open_lists.where("component <> largest").alias("x"), open_lists.alias("y")
    once = (F.col("y.component") == F.col("y.largest")) | (F.col("x.id") < F.col("y.id"))
    across = x.join(y, "phrase").where((F.col("x.component") != F.col("y.component")) & once & _may_match())
    more = _matching(across.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")), sets)
    return connected_components(links.unionByName(more)).withColumnRenamed("node", "id")


def vacancy_groups(texts: DataFrame) -> DataFrame:
    """Each advertisement's group of matching texts: its least id, its size and its number of channels."""
    phrases = materialize(texts.select("job_id", "channel", F.array_sort(with_value(words_of(F.col("text")), _phrases)).alias("phrases")), "phrases")
    keyed = phrases.withColumn("key", F.when(F.size("phrases") > 0, F.sha2(F.array_join(F.transform("phrases", lambda p: p.cast("string")), ","), 256)))
    equal = keyed.where("key IS NOT NULL").groupBy("key").agg(F.min("job_id").alias("id"))
    members = materialize(keyed.select("job_id", "channel", "key").join(equal, "key", "left").select("job_id", "channel", F.coalesce("id", "job_id").alias("id")), "equal-texts")
    ids = equal.select("id")
    sets = materialize(
        phrases.select(F.col("job_id").alias("id"), F.size("phrases").alias("n"), "phrases").join(ids, "id", "left_semi"), "phrase-sets"
    )
    grouped = members.join(similar_sets(sets), "id", "left").select("job_id", "channel", F.coalesce("component", "id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"), F.count_distinct("channel").alias("channel_count"))
    return grouped.join(sizes, "group_id").select("job_id", "group_id", "group_size", "channel_count")
