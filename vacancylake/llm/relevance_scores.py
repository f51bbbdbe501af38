"""Score documents by cross-entropy difference: how much more they read like a chosen set than like all.

Two models of words and pairs of words share one vocabulary, all words of the corpus: one learns from the
target documents, one from the whole corpus. Both predict each word, and the end of the text, from the word
before it. The difference of their losses, averaged over a text's words and its end, is its score: the higher,
the closer to the target. Few targets leave much unseen and lower all scores, so compare scores with each other,
not with 0. A document is judged by what the other documents say: its own words are taken out of
the counts first, or targets would score high for being targets.

All texts are counted whole and nothing rare is dropped, so the models grow with the corpus. They never stand
in one place: blocks of documents send each of their words and pairs once, with counts, to the range of
hashes it belongs to, and get the corpus totals back. A frequent word costs its range one entry a block.

Words are runs of letters, marks and digits in lower case. Signs count as words, as do the single characters
of scripts written without spaces. Words and pairs are compared by 64-bit hashes.

A text that is null or empty has no characters, loss null and score null. Without target documents, the
target model is a uniform guess. Null ids are no targets. Repeated rows count each time. Further columns are
ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vacancylake.llm.common import documents, text_blocks
from vacancylake.session import materialize

SIGNS = r"!-/:-@\[-`{-~\xa1\xa7\xab\xb6\xb7\xbb\xbf\u060c\u061b\u061f\u06d4\u0964\u0965\u2010-\u205e\u3001-\u303f\uff01-\uff0f\uff1a-\uff20"
# Thai to Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\s{SIGNS}{UNSPACED}]+|\S")
# Weight of the word before in a prediction, and of a uniform guess among single words. Both models use the
# same, so what neither has seen costs the same in both.
PAIR_WEIGHT = 0.5
GUESS_WEIGHT = 0.05

END = 1  # stands after each text; hashes of words are odd, those of pairs even
MAX_WORDS = 500_000
RANGE_CHARS = 5_000_000  # characters of the corpus for each range of hashes

BLOCK_TYPES = "block bigint, doc_ids array<bigint>, chars array<bigint>, sizes array<bigint>, vocabulary binary, words binary, n bigint"
PART_TYPES = "range bigint, block bigint, grams binary, corpus binary, target binary"
TOTAL_TYPES = "range bigint, block bigint, corpus binary, target binary, vocabulary bigint"
SCORE_TYPES = "doc_id bigint, n_chars bigint, corpus_loss double, target_loss double"


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers in few bytes: all first bytes, then all second bytes and so on, compressed."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, codec="zstd", asbytes=True), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def word_hashes(text: str, known: dict[str, int]) -> np.ndarray:
    """Hashes of a text's words and ``END``; ``known`` remembers hashes of words. An empty text has none."""
    if not text:
        return np.empty(0, np.uint64)
    words = WORD.findall(text.lower())
    for word in set(words).difference(known):
        known[word] = xxh3_64_intdigest(word) | 1
    return np.array([*map(known.__getitem__, words), END], dtype=np.uint64)


def _grams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of a block's words and pairs, and the place in them of each word, then of each pair.

    Each text ends with ``END``, which so stands before the first word of the next one, and of the first.
    """
    pairs = (np.roll(words, 1) * np.uint64(0x9E3779B97F4A7C15)) ^ words
    pairs = (pairs ^ (pairs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    pairs = (pairs ^ (pairs >> np.uint64(29))) & ~np.uint64(1)
    return np.unique(np.concatenate([words, pairs]), return_inverse=True)


def _word_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of (doc_id, text) rows, with their words as places in a vocabulary of the block."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for block, (ids, texts) in enumerate(text_blocks(batches), TaskContext.get().partitionId() << 32):
            if len(known) > MAX_WORDS:
                known.clear()
            found = [word_hashes(text, known) for text in texts]
            sizes = np.array([len(own) for own in found])
            vocabulary, words, counts = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")  # small numbers for frequent words
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            row = (block, ids, [len(text) for text in texts], sizes, _pack(vocabulary[order]), _pack(place[words]), sizes.sum())
            names = [column.split()[0] for column in BLOCK_TYPES.split(", ")]
            kinds = (pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, kinds, strict=True)], names)

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(gather, BLOCK_TYPES)


def _target_places(blocks: DataFrame, targets: DataFrame) -> DataFrame:
    """(block, targets, n_target): places of the target documents in each block that has any, and their words."""
    chosen = targets.select(F.col("doc_id").cast("bigint").alias("chosen")).where("chosen is not null").distinct()
    each = blocks.select("block", F.posexplode(F.arrays_zip("doc_ids", "sizes")).alias("place", "doc"))
    found = each.join(chosen, F.col("doc.doc_ids") == F.col("chosen"))
    return found.groupBy("block").agg(F.collect_list("place").alias("targets"), F.sum("doc.sizes").alias("n_target"))


def _is_target(places: list[int] | None, size: int) -> np.ndarray:
    chosen = np.zeros(size, bool)
    chosen[places or []] = True
    return chosen


def _corpus_totals(blocks: DataFrame, ranges: int) -> DataFrame:
    """For each block and range of hashes, how often its words and pairs occur in all blocks, in their order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.array([(i << 64) // ranges for i in range(ranges)], dtype=np.uint64)
        for batch in batches:
            for block, sizes, targets, vocabulary, words in zip(*batch.columns, strict=True):
                grams, places = _grams(_unpack(vocabulary.as_py())[_unpack(words.as_py())])
                of_target = np.tile(np.repeat(_is_target(targets.as_py(), len(sizes)), sizes.as_py()), 2)
                corpus = np.bincount(places, minlength=len(grams))
                target = np.bincount(places[of_target], minlength=len(grams))
                edges = np.append(np.searchsorted(grams, bounds), len(grams)).tolist()
                parts = [(i, slice(a, b)) for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array([i for i, _ in parts], pa.int64()), "block": pa.array([block.as_py()] * len(parts), pa.int64()),
                    "grams": pa.array([_pack(np.diff(grams[at], prepend=np.uint64(0))) for _, at in parts], pa.binary()),
                    "corpus": pa.array([_pack(corpus[at]) for _, at in parts], pa.binary()),
                    "target": pa.array([_pack(target[at]) for _, at in parts], pa.binary()),
                })

    def add(parts: pa.Table) -> pa.Table:
        grams = [np.cumsum(_unpack(own.as_py()), dtype=np.uint64) for own in parts["grams"]]
        distinct, places = np.unique(np.concatenate(grams), return_inverse=True)
        edges = np.cumsum([len(own) for own in grams])[:-1]
        totals = {}
        for name in ("corpus", "target"):
            counts = np.concatenate([_unpack(own.as_py()) for own in parts[name]])
            total = np.bincount(places, weights=counts, minlength=len(distinct)).astype(np.int64)
            totals[name] = pa.array([_pack(own) for own in np.split(total[places], edges)], pa.binary())
        words = pa.array([int((distinct & np.uint64(1)).sum())] * len(grams), pa.int64())
        return pa.table({"range": parts["range"], "block": parts["block"], **totals, "vocabulary": words})

    parts = blocks.select("block", "sizes", "targets", "vocabulary", "words").mapInArrow(count, PART_TYPES)
    return parts.groupBy("range").applyInArrow(add, TOTAL_TYPES)


def losses(word: np.ndarray, before: np.ndarray, pair: np.ndarray, total: np.ndarray, vocabulary: int) -> np.ndarray:
    """Loss in bits of each word, from the counts of it, of the word before, of both together, and of all words."""
    share = lambda part, whole: np.where(whole > 0, part / np.maximum(whole, 1), 1 / vocabulary)
    single = (1 - GUESS_WEIGHT) * share(word, total) + GUESS_WEIGHT / vocabulary
    return -np.log2(PAIR_WEIGHT * share(pair, before) + (1 - PAIR_WEIGHT) * single)


def score_documents(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Per document: characters, loss under both models in bits a word, and their difference.

    ``targets`` has the doc_id of each document of the target set.
    """
    blocks = materialize(_word_blocks(docs), "word-blocks")
    places = materialize(_target_places(blocks, targets), "target-places")
    sums = blocks.agg(F.sum("n"), F.sum(F.aggregate("chars", F.lit(0).cast("bigint"), lambda a, n: a + n))).first()
    n_corpus, chars = (int(value or 0) for value in sums)
    n_target = int(places.agg(F.sum("n_target")).first()[0] or 0)
    blocks = blocks.join(places.select("block", "targets"), "block", "left")
    totals = materialize(_corpus_totals(blocks, 1 + chars // RANGE_CHARS), "word-totals")
    vocabulary = totals.groupBy("range").agg(F.first("vocabulary").alias("n")).agg(F.sum("n")).first()[0] or 1

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("range")
        results = []
        for row in block.to_pylist():
            sizes, chars = np.array(row["sizes"]), np.array(row["chars"])
            doc = np.repeat(np.arange(len(sizes)), sizes)
            mean = {"corpus": np.zeros(len(sizes)), "target": np.zeros(len(sizes))}
            if len(doc):
                grams, places = _grams(_unpack(row["vocabulary"])[_unpack(row["words"])])
                _, own, counts = np.unique(np.tile(doc, 2) * len(grams) + places, return_inverse=True, return_counts=True)
                own, first = counts[own], np.append(True, doc[1:] != doc[:-1])
                for name, total, holds in (("corpus", n_corpus, [True] * len(sizes)), ("target", n_target, _is_target(row["targets"], len(sizes)))):
                    counted = np.repeat(holds, sizes)  # whether the document's own words are in the counts
                    every = np.concatenate([_unpack(part.as_py()) for part in found[name]]).astype(np.int64)[places]
                    word, pair = np.split(every - own * np.tile(counted, 2), 2)
                    # Before the first word stands an END, of which each text has one.
                    before = np.roll(every[: len(doc)], 1) - np.where(first, 1, np.roll(own[: len(doc)], 1)) * counted
                    bits = losses(word, before, pair, total - sizes[doc] * counted, vocabulary)
                    mean[name] = np.bincount(doc, weights=bits, minlength=len(sizes)) / np.maximum(sizes, 1)
            loss = [pa.array(mean[name], pa.float64(), mask=chars == 0) for name in ("corpus", "target")]
            results.append(pa.table([pa.array(row["doc_ids"], pa.int64()), pa.array(chars, pa.int64()), *loss], ["doc_id", "n_chars", "corpus_loss", "target_loss"]))
        return pa.concat_tables(results)

    scored = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, SCORE_TYPES)
    return scored.withColumn("score", F.col("corpus_loss") - F.col("target_loss"))


def quality_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like those labelled as good, compared with the whole corpus."""
    return score_documents(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1"))
