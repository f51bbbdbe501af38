"""Token ids of a corpus in grammar-compressed files that can be read at any place.

Documents are encoded in ascending doc_id order and gathered in shards. A shard is compressed by Re-Pair:
again and again, the most frequent pairs of neighbouring symbols become a symbol of their own. In each
round pairs are taken from the most frequent down, each symbol in one pair at most, so the replacements
of a round cannot meet. No rule crosses the end of a document.

A shard is one row of a Parquet dataset:

- ``shard``: number that ascends with the doc_ids, ``doc_ids``, and ``tokens``, each document's number of ids;
- ``symbols``: unsigned 16-bit little-endian symbols; ``MARK`` ends a document and stands for the end id;
- ``starts``: where each document begins in the symbols, so one document can be read on its own;
- ``rules``: left and right symbol of each rule, the first of which has the number ``first_rule``;
- ``lengths``: how many ids each rule stands for, so a place in a document is found without expanding it.

A null text counts as empty: the end id alone. Null ids come first. Rows that repeat an id stay rows of
their own. Further columns are ignored. An empty table gives an empty dataset.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vacancylake.llm.common import documents, text_blocks
from vacancylake.llm.tokens import encoder, tokenizer_json
from vacancylake.session import materialize

END = 2
MARK = 0xFFFF
SHARD_CHARS = 4_000_000
ROUNDS = 8
# A pair must occur this often in a shard to be worth a rule.
MIN_COUNT = 12

SHARD = pa.schema([
    ("shard", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
    ("symbols", pa.binary()), ("first_rule", pa.int32()), ("rules", pa.list_(pa.int32())), ("lengths", pa.list_(pa.int64())),
])
SHARD_TYPES = (
    "shard bigint, doc_ids array<bigint>, tokens array<bigint>, starts array<bigint>,"
    " symbols binary, first_rule int, rules array<int>, lengths array<bigint>"
)


def compress(symbols: np.ndarray, first_rule: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The symbols after replacing frequent pairs, and the pair behind each new symbol."""
    rules: list[tuple[int, int]] = []
    for _ in range(ROUNDS):
        left, right = symbols[:-1].astype(np.uint32), symbols[1:]
        pairs = np.sort(((left << 16) | right)[(left != MARK) & (right != MARK)])
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else np.empty(0, int)
        counts = np.diff(np.append(first, len(pairs)))
        often = np.flatnonzero(counts >= MIN_COUNT)
        partner = np.full(MARK + 1, -1, dtype=np.int32)
        name = np.zeros(MARK + 1, dtype=np.uint16)
        used: set[int] = set()
        before = len(rules)
        for pair in pairs[first[often[np.argsort(-counts[often], kind="stable")]]].tolist():
            a, b = pair >> 16, pair & 0xFFFF
            if first_rule + len(rules) >= MARK:
                break
            if a not in used and b not in used:
                used.update((a, b))
                partner[a], name[a] = b, first_rule + len(rules)
                rules.append((a, b))
        if len(rules) == before:
            break
        at = np.flatnonzero(partner[symbols[:-1]] == symbols[1:])
        # Only equal symbols can match twice in a row; then every second match counts.
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
        at = at[(at - run) % 2 == 0]
        symbols = symbols.copy()
        symbols[at] = name[symbols[at]]
        symbols = np.delete(symbols, at + 1)
    return symbols, rules


def expand(symbols: np.ndarray, first_rule: int, rules: list[tuple[int, int]]) -> np.ndarray:
    """The token ids that the symbols stand for, with ``END`` for each mark."""
    texts = [np.array([END], dtype="<u4")]  # what each rule stands for, after the mark
    part = lambda symbol: texts[symbol - first_rule + 1] if symbol >= first_rule else np.array([symbol], dtype="<u4")
    for a, b in rules:
        texts.append(np.concatenate([part(a), part(b)]))
    sizes = np.array([len(text) for text in texts])
    flat = np.concatenate([np.arange(first_rule, dtype="<u4"), *texts])
    begins = np.append(np.arange(first_rule), first_rule + np.cumsum(sizes) - sizes)
    sizes = np.append(np.ones(first_rule, dtype=np.int64), sizes)
    index = np.where(symbols == MARK, first_rule, symbols.astype(np.int64) + (symbols >= first_rule))
    lengths = sizes[index]
    ends = np.cumsum(lengths)
    return flat[np.repeat(begins[index] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def encode_shards(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The documents' ids as compressed shards, in the format above. Save them with Spark's Parquet writer."""
    first_rule = 1 + max(json.loads(tokenizer)["model"]["vocab"].values())
    first_rule = max([first_rule, *(1 + token["id"] for token in json.loads(tokenizer)["added_tokens"])])
    if first_rule >= MARK:
        raise ValueError(f"the vocabulary must have fewer than {MARK} tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        mark = np.array([MARK], dtype=np.uint16).tobytes()
        for keys, texts in text_blocks(batches, SHARD_CHARS):
            ids = [np.frombuffer(own, "<u4").astype(np.uint16).tobytes() for own in encoder(tokenizer).encode(texts)]
            symbols, rules = compress(np.frombuffer(mark.join([*ids, b""]), np.uint16), first_rule)
            lengths: list[int] = []
            for pair in rules:
                lengths.append(sum(lengths[s - first_rule] if s >= first_rule else 1 for s in pair))
            ends = np.flatnonzero(symbols == MARK) + 1
            row = (shard, keys, [len(own) // 2 + 1 for own in ids], [0, *ends[:-1].tolist()], symbols.astype("<u2").tobytes(), first_rule, [s for pair in rules for s in pair], lengths)
            yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, SHARD, strict=True)], schema=SHARD)
            shard += 1

    ordered = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"]).repartitionByRange("doc_id")
    return ordered.sortWithinPartitions("doc_id").mapInArrow(write, SHARD_TYPES)


def read_shards(shards: DataFrame) -> DataFrame:
    """Per document of the shards: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    totals = shards.select("shard", F.aggregate("tokens", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("total"))
    # One row a shard, each for millions of characters.
    before = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs = list(zip(row["rules"][::2], row["rules"][1::2], strict=True))
                data = expand(np.frombuffer(row["symbols"], "<u2"), row["first_rule"], pairs).tobytes()
                ends = np.cumsum(row["tokens"])
                starts = ends - row["tokens"]
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in ([row["shard"]] * len(sums), row["doc_ids"], starts, row["tokens"], sums)],
                    ["shard", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    types = "shard bigint, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    found = shards.drop("starts", "lengths").mapInArrow(decode, types)
    return found.join(before, "shard").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids stand in the written files, with a checksum of the ids read back."""
    return read_shards(materialize(encode_shards(documents(spark, folder), tokenizer_json("word_bpe_49k.json")), "token-shards"))
