"""Byte-level BPE encoding and decoding from a file of ranked tokens.

A text is split by the vocabulary's pattern. A piece that is a token as a whole is found by a minimal
perfect hash over the vocabulary: one probe, no collisions, no empty slots. Any other piece is merged
from its bytes: neighbouring parts stand in a linked list, a heap yields the pair of lowest rank, and
merging takes time in proportion to n log n, also for a piece of a million characters.

A null text counts as empty and has no tokens. Null ids, repeated rows and further columns do no harm;
each row gives one row. Decoding the ids restores the bytes of the text.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_intdigest as _hash

from vacancylake.llm.common import documents, text_blocks
from vacancylake.llm.tokens import cut_at_spaces

# How the vocabulary's texts were split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS_PER_BUCKET = 2


class TokenTable:
    """Token ids by bytes: a minimal perfect hash.

    Keys are hashed into buckets. Largest bucket first, a seed is sought that sends the bucket's keys to
    free slots. A bucket of one key names its slot instead, as -1 - slot, which fills the table entirely.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.size = len(ranks)
        self.seeds = [0] * (self.size // KEYS_PER_BUCKET + 1)
        self.slots: list[tuple[bytes, int] | None] = [None] * self.size
        buckets: dict[int, list[bytes]] = {}
        for token in ranks:
            buckets.setdefault(_hash(token) % len(self.seeds), []).append(token)
        free = None
        for bucket, tokens in sorted(buckets.items(), key=lambda item: -len(item[1])):
            if len(tokens) == 1:
                free = free or iter([i for i, slot in enumerate(self.slots) if slot is None])
                places = [next(free)]
                self.seeds[bucket] = -1 - places[0]
            else:
                seed, places = 0, []
                while len(set(places)) < len(tokens) or any(self.slots[p] for p in places):
                    seed += 1
                    places = [_hash(token, seed) % self.size for token in tokens]
                self.seeds[bucket] = seed
            for token, place in zip(tokens, places, strict=True):
                self.slots[place] = (token, ranks[token])

    def get(self, token: bytes) -> int | None:
        """The token's id, or None if the vocabulary lacks it."""
        if not self.size:
            return None
        seed = self.seeds[_hash(token) % len(self.seeds)]
        found, rank = self.slots[-1 - seed if seed < 0 else _hash(token, seed) % self.size]
        return rank if found == token else None


class ByteBpe:
    """Encodes texts to token ids and decodes them, remembering up to ``max_words`` pieces."""

    def __init__(self, rank_file: str, max_words: int = 800_000):
        lines = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._table = TokenTable(ranks)
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(PATTERN)
        self._words: dict[str, tuple[int, ...]] = {}
        self._pieces: dict[str, tuple[int, ...]] = {}
        self._max_words = max_words

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece by merging the neighbours of lowest rank, leftmost first."""
        rank_of = self._ranks.get
        size = len(piece)
        ends = list(range(1, size + 1))  # where the part that starts here ends; 0: merged into another
        before = list(range(-1, size - 1))
        heap = [(r, i, i + 2) for i in range(size - 1) if (r := rank_of(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, at, end = heapq.heappop(heap)
            middle = ends[at]
            if not middle or middle >= size or ends[middle] != end:
                continue  # one of the two parts has changed meanwhile
            ends[at], ends[middle] = end, 0
            if end < size:
                before[end] = at
                if (r := rank_of(piece[at : ends[end]])) is not None:
                    heapq.heappush(heap, (r, at, ends[end]))
            if at and (r := rank_of(piece[before[at] : end])) is not None:
                heapq.heappush(heap, (r, before[at], end))
        ids, at = [], 0
        while at < size:
            ids.append(rank_of(piece[at : ends[at]]))
            at = ends[at]
        return ids

    def _piece(self, piece: str) -> tuple[int, ...]:
        if piece not in self._pieces:
            data = piece.encode("utf-8")
            whole = self._table.get(data)
            self._pieces[piece] = tuple(self.merge(data)) if whole is None else (whole,)
        return self._pieces[piece]

    def _split(self, text: str) -> tuple[int, ...]:
        return tuple(i for piece in self._pattern.findall(text) for i in self._piece(piece))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text."""
        if len(self._words) + len(self._pieces) > self._max_words:
            self._words.clear()
            self._pieces.clear()
        first, *rest = cut_at_spaces(text)
        ids = list(self._split(first))
        words = self._words
        for word in rest:
            known = words.get(word)
            if known is None:
                known = words[word] = self._split(f" {word}")
            ids += known
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self._bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(rank_file: str) -> ByteBpe:
    """The encoder of this process, kept between tasks."""
    return ByteBpe(rank_file)


def read_ranks(name: str, folder: str | None = None) -> str:
    """Content of a rank file in ``folder`` (default: the folder in TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="ascii") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document its number of tokens and digests of its ids and of the bytes they decode to."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(rank_file)
        for keys, texts in text_blocks(batches):
            rows = []
            for key, text in zip(keys, texts, strict=True):
                ids = bpe.encode(text)
                listed = ",".join(map(str, ids)).encode("ascii")
                rows.append((key, len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    types = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(digest, types)


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text restored from them."""
    return encode_and_decode(documents(spark, folder), read_ranks("byte_bpe_multi_50k.tiktoken"))
