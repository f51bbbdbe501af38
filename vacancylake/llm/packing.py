"""Pack tokenised documents into training sequences of a fixed length with little padding.

Every document is encoded and closed with a separator id. Whole stretches of ``capacity`` ids become
sequences of their own; what remains of the documents is dealt into windows by Karmarkar-Karp multiway
differencing: partial partitions are merged so that the fullest window of one meets the emptiest of the
other, which leaves all windows nearly equal. If a window exceeds the capacity, one more window is
opened and the dealing starts again. Every sixth remainder is cut into short pieces first; these fill
the gaps that whole remainders leave, so most documents stay in one piece.

Documents are packed where they are read, in blocks of bounded size, without a shuffle. A sequence id
joins the number of the task and a counter, so ids are unique and a repeated task repeats them.

Empty and null texts count as the separator alone. A null doc_id is kept as null. Repeated rows are
packed once per row. An empty table gives no pieces. Other columns are ignored.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from vacancylake.llm.byte_bpe import read_ranks
from vacancylake.llm.common import documents, text_blocks
from vacancylake.llm.rank_tokens import text_encoder

CAPACITY = 1024
SEPARATOR = 0
FILLER_EVERY = 6
FILLER_LENGTH = 128

PIECE_NUMBERS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def balanced_windows(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items into at most ``windows`` groups of nearly equal total by multiway differencing.

    A partial partition lists its non-empty windows as (total, items), fullest first; its imbalance is
    the difference between its fullest and emptiest window. The two most unbalanced ones are merged,
    fullest window with emptiest, until one is left.
    """
    heap = [(-size, item, [(size, (item,))]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        _, _, left = heapq.heappop(heap)
        _, _, right = heapq.heappop(heap)
        overlap = max(0, len(left) + len(right) - windows)
        free = len(right) - overlap
        merged = left[: len(left) - overlap] + right[:free]
        merged += [
            (a[0] + b[0], (a[1], b[1])) for a, b in zip(left[len(left) - overlap :], reversed(right[free:]), strict=True)
        ]
        merged.sort(key=itemgetter(0), reverse=True)
        low = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (low - merged[0][0], order, merged))
        order += 1
    return [_flat(items) for _, items in heap[0][2]] if heap else []


def _flat(items: tuple) -> list[int]:
    """Item numbers of nested pairs."""
    found, open_items = [], [items]
    while open_items:
        item = open_items.pop()
        if isinstance(item, tuple):
            open_items.extend(item)
        else:
            found.append(item)
    return sorted(found)


def pack(lengths: list[int], capacity: int = CAPACITY) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences for documents of these lengths, each a list of (document, start, length)."""
    rest = []
    for doc, length in enumerate(lengths):
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            yield [(doc, start, capacity)]
        step = min(FILLER_LENGTH, capacity) if doc % FILLER_EVERY == 0 else capacity
        rest += [(doc, start, min(step, length - start)) for start in range(whole, length, step)]
    sizes = [length for _, _, length in rest]
    count = -(-sum(sizes) // capacity)
    while rest:
        groups = balanced_windows(sizes, count)
        if all(sum(sizes[i] for i in group) <= capacity for group in groups):
            yield from ([rest[i] for i in group] for group in groups)
            return
        count += 1


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, separator: int = SEPARATOR
) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence, and its ids.

    ``tokenizer`` is the content of a tokenizer file or of a rank file, which is faster. A sequence is complete when its pieces are
    joined by ``offset``; what lacks to ``capacity`` is padding.
    """
    schema = pa.schema([(n, pa.int64()) for n in PIECE_NUMBERS] + [("ids", pa.list_(pa.int32()))])

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        end = np.array([separator], dtype="<u4").tobytes()
        for keys, texts in text_blocks(batches, 2_000_000):
            data = [ids + end for ids in text_encoder(tokenizer).encode(texts)]
            rows = []
            for pieces in pack([len(ids) // 4 for ids in data], capacity):
                offset = 0
                for doc, start, length in pieces:
                    ids = data[doc][4 * start : 4 * (start + length)]
                    rows.append((keys[doc], start, length, zlib.crc32(ids), len(data[doc]) // 4, sequence, offset, ids))
                    offset += length
                sequence += 1
            for first in range(0, len(rows), 2000):
                *numbers, ids = zip(*rows[first : first + 2000], strict=True)
                starts = np.cumsum([0, *numbers[2]], dtype="int32")
                values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                columns = [pa.array(n, pa.int64()) for n in numbers]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(starts, values)], schema=schema)

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(pack_blocks, ", ".join(f"{n} bigint" for n in PIECE_NUMBERS) + ", ids array<int>")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    return pack_documents(documents(spark, folder), read_ranks("byte_bpe_50k.tiktoken")).drop("ids")
