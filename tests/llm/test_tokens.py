"""Token ids, packing, files and byte-level BPE against the tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.conftest import made_up_rows
from vacancylake.llm.byte_bpe import PATTERN, encode_and_decode, read_ranks
from vacancylake.llm.grammar_files import compress, encode_shards, expand, read_shards
from vacancylake.llm.packing import pack_documents
from vacancylake.llm.tokens import TextEncoder, tokenizer_json


def library_ids(name: str, end: int) -> list[tuple]:
    tokenizer = Tokenizer.from_str(tokenizer_json(name))
    tokenizer.encode_special_tokens = True
    return [(r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, end]) for r in made_up_rows()]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


@pytest.mark.parametrize("tokenizer", [tokenizer_json("byte_bpe_50k.json"), read_ranks("byte_bpe_50k.tiktoken")], ids=["json", "ranks"])
def test_sequences_hold_every_id_once(docs, no_docs, tokenizer):
    pieces = pack_documents(docs, tokenizer).toPandas()
    want = library_ids("byte_bpe_50k.json", 0)
    assert pieces["length"].sum() == sum(len(ids) for _, ids in want)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()][:-1] and sequence["length"].sum() <= 1024
    by_id = dict(want)
    once = pieces[pieces.doc_id.notna() & (pieces.doc_id != 3)].sort_values(["doc_id", "start"])
    for doc_id, own in once.groupby("doc_id"):
        assert [i for ids in own["ids"] for i in ids] == by_id[doc_id]
        assert all(checksum(p.ids) == p.ids_crc32 and p.doc_tokens == len(by_id[doc_id]) for p in own.itertuples())
    assert pack_documents(no_docs, tokenizer_json("byte_bpe_50k.json")).count() == 0


def test_files_give_back_the_ids_in_order(docs, no_docs):
    want, start = [], 0
    for doc_id, ids in sorted((x for x in library_ids("word_bpe_49k.json", 2) if x[0] is not None), key=lambda x: x[0]):
        want.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    shards = encode_shards(docs.where("doc_id is not null"), tokenizer_json("word_bpe_49k.json"))
    assert sorted(map(tuple, read_shards(shards).collect())) == want
    assert read_shards(encode_shards(no_docs, tokenizer_json("word_bpe_49k.json"))).count() == 0


@pytest.mark.parametrize("name, learned", [("word_bpe_49k.json", 2), ("byte_bpe_50k.json", 5)])
def test_words_are_learned_once_if_case_does_not_matter(name, learned):
    texts = ["So The river", "so the RIVER", "SO THE river"]
    library, own = Tokenizer.from_str(tokenizer_json(name)), TextEncoder(tokenizer_json(name))
    want = [np.array(library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes() for text in texts]
    assert own.encode(texts) == want
    assert len(own._words) == learned


def test_repeated_symbols_shrink_and_expand():
    symbols = np.array([7] * 101 + [0xFFFF] + [5, 6, 7] * 50 + [0xFFFF], dtype=np.uint16)
    small, rules = compress(symbols, 10)
    assert len(small) < len(symbols) / 3
    assert expand(small, 10, rules).tolist() == [2 if s == 0xFFFF else s for s in symbols.tolist()]


def test_byte_bpe_agrees_with_the_library(docs, no_docs):
    ranks = read_ranks("byte_bpe_multi_50k.tiktoken")
    pairs = (line.split() for line in ranks.splitlines())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})
    digest = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for doc_id, text, *_ in made_up_rows():
        ids = library.encode_ordinary(text or "")
        want.append((doc_id, len(ids), digest(",".join(map(str, ids)).encode()), digest((text or "").encode())))
    assert sorted(map(tuple, encode_and_decode(docs, ranks).collect()), key=repr) == sorted(want, key=repr)
    assert encode_and_decode(no_docs, ranks).count() == 0
