"""Token ids of whole texts by a file of byte-pair ranks, through the tiktoken library.

A rank file and a tokenizer file of the same vocabulary give the same ids; with ranks the library takes whole
texts at a fraction of the time.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import tiktoken

from vacancylake.llm.byte_bpe import PATTERN
from vacancylake.llm.tokens import TextEncoder, encoder


class RankEncoder:
    """Encodes texts by the ranks in ``ranks``, the content of a rank file."""

    def __init__(self, ranks: str):
        lines = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        return [np.array(self._encoding.encode_ordinary(text), dtype="<u4").tobytes() for text in texts]


@lru_cache(maxsize=2)
def rank_encoder(ranks: str) -> RankEncoder:
    """The encoder of this process, kept between tasks."""
    return RankEncoder(ranks)


def text_encoder(content: str) -> TextEncoder | RankEncoder:
    """The encoder for the content of a tokenizer file, which is JSON, or of a rank file."""
    return encoder(content) if content.lstrip().startswith("{") else rank_encoder(content)
