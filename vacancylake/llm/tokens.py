"""Token ids of whole texts by a public tokenizer file, fast enough for a corpus.

The tokenizers library encodes each word once per task process: a text is cut at single spaces,
where these tokenizers never join tokens, and the ids of each piece are remembered. The ids are
those of encoding the whole text at once.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from string import ascii_uppercase

import numpy as np

# A space after a character that is not white space always begins a new token.
_SAFE_CUT = re.compile(r"(?<=\S) ")
_SPACE_RUN = re.compile(r"\s ")
# Between these a token always ends too: a letter and plain punctuation or a line end, and the like.
_INNER_CUT = re.compile(
    r"(?<=[^\W\d_\u0130])(?=[.,!?&%*$#|\n])|(?<=[.,!?&%*$#|])(?=\n[^\W\d_])|(?<=\S\n)(?=[^\W\d_])"
)
# Stands between words that are encoded in one call; it is one token. Words that hold it go alone.
_MARK = "0"
WORDS_A_CALL = 200


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder`` (default: the folder in TOKENIZER_DIR).

    It is read where the job is built and travels with the tasks, so executors need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def cut_at_spaces(text: str) -> list[str]:
    """The text cut where a token surely begins, without the spaces at the cuts."""
    return _SAFE_CUT.split(text) if _SPACE_RUN.search(text) else text.split(" ")


class TextEncoder:
    """Encodes texts with a tokenizer, remembering the ids of up to ``max_words`` pieces."""

    def __init__(self, tokenizer: str, max_words: int = 1_000_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        self._words: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}
        self._max_words = max_words
        # Then words that differ in case only are learned once.
        normal = self._tokenizer.normalizer
        self._ignores_case = normal is not None and all(
            normal.normalize_str(letter) == normal.normalize_str(letter.lower()) for letter in ascii_uppercase
        )
        (self._mark_id,) = self._tokenizer.encode(f" {_MARK}", add_special_tokens=False).ids

    def _ids(self, text: str) -> bytes:
        # Without places in the text, which cost the library about as much as the ids.
        (found,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, dtype="<u4").tobytes()

    def _part(self, text: str) -> bytes:
        """Ids of a part that follows another without a space."""
        if text not in self._parts:
            self._parts[text] = self._ids(text)
        return self._parts[text]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words that follow a space."""
        cut = {word: _INNER_CUT.split(word) for word in words if not word.isalpha()}
        heads = words.difference(cut).union([parts[0] for parts in cut.values()]).difference(self._words)
        plain = [
            h for h in heads
            if h.isalpha() or (h and _MARK not in h and not h[0].isspace() and not h[-1].isspace() and " " not in h)
        ]
        for at in range(0, len(plain), WORDS_A_CALL):
            some = plain[at : at + WORDS_A_CALL]
            data = self._ids("".join([f" {head} {_MARK}" for head in some]))
            ends = 4 * np.flatnonzero(np.frombuffer(data, dtype="<u4") == self._mark_id)
            own = map(slice, [0, *(ends[:-1] + 4).tolist()], ends.tolist())
            self._words.update(zip(some, map(data.__getitem__, own), strict=True))
        for head in heads.difference(plain):
            self._words[head] = self._ids(f" {head}")
        for word, parts in cut.items():
            if len(parts) > 1:
                self._words[word] = self._words[parts[0]] + b"".join(map(self._part, parts[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self._words) + len(self._parts) > self._max_words:
            self._words.clear()
            self._parts.clear()
        if self._ignores_case:
            texts = [text.lower() if text.isascii() else text for text in texts]
        cut = [cut_at_spaces(text) for text in texts]
        new = set().union(*(words[1:] for words in cut)).difference(self._words)
        if new:
            self._learn(new)
        known = self._words.__getitem__
        return [self._ids(words[0]) + b"".join(map(known, words[1:])) for words in cut]


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> TextEncoder:
    """The encoder of this process, kept between tasks."""
    return TextEncoder(tokenizer)
