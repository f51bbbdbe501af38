"""Finding dictionary aliases inside long description texts.

One Aho-Corasick pass over the case-folded text finds every alias occurrence at once, however
many aliases the dictionary holds; occurrences touching a letter or digit are dropped, and per
skill the leftmost-longest non-overlapping occurrences are counted, so a text position counts
once even when several aliases of the same skill cover it.
"""

from __future__ import annotations

from collections import defaultdict

import ahocorasick


def build_matcher(aliases: list[tuple[str, str]]):
    """Automaton over (alias text, canonical skill) pairs; alias texts are trimmed and folded."""
    words: dict[str, set[str]] = defaultdict(set)
    for alias, skill in aliases:
        key = alias.strip().casefold() if alias is not None else ""
        if key and skill is not None:
            words[key].add(skill)
    automaton = ahocorasick.Automaton()
    for key, skills in words.items():
        automaton.add_word(key, (len(key), tuple(sorted(skills))))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def count_mentions(text: str, automaton) -> dict[str, int]:
    """Non-overlapping, word-bounded alias occurrences per skill in ``text``."""
    if not text or not len(automaton):
        return {}
    folded = text.casefold()
    n = len(folded)
    spans: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for end, (length, skills) in automaton.iter(folded):
        start = end - length + 1
        if start > 0 and folded[start - 1].isalnum():
            continue
        if end + 1 < n and folded[end + 1].isalnum():
            continue
        for skill in skills:
            spans[skill].append((start, end))
    counts = {}
    for skill, found in spans.items():
        found.sort(key=lambda s: (s[0], -s[1]))
        taken, last_end = 0, -1
        for start, end in found:
            if start > last_end:
                taken += 1
                last_end = end
        counts[skill] = taken
    return counts
