"""Groups of advertisements against a comparison of all pairs. Small texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import pytest

from vacancylake import jobs
from vacancylake.operators import vacancies as V
from vacancylake.operators.components import connected_components
from vacancylake.sources.tables import AD_TEXTS, read_table


def phrases_of(text: str | None) -> frozenset:
    words = re.findall(r"[^\W_]+", (text or "").upper().lower())
    return frozenset(zip(words, words[1:], words[2:]))


def all_pairs(rows: list[tuple]) -> set[tuple]:
    sets = [(job, phrases_of(text)) for job, _, text in rows]
    group = {job: job for job, _ in sets}

    def find(job):
        while group[job] != job:
            job = group[job]
        return job

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 10 * len(x & y) >= 7 * len(x | y):
                low, high = sorted((find(a), find(b)))
                group[high] = low
    members = defaultdict(list)
    for job, channel, _ in rows:
        members[find(job)].append((job, channel))
    return {(job, root, len(m), len({c for _, c in m})) for root, m in members.items() for job, _ in m}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_texts_equal_all_pairs(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = [tuple(r) for r in jobs.vacancy_groups(spark, root).collect()]
    expected = all_pairs([tuple(r) for r in read_table(spark, root, "ad_texts").collect()])
    assert len(got) == len(set(got)) and set(got) == expected
    assert max(size for *_, size, _ in expected) > 2


def test_copies_chains_and_shared_openings(spark):
    draw = random.Random(6)
    prose = lambda n: [draw.choice("abcdefghij") + str(draw.randint(0, 60)) for _ in range(n)]
    opening, vacancy = prose(30), prose(60)
    texts = [" ".join(vacancy)] * 150 + ["  " + ", ".join(vacancy).upper() + "."]
    for _ in range(60):
        edited = list(vacancy)
        edited[draw.randint(0, 59)] = "other"
        texts.append(" ".join(edited))
    texts += [" ".join(opening + prose(draw.randint(0, 40))) for _ in range(60)]
    chain = prose(40)
    for _ in range(12):
        chain = chain[4:] + prose(4)
        texts.append(" ".join(chain))
    texts += [None, "", "one two", "one two three", "One. Two? THREE", "é ü å", "É Ü Å"]
    rows = [(1000 - i, draw.choice(["direct", "partner"]), text) for i, text in enumerate(texts)]
    got = {tuple(r) for r in V.vacancy_groups(spark.createDataFrame(rows, AD_TEXTS)).collect()}
    assert got == all_pairs(rows)


def test_texts_with_common_phrases_are_not_paired(spark, monkeypatch):
    draw = random.Random(7)
    texts = [" ".join(draw.choices("abcdefghijkl", k=100)) for _ in range(60)]
    texts += [texts[0] + " end", texts[1] + " end"]
    rows = [(i, "direct", text) for i, text in enumerate(texts)]
    compared, matching = [], V._matching

    def counted(pairs, sets):
        compared.append(pairs.count())
        return matching(pairs, sets)

    monkeypatch.setattr(V, "_matching", counted)
    assert {tuple(r) for r in V.vacancy_groups(spark.createDataFrame(rows, AD_TEXTS)).collect()} == all_pairs(rows)
    assert 0 < sum(compared) < 60


def test_components_of_long_paths_and_stars(spark):
    order = random.Random(1).sample(range(1000), 300)
    links = [*zip(order, order[1:]), *((2000, 2001 + i) for i in range(50)), (5000, 5000)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {(n, min(order)) for n in order} | {(n, 2000) for n in range(2000, 2051)}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).isEmpty()
