"""Skills per advertisement and role, traced entries, pages to fetch again and survival, against plain Python."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest

from tests.conftest import rows_of
from tests.test_repair import SPACES, T
from vacancylake import jobs
from vacancylake.operators import marts as M
from vacancylake.sources.tables import AD_EVENTS, read_table

ALIASES = [
    ("PostgreSQL", "PostgreSQL", "db"), ("Postgre SQL", "PostgreSQL", "db"), ("SQL", "SQL", "db"), (" C++ ", "C++", "code"),
    ("C", "C", "code"), ("Azure", "Azure", "cloud"), ("Azure DevOps", "DevOps", None), ("økonomi", "Finance", "other"),
]


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def fold(text: str) -> str:
    return text.strip(SPACES).upper().lower()


def plain_mentions(text: str, aliases: dict[str, str]) -> list[tuple[str, str]]:
    """(skill, text as written) at each place where the longest alias stands, reading on behind it."""
    lowered, found, i = "".join(c.lower() if len(c.lower()) == 1 else c for c in text or ""), [], 0
    longest = sorted(aliases, key=len, reverse=True)
    while i < len(lowered):
        for alias in longest:
            end = i + len(alias)
            if lowered.startswith(alias, i) and not (i and lowered[i - 1].isalnum()) and not lowered[end : end + 1].isalnum():
                found.append((aliases[alias], text[i:end]))
                i = end
                break
        else:
            i += 1
    return found


def plain_ad_skills(ads, texts, aliases) -> set[tuple]:
    known = {fold(a[0]): a[1] for a in aliases}
    category = {a[1]: a[2] for a in aliases}
    listed, written = defaultdict(set), defaultdict(dict)
    for ad in ads:
        listed[ad[0]] = {known.get(fold(s), s.strip(SPACES)) for s in ad[6]}
    for job, _, text in texts:
        for skill, evidence in plain_mentions(text, known):
            written[job].setdefault(skill, evidence)
    out = set()
    for job in {*listed, *written}:
        for skill in listed[job] | set(written[job]):
            method = "text" if skill not in listed[job] else "both" if skill in written[job] else "list"
            out.add((job, skill, category.get(skill), method, written[job].get(skill)))
    return out


def test_stored_advertisements_and_their_skills(spark, root):
    tables = [[tuple(r) for r in read_table(spark, root, t).collect()] for t in ("job_ads", "ad_texts", "skill_aliases")]
    got = [tuple(r) for r in jobs.job_ad_skills(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_ad_skills(*tables)
    assert {"list", "text", "both"} == {r[3] for r in got}


def plain_profile(ads, aliases) -> dict[tuple, tuple]:
    known = {fold(a[0]): a[1] for a in aliases}
    roles, pairs = Counter(), Counter()
    for ad in ads:
        if ad[8]:
            roles[ad[4]] += 1
            pairs.update((ad[4], s) for s in {known.get(fold(s), s.strip(SPACES)) for s in ad[6]})
    out = {}
    for (role, skill), n in pairs.items():
        inside, others = n / roles[role], sum(roles.values()) - roles[role]
        outside = (sum(c for (_, s), c in pairs.items() if s == skill) - n) / others if others else None
        out[role, skill] = (n, inside, outside, inside / outside if outside else None)
    return out


def test_role_profiles(spark, root):
    tables = [[tuple(r) for r in read_table(spark, root, t).collect()] for t in ("job_ads", "skill_aliases")]
    got = {(r.role_family, r.skill): tuple(r)[2:] for r in jobs.role_skill_profile(spark, root).collect()}
    assert got == plain_profile(*tables)


def test_survival_counts_open_vacancies_until_they_were_last_seen(spark):
    event = lambda i, job, status, day, role="r", hour=9: (
        i, f"e{i}", job, None, status, None, T(day, hour), "h", json.dumps({"occupation": role}), True
    )
    events = [
        event(1, "a", "ACTIVE", 1), event(2, "a", "INACTIVE", 3), event(3, "b", "ACTIVE", 1), event(4, "b", " inactive", 6, hour=8),
        event(5, "c", "ACTIVE", 2), event(6, "d", "ACTIVE", 9), event(7, "never open", "INACTIVE", 2), event(8, "e", "ACTIVE", 1, None),
        event(9, "e", "INACTIVE", 2, "r"), event(10, "f", "ACTIVE", 1), event(11, "f", "INACTIVE", 3),
    ]
    got = set(rows_of(M.vacancy_survival(spark.createDataFrame(events, AD_EVENTS))))
    assert got == {("r", 2, 4, 2, 0.5), ("r", 4, 2, 1, 0.25), (None, 1, 1, 1, 0.0)}
