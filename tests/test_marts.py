"""Marts, skill jobs and estimates: brute-force models in pandas and hand-made rows."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import json
import os

import pandas as pd
import pytest

from tests.conftest import assert_same_rows, duckdb_query, rows_of
from vacancylake import jobs
from vacancylake.functions.mentions import build_matcher, count_mentions
from vacancylake.functions.payload_fields import normalise_name_text
from vacancylake.operators import marts as M
from vacancylake.operators.descriptions import description_skill_mentions
from vacancylake.sources.tables import AD_DELIVERIES, AD_STATE, SKILL_ALIASES

WHITE = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"


def _table(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _canon_map(aliases):
    out = {}
    for a, s, c in sorted(zip(aliases.alias, aliases.skill, aliases.category), key=lambda r: (r[0].strip(WHITE).lower(), r[1], r[2])):
        out.setdefault(a.strip(WHITE).lower(), (s, c))
    return out


def _canonical(raw, table):
    key = raw.strip(WHITE).lower()
    return table.get(key, (raw.strip(WHITE), None))


def test_skill_normalise_matches_model(spark, sf_small):
    ads, aliases = _table(sf_small, "job_ads"), _table(sf_small, "skill_aliases")
    table = _canon_map(aliases)
    expected = collections.Counter()
    cats = {}
    for job_id, skills in zip(ads.job_id, ads.skills):
        for raw in skills:
            skill, cat = _canonical(raw, table)
            expected[(job_id, skill)] += 1
            cats[(job_id, skill)] = cats.get((job_id, skill)) or cat
    got = {(r.job_id, r.skill): (r.category, r.mentions) for r in jobs.skill_normalise(spark, sf_small).collect()}
    assert got == {k: (cats[k], v) for k, v in expected.items()}


def test_skill_pairs_and_weekly_demand_match_model(spark, sf_small):
    ads, aliases = _table(sf_small, "job_ads"), _table(sf_small, "skill_aliases")
    table = _canon_map(aliases)
    pairs = collections.Counter()
    weekly = collections.Counter()
    for skills, active, date in zip(ads.skills, ads.active_status, ads.publication_date):
        canon = sorted({_canonical(s, table)[0] for s in skills})
        if active is True:
            pairs.update(itertools.combinations(canon, 2))
        monday = date - dt.timedelta(days=date.weekday())
        weekly.update((monday, s) for s in canon)
    got = {(r.skill_a, r.skill_b): r.ad_count for r in jobs.skill_pairs(spark, sf_small).collect()}
    assert got == dict(pairs)
    got = {(r.week_start, r.skill): (r.ad_count, r.previous_week_count, r.change) for r in jobs.skill_demand_weekly(spark, sf_small).collect()}
    expected = {}
    for (week, skill), n in weekly.items():
        prev = weekly.get((week - dt.timedelta(days=7), skill), 0)
        expected[(week, skill)] = (n, prev, n - prev)
    assert got == expected


def test_employer_dimension_matches_model(spark, sf_small):
    ads = _table(sf_small, "job_ads")
    groups = collections.defaultdict(list)
    for e in ads.employer:
        groups[normalise_name_text(e)].append(e)
    got = {r.employer_norm: (r.variant_count, r.advertisement_count) for r in jobs.employer_dimension(spark, sf_small).collect()}
    assert got == {k: (len(set(v)), len(v)) for k, v in groups.items()}
    ids = [r.employer_id for r in jobs.employer_dimension(spark, sf_small).collect()]
    assert len(set(ids)) == len(ids)


def test_normalise_name_law():
    assert normalise_name_text("  Nordic  Data   AS ") == normalise_name_text("nordic data as")


def test_state_marts_on_made_up_rows(spark):
    t = dt.datetime(2026, 1, 1)
    payloads = {
        "a": {"title": "T", "employer": {"name": " Acme  AS"}, "workLocations": [{"city": "Oslo", "postalCode": 1}, "x"], "skills": ["SQL", 1, "Go"], "published": "2026-02-03"},
        "b": {"title": 5, "workLocations": {}, "published": "03.02.2026"},
        "c": None,
    }
    rows = []
    for k, p in payloads.items():
        text = json.dumps(p) if p is not None else "[1, 2]"
        rows.append((k, 1, " active " if k != "b" else "INACTIVE", None, t, t, text))
    state = spark.createDataFrame(rows, AD_STATE)
    ads = {r.source_job_id: r for r in M.project_state_to_ads(state).collect()}
    assert set(ads) == {"a", "b"}
    a, b = ads["a"], ads["b"]
    assert (a.title, a.employer, a.city, a.skills, a.publication_date, a.active_status) == (
        "T", " Acme  AS", "Oslo", ["SQL", "Go"], dt.date(2026, 2, 3), True
    )
    assert (b.title, b.city, b.skills, b.publication_date, b.active_status) == (None, None, [], None, False)
    assert [r.source_job_id for r in M.open_vacancies(state).collect()] == ["a"]
    locs = [(r.location_pos, r.city, r.postal_code) for r in M.ad_locations(state).collect()]
    assert locs == [(0, "Oslo", None), (1, None, None)]
    fact = {r.source_job_id: (r.employer_norm, r.location_count, r.skill_count, r.is_active) for r in M.advertisement_fact(state).collect()}
    assert fact == {"a": ("acme as", 2, 2, True), "b": (None, 0, 0, False), "c": (None, 0, 0, True)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_marts_match_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(rows_of(jobs.closures_by_week(spark, root)), duckdb_query(root, M.CLOSURES_BY_WEEK_SQL))
    got = rows_of(jobs.ad_lifetimes(spark, root))
    want = duckdb_query(root, M.AD_LIFETIMES_SQL)
    assert_same_rows([r[:3] + (None if r[3] is None else round(r[3], 4),) for r in got], [r[:3] + (None if r[3] is None else round(r[3], 4),) for r in want])


def test_event_field_changes_match_model(spark, sf_small):
    ev = _table(sf_small, "ad_events").sort_values("event_id")
    expected = set()
    last = {}
    for row in ev.itertuples():
        try:
            value = json.loads(row.payload)
        except ValueError:
            continue
        if not isinstance(value, dict):
            continue
        prev = last.get(row.source_job_id)
        if prev is not None:
            pid, pv = prev
            for k in set(value) | set(pv):
                if k not in value or k not in pv or json.dumps(value[k], sort_keys=True) != json.dumps(pv[k], sort_keys=True):
                    expected.add((row.event_id, k, row.source_job_id, pid))
        last[row.source_job_id] = (row.event_id, value)
    got = set(rows_of(jobs.event_field_changes(spark, sf_small)))
    assert got == expected


def test_mentions_count_positions_once(spark):
    m = build_matcher([("Apache Spark", "Spark"), ("spark", "Spark"), ("SQL", "SQL"), ("Postgre SQL", "PostgreSQL"), ("C#", "C#")])
    text = "Apache Spark and SPARK; sparkling is not spark-ish? Postgre SQL, C#, xC#"
    assert count_mentions(text, m) == {"Spark": 3, "SQL": 1, "PostgreSQL": 1, "C#": 1}


def test_description_mentions_job(spark):
    # made-up advertisement texts for the test
    rows = [
        (1, "e1", "j1", None, "ACTIVE", None, dt.datetime(2026, 1, 1), json.dumps({"description": "Python og python3, Docker Compose."})),
        (2, "e2", "j2", None, "ACTIVE", None, dt.datetime(2026, 1, 1), json.dumps({"description": 5})),
        (3, "e3", "j3", None, "ACTIVE", None, dt.datetime(2026, 1, 1), '{"description": "Python", "x": NaN}'),
    ]
    aliases = spark.createDataFrame(
        [("Python", "Python", "language"), ("python3", "Python", "language"), ("Docker", "Docker", "devops"), ("Docker Compose", "Docker", "devops")],
        SKILL_ALIASES,
    )
    got = {(r.arrival_seq, r.skill, r.mentions) for r in description_skill_mentions(spark.createDataFrame(rows, AD_DELIVERIES), aliases).collect()}
    assert got == {(1, "Python", 2), (1, "Docker", 1)}


def test_classifier_holdout_accuracy(spark, sf_small):
    ads = _table(sf_small, "job_ads")
    pred = jobs.role_family_classifier(spark, sf_small).toPandas().merge(ads[["job_id", "role_family"]], on="job_id")
    assert len(pred) == (ads.job_id % 5 == 0).sum()
    assert (pred.predicted_role == pred.role_family).mean() >= 0.85


def test_estimates_within_bounds(spark, sf_small):
    d = _table(sf_small, "ad_deliveries")
    weeks = d.ingested_at.dt.tz_convert("UTC").dt.tz_localize(None).dt.normalize()
    d["week"] = (weeks - pd.to_timedelta(weeks.dt.weekday, unit="D")).dt.date
    exact = d.groupby("week").agg(n=("arrival_seq", "size"), ads=("source_job_id", "nunique"))
    got = {r.week_start: r for r in jobs.approx_weekly_distinct_ads(spark, sf_small).collect()}
    assert set(got) == set(exact.index)
    for week, row in exact.iterrows():
        assert got[week].deliveries == row.n and abs(got[week].approx_ads - row.ads) <= 0.02 * row.ads
    timed = d[d.source_updated_at.notna()].copy()
    timed["lag"] = (timed.ingested_at - timed.source_updated_at).dt.total_seconds()
    q = {r.week_start: r for r in jobs.ingest_lag_quantiles(spark, sf_small).collect()}
    for week, grp in timed.groupby("week"):
        lags = sorted(grp.lag)
        n = len(lags)
        assert q[week].row_count == n
        for p, value in ((0.5, q[week].p50_seconds), (0.9, q[week].p90_seconds), (0.99, q[week].p99_seconds)):
            lo = sum(1 for x in lags if x < value)
            hi = sum(1 for x in lags if x <= value)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_repost_intervals_match_model(spark, sf_small):
    ads = _table(sf_small, "job_ads")
    groups = collections.defaultdict(list)
    for r in ads.itertuples():
        groups[(normalise_name_text(r.title), normalise_name_text(r.employer))].append((r.publication_date, r.job_id))
    expected = set()
    for (title, employer), posts in groups.items():
        posts.sort()
        for (prev_date, _), (date, job_id) in zip(posts, posts[1:]):
            expected.add((job_id, title, employer, date, prev_date, (date - prev_date).days))
    assert set(rows_of(jobs.repost_intervals(spark, sf_small))) == expected


def test_skill_category_share_matches_model(spark, sf_small):
    ads, aliases = _table(sf_small, "job_ads"), _table(sf_small, "skill_aliases")
    table = _canon_map(aliases)
    per_week = collections.Counter()
    per_cat = collections.Counter()
    for skills, active, date in zip(ads.skills, ads.active_status, ads.publication_date):
        if active is not True:
            continue
        monday = date - dt.timedelta(days=date.weekday())
        per_week[monday] += 1
        for cat in {(_canonical(s, table)[1] or "uncategorised") for s in skills}:
            per_cat[(monday, cat)] += 1
    got = {(r.week_start, r.category): (r.ad_count, r.share_of_week) for r in jobs.skill_category_share(spark, sf_small).collect()}
    expected = {k: (n, ((2000 * n + per_week[k[0]]) // (2 * per_week[k[0]])) / 10) for k, n in per_cat.items()}
    assert got == expected


def test_employer_activity_matches_model(spark, sf_small):
    ev = _table(sf_small, "ad_events")
    first = ev.groupby("source_job_id").event_id.min().to_dict()
    expected = collections.Counter()
    for r in ev.itertuples():
        try:
            value = json.loads(r.payload)
        except ValueError:
            value = None
        name = value.get("employer", {}).get("name") if isinstance(value, dict) and isinstance(value.get("employer"), dict) else None
        norm = normalise_name_text(name) if isinstance(name, str) else None
        ts = r.ingested_at.tz_convert("UTC").tz_localize(None)
        day = ts.date()
        monday = day - dt.timedelta(days=day.weekday())
        status = (r.source_status or "").strip(WHITE).upper()
        kind = "new" if r.event_id == first[r.source_job_id] else ("closed" if status == "INACTIVE" else "updated")
        expected[(monday, norm, kind)] += 1
    got = collections.Counter()
    for row in jobs.employer_activity_by_week(spark, sf_small).collect():
        for kind, n in (("new", row.new_ads), ("updated", row.updated_ads), ("closed", row.closed_ads)):
            if n:
                got[(row.week_start, row.employer_norm, kind)] += n
    assert got == expected
