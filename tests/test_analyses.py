"""Analyses: equality with reference SQL over the test tables, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, duckdb_query, rows_of
from vacancylake import jobs
from vacancylake.operators import analyses as A
from vacancylake.sources.tables import JOB_ADS

WITH_SQL = [
    ("active_ads", A.ACTIVE_ADS_SQL),
    ("active_by_role", A.ACTIVE_BY_ROLE_SQL),
    ("english_ads", A.ENGLISH_ADS_SQL),
    ("active_by_city", A.ACTIVE_BY_CITY_SQL),
    ("early_career_ads", A.EARLY_CAREER_ADS_SQL),
    ("skill_frequency", A.SKILL_FREQUENCY_SQL),
    ("recurring_skills", A.RECURRING_SKILLS_SQL),
    ("role_comparison", A.ROLE_COMPARISON_SQL),
    ("status_by_role", A.STATUS_BY_ROLE_SQL),
    ("active_share_by_role", A.ACTIVE_SHARE_BY_ROLE_SQL),
    ("active_share_cte", A.ACTIVE_SHARE_CTE_SQL),
    ("role_rank", A.ROLE_RANK_SQL),
    ("recency_in_role", A.RECENCY_IN_ROLE_SQL),
    ("newest_per_role", A.NEWEST_PER_ROLE_SQL),
    ("publication_gaps", A.PUBLICATION_GAPS_SQL),
    ("cumulative_by_role", A.CUMULATIVE_BY_ROLE_SQL),
    ("employer_rank", A.EMPLOYER_RANK_SQL),
    ("city_share", A.CITY_SHARE_SQL),
    ("duplicate_ads", A.DUPLICATE_ADS_SQL),
    ("employer_vs_average", A.EMPLOYER_VS_AVERAGE_SQL),
    ("weekly_volume", A.WEEKLY_VOLUME_SQL),
    ("role_by_location", A.ROLE_BY_LOCATION_SQL),
    ("language_mart", A.LANGUAGE_MART_SQL),
    ("experience_levels", A.EXPERIENCE_LEVELS_SQL),
    ("ad_search", A.AD_SEARCH_SQL),
]


@pytest.mark.parametrize("name,sql", WITH_SQL, ids=[n for n, _ in WITH_SQL])
def test_matches_reference_sql(spark, sf_small, name, sql):
    actual = rows_of(getattr(jobs, name)(spark, sf_small))
    assert_same_rows(actual, duckdb_query(sf_small, sql))


@pytest.mark.parametrize("name,sql", WITH_SQL[:8], ids=[n for n, _ in WITH_SQL[:8]])
def test_matches_reference_sql_on_odd_rows(spark, name, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    actual = rows_of(getattr(jobs, name)(spark, odd))
    assert_same_rows(actual, duckdb_query(odd, sql))


def _few_ads(spark):
    rows = [
        (1, "Trainee Tester", "Harbour Mills", "Tromsø", "Quality", "English", ["Java", "Selenium"], dt.date(2025, 3, 3), True),
        (2, "Tester", "Harbour Mills", "Tromsø", "Quality", "Norwegian", ["Java"], dt.date(2025, 3, 5), True),
        (3, "Tester", "Harbour Mills", "Tromsø", "Quality", "English", ["Java", "Cypress"], dt.date(2025, 3, 5), True),
        (4, "Network Planner", "Lantern Post", None, "Networks", "English", ["Go"], dt.date(2025, 3, 10), False),
        (5, "Junior Network Planner", "Lantern Post", "Molde", "Networks", "English and Norwegian", ["Go", "Java"], dt.date(2025, 3, 12), True),
        (6, "Archivist", "Quay Library", None, "Records", "Norwegian", [], dt.date(2025, 3, 12), True),
    ]
    return spark.createDataFrame(rows, JOB_ADS)


def test_few_ads_with_ties_and_repeated_postings(spark):
    ads = _few_ads(spark)
    rows = lambda found: [tuple(r) for r in found.collect()]
    assert [r.job_id for r in A.active_ads(ads).collect()] == [5, 6, 2, 3, 1]
    assert [r.job_id for r in A.english_ads(ads).collect()] == [5, 3, 1]
    assert rows(A.active_by_city(ads)) == [("Tromsø", 3), ("Molde", 1), ("Unknown", 1)]
    assert [r.job_id for r in A.early_career_ads(ads).collect()] == [5]
    assert rows(A.skill_frequency(ads)) == [("Java", 4), ("Cypress", 1), ("Go", 1), ("Selenium", 1)]
    assert [r.skill for r in A.recurring_skills(ads).collect()] == ["Java"]
    ranks = {r.role_family: (r.active_advertisements, r.activity_rank) for r in A.role_rank(ads).collect()}
    assert ranks == {"Quality": (3, 1), "Networks": (1, 2), "Records": (1, 2)}
    shares = {r.role_family: r.active_percentage for r in A.active_share_by_role(ads).collect()}
    assert shares == {"Quality": 100.0, "Networks": 50.0, "Records": 100.0}
    gaps = {r.job_id: r.days_since_previous for r in A.publication_gaps(ads).collect()}
    assert gaps == {1: None, 2: 2, 3: 0, 5: None, 6: None}
    newest = {r.role_family: r.title for r in A.newest_per_role(ads).collect()}
    assert newest == {"Quality": "Tester", "Networks": "Junior Network Planner", "Records": "Archivist"}
    city = {r.city: r.advertisement_percentage for r in A.city_share(ads).collect()}
    assert city["Tromsø"] == 50.0 and city["Molde"] == 16.7
    assert rows(A.duplicate_ads(ads)) == [("Tester", "Harbour Mills", 2)]
    assert rows(A.employer_rank(ads)) == [("Harbour Mills", 3, 1), ("Lantern Post", 2, 2), ("Quay Library", 1, 3)]
    compared = [(r.average_advertisement_count, r.activity_comparison) for r in A.employer_vs_average(ads).collect()]
    assert compared == [(2.0, "Above average"), (2.0, "Average"), (2.0, "Below average")]
    assert rows(A.weekly_volume(ads)) == [(dt.date(2025, 3, 3), 3), (dt.date(2025, 3, 10), 2)]


def test_share_rounds_half_away_from_zero(spark):
    rows = [(i, "t", "e", None, "R", "English", [], dt.date(2026, 1, 1), i == 0) for i in range(16)]
    ads = spark.createDataFrame(rows, JOB_ADS)
    assert A.active_share_by_role(ads).collect()[0].active_percentage == 6.3
    assert A.active_share_cte(ads).collect()[0].active_percentage == 6.3


def test_positions_cross_chunks(spark):
    """Positions stay exact when a role spans several id chunks and dates repeat."""
    from vacancylake.operators.ordering import position_in_group

    rows = [(i * 7919 % 1000, "R", dt.date(2026, 1, 1 + i % 5)) for i in range(1000)]
    df = spark.createDataFrame(rows, "job_id long, role_family string, publication_date date")
    got = position_in_group(df, "role_family", "publication_date", "job_id", "p", True, chunk_width=16)
    expected = sorted(rows, key=lambda r: (-r[2].toordinal(), r[0]))
    by_id = {r.job_id: r.p for r in got.collect()}
    assert [by_id[r[0]] for r in expected] == list(range(1, 1001))


def test_empty_skills_add_nothing(spark):
    rows = [(1, "t", "e", None, "R", "English", [], dt.date(2026, 1, 1), True),
            (2, "t", "e", None, "R", "English", ["SQL", "SQL"], dt.date(2026, 1, 1), True)]
    ads = spark.createDataFrame(rows, JOB_ADS)
    assert [tuple(r) for r in A.skill_frequency(ads).collect()] == [("SQL", 2)]


def test_approximate_distinct_within_bound(spark, sf_small):
    approx = {r.role_family: r.approx_employers for r in jobs.approx_distinct_employers_by_role(spark, sf_small).collect()}
    exact = {r[0]: r[1] for r in duckdb_query(sf_small, "SELECT role_family, COUNT(DISTINCT employer) FROM job_ads GROUP BY 1")}
    assert approx.keys() == exact.keys()
    for role, n in exact.items():
        assert abs(approx[role] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, sf_small):
    got = {r.skill: r.est_count for r in jobs.approx_skill_heavy_hitters(spark, sf_small).collect()}
    exact = dict(duckdb_query(sf_small, A.SKILL_FREQUENCY_SQL))
    n = sum(exact.values())
    for skill, c in exact.items():
        if c >= 0.02 * n:
            assert skill in got
        if c < 0.01 * n:
            assert skill not in got
    for skill, c in got.items():
        assert abs(c - exact[skill]) <= 0.005 * n


def test_positions_keep_null_groups_and_dates(spark):
    from vacancylake.operators.ordering import position_in_group, previous_in_group

    rows = [(1, None, None), (2, None, None), (3, None, dt.date(2026, 1, 2)), (4, "R", None)]
    df = spark.createDataFrame(rows, "job_id long, role_family string, publication_date date")
    got = {r.job_id: r.p for r in position_in_group(df, "role_family", "publication_date", "job_id", "p", False).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 1}
    prev = {r.job_id: r.prev for r in previous_in_group(df, "role_family", "publication_date", "job_id", "prev").collect()}
    assert prev == {1: None, 2: None, 3: None, 4: None}
