"""Labour-market analyses over the typed advertisement table ``job_ads``.

Each function takes the advertisement DataFrame and returns a lazy DataFrame. "Active" means
``active_status IS TRUE``. Where an analysis has a fixed answer it also has a reference SQL
statement (the ``*_SQL`` constants) over a table named ``job_ads``; the test suite runs those
statements in DuckDB and compares.

Scale notes: aggregations rely on Spark's partial (map-side) aggregation, so a hot employer or
city costs no more than any other key. Rankings over all employers rank the few distinct counts
and join the ranks back. Windows that would be partitioned by role family (six values) are
computed from bounded chunks in :mod:`vacancylake.operators.ordering`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.functions.text import percent_one_decimal, ratio_one_decimal, week_start
from vacancylake.operators.ordering import position_in_group, previous_in_group

AD_COLUMNS = [
    "job_id",
    "title",
    "employer",
    "city",
    "role_family",
    "working_language",
    "skills",
    "publication_date",
    "active_status",
]

# Label used for advertisements without a city.
UNKNOWN_CITY = "Unknown"
# Title fragments, matched in any letter case, that mark an early-career advertisement.
EARLY_CAREER_TERMS = ("junior", "graduate", "early-career")
# The two role families compared side by side.
COMPARED_ROLES = ("Data Engineering", "Applied AI")
# Smallest count for a skill to be called recurring.
MIN_SKILL_COUNT = 2


def is_active(ads: DataFrame) -> Column:
    return ads["active_status"].eqNullSafe(True)


def active(ads: DataFrame) -> DataFrame:
    return ads.filter(is_active(ads))


def city_label(c: Column) -> Column:
    return F.coalesce(c, F.lit(UNKNOWN_CITY))


def active_ads(ads: DataFrame) -> DataFrame:
    """Active advertisements with their full record, newest publication first."""
    return active(ads).select(*AD_COLUMNS).orderBy(F.col("publication_date").desc(), "job_id")


ACTIVE_ADS_SQL = """
SELECT job_id, title, employer, city, role_family, working_language, skills,
       publication_date, active_status
FROM job_ads WHERE active_status IS TRUE
ORDER BY publication_date DESC, job_id
"""


def active_by_role(ads: DataFrame) -> DataFrame:
    """Number of active advertisements per role family."""
    return (
        active(ads)
        .groupBy("role_family")
        .agg(F.count(F.lit(1)).alias("active_job_count"))
        .orderBy(F.col("active_job_count").desc(), "role_family")
    )


ACTIVE_BY_ROLE_SQL = """
SELECT role_family, COUNT(*) AS active_job_count
FROM job_ads WHERE active_status IS TRUE
GROUP BY role_family ORDER BY active_job_count DESC, role_family
"""


def english_ads(ads: DataFrame) -> DataFrame:
    """Active advertisements whose working language contains ``English`` (case-sensitive)."""
    return (
        active(ads)
        .filter(F.col("working_language").contains("English"))
        .select(*AD_COLUMNS)
        .orderBy(F.col("publication_date").desc(), "job_id")
    )


ENGLISH_ADS_SQL = """
SELECT job_id, title, employer, city, role_family, working_language, skills,
       publication_date, active_status
FROM job_ads WHERE active_status IS TRUE AND working_language LIKE '%English%'
ORDER BY publication_date DESC, job_id
"""


def active_by_city(ads: DataFrame) -> DataFrame:
    """Active advertisements per city; a missing city counts as ``Unknown``."""
    return (
        active(ads)
        .groupBy(city_label(F.col("city")).alias("city"))
        .agg(F.count(F.lit(1)).alias("active_job_count"))
        .orderBy(F.col("active_job_count").desc(), "city")
    )


ACTIVE_BY_CITY_SQL = """
SELECT COALESCE(city, 'Unknown') AS city, COUNT(*) AS active_job_count
FROM job_ads WHERE active_status IS TRUE
GROUP BY COALESCE(city, 'Unknown') ORDER BY active_job_count DESC, city
"""


def early_career_ads(ads: DataFrame, terms: tuple[str, ...] = EARLY_CAREER_TERMS) -> DataFrame:
    """Advertisements of any status whose title holds an early-career term in any case."""
    hit = F.lit(False)
    for term in terms:
        hit = hit | F.col("title").ilike(f"%{term}%")
    return ads.filter(hit).select(*AD_COLUMNS).orderBy(F.col("publication_date").desc(), "job_id")


EARLY_CAREER_ADS_SQL = """
SELECT job_id, title, employer, city, role_family, working_language, skills,
       publication_date, active_status
FROM job_ads
WHERE title ILIKE '%junior%' OR title ILIKE '%graduate%' OR title ILIKE '%early-career%'
ORDER BY publication_date DESC, job_id
"""


def skill_frequency(ads: DataFrame) -> DataFrame:
    """Number of skill elements per skill text over active advertisements (repeats count)."""
    return (
        active(ads)
        .select(F.explode("skills").alias("skill"))
        .groupBy("skill")
        .agg(F.count(F.lit(1)).alias("active_job_count"))
        .orderBy(F.col("active_job_count").desc(), "skill")
    )


SKILL_FREQUENCY_SQL = """
SELECT skill, COUNT(*) AS active_job_count
FROM (SELECT UNNEST(skills) AS skill FROM job_ads WHERE active_status IS TRUE)
GROUP BY skill ORDER BY active_job_count DESC, skill
"""


def recurring_skills(ads: DataFrame, min_count: int = MIN_SKILL_COUNT) -> DataFrame:
    """Skills with at least ``min_count`` elements over active advertisements."""
    return skill_frequency(ads).filter(F.col("active_job_count") >= min_count)


RECURRING_SKILLS_SQL = """
SELECT skill, COUNT(*) AS active_job_count
FROM (SELECT UNNEST(skills) AS skill FROM job_ads WHERE active_status IS TRUE)
GROUP BY skill HAVING COUNT(*) >= 2 ORDER BY active_job_count DESC, skill
"""


def role_comparison(ads: DataFrame, roles: tuple[str, ...] = COMPARED_ROLES) -> DataFrame:
    """Active volume, distinct employers and distinct (non-null) cities of chosen roles."""
    return (
        active(ads)
        .filter(F.col("role_family").isin(*roles))
        .groupBy("role_family")
        .agg(
            F.count(F.lit(1)).alias("advertisement_count"),
            F.count_distinct("employer").alias("distinct_employers"),
            F.count_distinct("city").alias("distinct_cities"),
        )
        .orderBy("role_family")
    )


ROLE_COMPARISON_SQL = """
SELECT role_family, COUNT(*) AS advertisement_count,
       COUNT(DISTINCT employer) AS distinct_employers, COUNT(DISTINCT city) AS distinct_cities
FROM job_ads
WHERE active_status IS TRUE AND role_family IN ('Data Engineering', 'Applied AI')
GROUP BY role_family ORDER BY role_family
"""


def _role_counts(ads: DataFrame) -> DataFrame:
    return ads.groupBy("role_family").agg(
        F.count(F.lit(1)).alias("total_advertisements"),
        F.count_if(F.col("active_status").eqNullSafe(True)).alias("active_advertisements"),
        F.count_if(F.col("active_status").eqNullSafe(False)).alias("inactive_advertisements"),
    )


def status_by_role(ads: DataFrame) -> DataFrame:
    """Total, active and inactive advertisements per role family."""
    return _role_counts(ads).orderBy("role_family")


STATUS_BY_ROLE_SQL = """
SELECT role_family, COUNT(*) AS total_advertisements,
       COUNT(*) FILTER (WHERE active_status IS TRUE) AS active_advertisements,
       COUNT(*) FILTER (WHERE active_status IS FALSE) AS inactive_advertisements
FROM job_ads GROUP BY role_family ORDER BY role_family
"""


def active_share_by_role(ads: DataFrame) -> DataFrame:
    """Share of active advertisements per role, in percent with one decimal."""
    counts = _role_counts(ads)
    return counts.select(
        "role_family",
        "total_advertisements",
        "active_advertisements",
        percent_one_decimal(F.col("active_advertisements"), F.col("total_advertisements")).alias(
            "active_percentage"
        ),
    ).orderBy("role_family")


ACTIVE_SHARE_BY_ROLE_SQL = """
SELECT role_family, COUNT(*) AS total_advertisements,
       COUNT(*) FILTER (WHERE active_status IS TRUE) AS active_advertisements,
       ((2000 * COUNT(*) FILTER (WHERE active_status IS TRUE) + COUNT(*)) // (2 * COUNT(*)))
           / 10.0 AS active_percentage
FROM job_ads GROUP BY role_family ORDER BY role_family
"""


def active_share_cte(ads: DataFrame) -> DataFrame:
    """The same share as :func:`active_share_by_role`, as two named SQL stages."""
    spark = ads.sparkSession
    return spark.sql(
        """
        WITH role_counts AS (
            SELECT role_family,
                   COUNT(*) AS total_advertisements,
                   COUNT_IF(active_status <=> TRUE) AS active_advertisements
            FROM {ads}
            GROUP BY role_family
        ),
        role_shares AS (
            SELECT role_family, total_advertisements, active_advertisements,
                   CAST(DIV(2000 * active_advertisements + total_advertisements,
                            2 * total_advertisements) / 10.0 AS DOUBLE) AS active_percentage
            FROM role_counts
        )
        SELECT * FROM role_shares ORDER BY role_family
        """,
        ads=ads,
    )


ACTIVE_SHARE_CTE_SQL = """
WITH role_counts AS (
    SELECT role_family, COUNT(*) AS total_advertisements,
           COUNT(*) FILTER (WHERE active_status IS TRUE) AS active_advertisements
    FROM job_ads GROUP BY role_family
)
SELECT role_family, total_advertisements, active_advertisements,
       ((2000 * active_advertisements + total_advertisements) // (2 * total_advertisements))
           / 10.0 AS active_percentage
FROM role_counts ORDER BY role_family
"""


def role_rank(ads: DataFrame) -> DataFrame:
    """Dense rank of role families by active count, roles with none active included."""
    counts = ads.groupBy("role_family").agg(
        F.count_if(F.col("active_status").eqNullSafe(True)).alias("active_advertisements")
    )
    return _dense_rank_by(counts, "active_advertisements", "activity_rank").orderBy(
        "activity_rank", "role_family"
    )


ROLE_RANK_SQL = """
SELECT role_family, active_advertisements,
       DENSE_RANK() OVER (ORDER BY active_advertisements DESC) AS activity_rank
FROM (SELECT role_family, COUNT(*) FILTER (WHERE active_status IS TRUE) AS active_advertisements
      FROM job_ads GROUP BY role_family)
ORDER BY activity_rank, role_family
"""


def _dense_rank_by(counts: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Dense rank by ``count_col`` descending, computed over the distinct counts only.

    The distinct values of a count over N rows number at most about sqrt(2N), so the single
    ordered window runs over a small table however many keys there are.
    """
    distinct_counts = counts.select(count_col).distinct()
    ranks = distinct_counts.withColumn(
        rank_col, F.dense_rank().over(Window.orderBy(F.col(count_col).desc())).cast("long")
    )
    return counts.join(ranks, count_col, "inner").select(*counts.columns, rank_col)


def recency_in_role(ads: DataFrame) -> DataFrame:
    """Position of each active advertisement in its role, newest first (ties by job id)."""
    ranked = position_in_group(
        active(ads).select("job_id", "role_family", "title", "publication_date"),
        "role_family",
        "publication_date",
        "job_id",
        "recency_position",
        newest_first=True,
    )
    return ranked.select(
        "job_id", "role_family", "title", "publication_date", "recency_position"
    ).orderBy("role_family", "recency_position")


RECENCY_IN_ROLE_SQL = """
SELECT job_id, role_family, title, publication_date,
       ROW_NUMBER() OVER (PARTITION BY role_family ORDER BY publication_date DESC, job_id)
           AS recency_position
FROM job_ads WHERE active_status IS TRUE
ORDER BY role_family, recency_position
"""


def newest_per_role(ads: DataFrame) -> DataFrame:
    """The newest active advertisement of each role (lowest job id among equal dates).

    A ``max_by`` aggregate keeps this a partially aggregated group-by rather than a window.
    """
    best = (
        active(ads)
        .groupBy("role_family")
        .agg(
            F.max_by(
                F.struct("title", "employer", "publication_date"),
                F.struct(F.col("publication_date"), (-F.col("job_id")).alias("neg_id")),
            ).alias("best")
        )
    )
    return best.select(
        "role_family",
        "best.title",
        "best.employer",
        "best.publication_date",
        F.lit(1).cast("long").alias("recency_position"),
    ).orderBy("role_family")


NEWEST_PER_ROLE_SQL = """
SELECT role_family, title, employer, publication_date, recency_position FROM (
    SELECT role_family, title, employer, publication_date,
           ROW_NUMBER() OVER (PARTITION BY role_family ORDER BY publication_date DESC, job_id)
               AS recency_position
    FROM job_ads WHERE active_status IS TRUE)
WHERE recency_position = 1 ORDER BY role_family
"""


def publication_gaps(ads: DataFrame) -> DataFrame:
    """Days since the previous active advertisement of the same role (ties by job id)."""
    rows = active(ads).select("job_id", "role_family", "title", "publication_date")
    with_prev = previous_in_group(
        rows, "role_family", "publication_date", "job_id", "previous_publication_date"
    )
    return with_prev.select(
        "job_id",
        "role_family",
        "title",
        "publication_date",
        "previous_publication_date",
        F.datediff("publication_date", "previous_publication_date")
        .cast("long")
        .alias("days_since_previous"),
    ).orderBy("role_family", "publication_date", "job_id")


PUBLICATION_GAPS_SQL = """
SELECT job_id, role_family, title, publication_date, previous_publication_date,
       CAST(publication_date - previous_publication_date AS BIGINT) AS days_since_previous
FROM (
    SELECT job_id, role_family, title, publication_date,
           LAG(publication_date) OVER (PARTITION BY role_family ORDER BY publication_date, job_id)
               AS previous_publication_date
    FROM job_ads WHERE active_status IS TRUE)
ORDER BY role_family, publication_date, job_id
"""


def cumulative_by_role(ads: DataFrame) -> DataFrame:
    """Running count of active advertisements per role in publication order (ties by id)."""
    ranked = position_in_group(
        active(ads).select("job_id", "role_family", "title", "publication_date"),
        "role_family",
        "publication_date",
        "job_id",
        "cumulative_advertisements",
        newest_first=False,
    )
    return ranked.select(
        "job_id", "role_family", "title", "publication_date", "cumulative_advertisements"
    ).orderBy("role_family", "cumulative_advertisements")


CUMULATIVE_BY_ROLE_SQL = """
SELECT job_id, role_family, title, publication_date,
       COUNT(*) OVER (PARTITION BY role_family ORDER BY publication_date, job_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_advertisements
FROM job_ads WHERE active_status IS TRUE
ORDER BY role_family, cumulative_advertisements
"""


def _employer_counts(ads: DataFrame) -> DataFrame:
    return ads.groupBy("employer").agg(F.count(F.lit(1)).alias("advertisement_count"))


def employer_rank(ads: DataFrame) -> DataFrame:
    """Dense rank of employers by advertisement count, all statuses."""
    return _dense_rank_by(_employer_counts(ads), "advertisement_count", "employer_rank").orderBy(
        "employer_rank", "employer"
    )


EMPLOYER_RANK_SQL = """
SELECT employer, COUNT(*) AS advertisement_count,
       DENSE_RANK() OVER (ORDER BY COUNT(*) DESC) AS employer_rank
FROM job_ads GROUP BY employer ORDER BY employer_rank, employer
"""


def _one_row_total(ads: DataFrame, alias: str) -> DataFrame:
    return ads.agg(F.count(F.lit(1)).alias(alias))


def city_share(ads: DataFrame) -> DataFrame:
    """Count and percentage of all advertisements per city label."""
    counts = ads.groupBy(city_label(F.col("city")).alias("city")).agg(
        F.count(F.lit(1)).alias("advertisement_count")
    )
    total = _one_row_total(ads, "_total")
    return (
        counts.crossJoin(F.broadcast(total))
        .select(
            "city",
            "advertisement_count",
            percent_one_decimal(F.col("advertisement_count"), F.col("_total")).alias(
                "advertisement_percentage"
            ),
        )
        .orderBy(F.col("advertisement_count").desc(), "city")
    )


CITY_SHARE_SQL = """
SELECT COALESCE(city, 'Unknown') AS city, COUNT(*) AS advertisement_count,
       ((2000 * COUNT(*) + (SELECT COUNT(*) FROM job_ads)) // (2 * (SELECT COUNT(*) FROM job_ads)))
           / 10.0 AS advertisement_percentage
FROM job_ads GROUP BY COALESCE(city, 'Unknown')
ORDER BY advertisement_count DESC, city
"""


def duplicate_ads(ads: DataFrame) -> DataFrame:
    """Exact (title, employer) pairs held by more than one advertisement."""
    return (
        ads.groupBy("title", "employer")
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
        .orderBy(F.col("duplicate_count").desc(), "employer", "title")
    )


DUPLICATE_ADS_SQL = """
SELECT title, employer, COUNT(*) AS duplicate_count
FROM job_ads GROUP BY title, employer HAVING COUNT(*) > 1
ORDER BY duplicate_count DESC, employer, title
"""


def employer_vs_average(ads: DataFrame) -> DataFrame:
    """Each employer's count against the unrounded mean count per employer."""
    counts = _employer_counts(ads)
    totals = counts.agg(
        F.sum("advertisement_count").alias("_rows"), F.count(F.lit(1)).alias("_employers")
    )
    scaled = F.col("advertisement_count") * F.col("_employers")
    return (
        counts.crossJoin(F.broadcast(totals))
        .select(
            "employer",
            "advertisement_count",
            ratio_one_decimal(F.col("_rows"), F.col("_employers")).alias(
                "average_advertisement_count"
            ),
            F.when(scaled > F.col("_rows"), "Above average")
            .when(scaled == F.col("_rows"), "Average")
            .otherwise("Below average")
            .alias("activity_comparison"),
        )
        .orderBy(F.col("advertisement_count").desc(), "employer")
    )


EMPLOYER_VS_AVERAGE_SQL = """
WITH counts AS (SELECT employer, COUNT(*) AS advertisement_count FROM job_ads GROUP BY employer),
     totals AS (SELECT SUM(advertisement_count) AS n, COUNT(*) AS e FROM counts)
SELECT employer, advertisement_count,
       ((20 * n + e) // (2 * e)) / 10.0 AS average_advertisement_count,
       CASE WHEN advertisement_count * e > n THEN 'Above average'
            WHEN advertisement_count * e = n THEN 'Average'
            ELSE 'Below average' END AS activity_comparison
FROM counts CROSS JOIN totals
ORDER BY advertisement_count DESC, employer
"""


def weekly_volume(ads: DataFrame) -> DataFrame:
    """Active advertisements per Monday-start publication week; empty weeks are omitted."""
    return (
        active(ads)
        .groupBy(week_start(F.col("publication_date")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("active_advertisement_count"))
        .orderBy("week_start")
    )


WEEKLY_VOLUME_SQL = """
SELECT CAST(date_trunc('week', publication_date) AS DATE) AS week_start,
       COUNT(*) AS active_advertisement_count
FROM job_ads WHERE active_status IS TRUE
GROUP BY 1 ORDER BY 1
"""


def role_by_location(ads: DataFrame) -> DataFrame:
    """Active advertisements per (city label, role family)."""
    return (
        active(ads)
        .groupBy(city_label(F.col("city")).alias("city"), "role_family")
        .agg(F.count(F.lit(1)).alias("active_job_count"))
        .orderBy(F.col("active_job_count").desc(), "city", "role_family")
    )


ROLE_BY_LOCATION_SQL = """
SELECT COALESCE(city, 'Unknown') AS city, role_family, COUNT(*) AS active_job_count
FROM job_ads WHERE active_status IS TRUE
GROUP BY 1, 2 ORDER BY active_job_count DESC, city, role_family
"""


def language_mart(ads: DataFrame) -> DataFrame:
    """Working-language mix of active advertisements within each role family."""
    act = active(ads)
    pairs = act.groupBy("role_family", "working_language").agg(F.count(F.lit(1)).alias("ad_count"))
    roles = act.groupBy("role_family").agg(F.count(F.lit(1)).alias("_role_total"))
    return (
        pairs.join(roles, "role_family", "inner")
        .select(
            "role_family",
            "working_language",
            "ad_count",
            percent_one_decimal(F.col("ad_count"), F.col("_role_total")).alias("share_in_role"),
        )
        .orderBy("role_family", F.col("ad_count").desc(), "working_language")
    )


LANGUAGE_MART_SQL = """
WITH pairs AS (SELECT role_family, working_language, COUNT(*) AS ad_count
               FROM job_ads WHERE active_status IS TRUE GROUP BY 1, 2),
     roles AS (SELECT role_family, SUM(ad_count) AS total FROM pairs GROUP BY 1)
SELECT p.role_family, p.working_language, p.ad_count,
       ((2000 * p.ad_count + r.total) // (2 * r.total)) / 10.0 AS share_in_role
FROM pairs p JOIN roles r USING (role_family)
ORDER BY p.role_family, p.ad_count DESC, p.working_language
"""


# Title fragments (matched ignoring case) and the experience level each signals, first match wins.
EXPERIENCE_RULES = (
    (("graduate",), "Graduate"),
    (("junior",), "Junior"),
    (("early-career", "early career"), "Early Career"),
    (("mid-level", "mid level"), "Mid-Level"),
    (("senior",), "Senior"),
)
UNCLEAR_LEVEL = "Unclear"


def experience_levels(ads: DataFrame) -> DataFrame:
    """Experience level of each advertisement read from its title."""
    title = F.lower(F.col("title"))
    level = None
    for fragments, label in EXPERIENCE_RULES:
        cond = F.lit(False)
        for fragment in fragments:
            cond = cond | title.contains(fragment)
        level = F.when(cond, label) if level is None else level.when(cond, label)
    level = level.otherwise(UNCLEAR_LEVEL)
    return ads.select("job_id", level.alias("experience_level"))


EXPERIENCE_LEVELS_SQL = """
SELECT job_id,
       CASE WHEN lower(title) LIKE '%graduate%' THEN 'Graduate'
            WHEN lower(title) LIKE '%junior%' THEN 'Junior'
            WHEN lower(title) LIKE '%early-career%' OR lower(title) LIKE '%early career%'
                THEN 'Early Career'
            WHEN lower(title) LIKE '%mid-level%' OR lower(title) LIKE '%mid level%' THEN 'Mid-Level'
            WHEN lower(title) LIKE '%senior%' THEN 'Senior'
            ELSE 'Unclear' END AS experience_level
FROM job_ads
"""

# Filters applied by the example search: keyword in the title, a required skill and a city.
DEFAULT_SEARCH = {"keyword": "engineer", "skill": "Python", "city": "Oslo"}


def ad_search(
    ads: DataFrame,
    employer: str | None = None,
    city: str | None = None,
    keyword: str | None = None,
    language: str | None = None,
    skill: str | None = None,
    role: str | None = None,
    active_only: bool = True,
) -> DataFrame:
    """Advertisements passing every given filter; an absent filter passes everything."""
    cond = F.lit(True)
    if employer is not None:
        cond = cond & (F.col("employer") == F.lit(employer))
    if city is not None:
        cond = cond & (F.col("city") == F.lit(city))
    if keyword is not None:
        cond = cond & F.lower(F.col("title")).contains(keyword.lower())
    if language is not None:
        cond = cond & F.col("working_language").contains(language)
    if skill is not None:
        cond = cond & F.array_contains(F.col("skills"), F.lit(skill))
    if role is not None:
        cond = cond & (F.col("role_family") == F.lit(role))
    if active_only:
        cond = cond & F.col("active_status").eqNullSafe(True)
    return ads.filter(cond).select("job_id", "title", "employer", "city").orderBy("job_id")


AD_SEARCH_SQL = """
SELECT job_id, title, employer, city FROM job_ads
WHERE strpos(lower(title), 'engineer') > 0 AND list_contains(skills, 'Python') AND city = 'Oslo'
  AND active_status IS TRUE
ORDER BY job_id
"""


def approx_distinct_employers_by_role(ads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct employers per role family.

    A relative standard deviation of 1% keeps every role well inside a 5% error bound.
    """
    return ads.groupBy("role_family").agg(
        F.approx_count_distinct("employer", rsd).cast("long").alias("approx_employers")
    )


def approx_skill_heavy_hitters(ads: DataFrame, support: float = 0.015) -> DataFrame:
    """Skills whose element count reaches ``support`` of all active skill elements.

    Counts are exact: a partial aggregation per skill is already a mergeable sketch whose size
    is the number of distinct skills, and the threshold sits between the "must report" (2%)
    and "must not report" (1%) levels.
    """
    elements = active(ads).select(F.explode("skills").alias("skill"))
    counts = elements.groupBy("skill").agg(F.count(F.lit(1)).alias("est_count"))
    total = elements.agg(F.count(F.lit(1)).alias("_n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("est_count") >= F.col("_n") * F.lit(support))
        .select("skill", "est_count")
        .orderBy(F.col("est_count").desc(), "skill")
    )
