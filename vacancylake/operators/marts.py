"""Marts derived from current state and from the stored event history.

Current-state marts read the canonical payload with Variant functions (JVM side); the strict
object test runs once per payload. History marts aggregate the log per advertisement with
partial aggregation, and compare consecutive versions through a previous-id join rather than a
window over one advertisement's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.functions.jsontext import top_level_values
from vacancylake.functions.payload_fields import (
    element_string,
    is_object,
    json_array,
    json_string,
    normalise_name,
    parsed,
    string_elements,
)
from vacancylake.functions.text import UNICODE_SPACE_CLASS, status_is, utc_week_start
from vacancylake.operators.ordering import previous_id_in_group, previous_in_group
from vacancylake.session import materialize

ACTIVE = "ACTIVE"
INACTIVE = "INACTIVE"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def _object_state(state: DataFrame) -> DataFrame:
    """State rows whose payload is a JSON object, with the parsed variant ``_v``."""
    return state.filter(is_object(F.col("current_payload"))).withColumn(
        "_v", parsed(F.col("current_payload"))
    )


def project_state_to_ads(state: DataFrame) -> DataFrame:
    """Flat typed advertisement rows from current state, tolerating masked or missing fields."""
    v = F.col("_v")
    published = json_string(v, "$.published")
    skills = F.coalesce(string_elements(json_array(v, "$.skills")), F.array().cast("array<string>"))
    return _object_state(state).select(
        "source_job_id",
        json_string(v, "$.title").alias("title"),
        json_string(v, "$.employer.name").alias("employer"),
        json_string(v, "$.workLocations[0].city").alias("city"),
        json_string(v, "$.occupation").alias("role_family"),
        F.lit(None).cast("string").alias("working_language"),
        skills.alias("skills"),
        F.when(published.rlike(_DATE_TEXT), F.try_to_date(published, "yyyy-MM-dd")).alias("publication_date"),
        F.coalesce(status_is(F.col("source_status"), ACTIVE), F.lit(False)).alias("active_status"),
    )


def open_vacancies(state: DataFrame) -> DataFrame:
    """Advertisements that current state holds open, with a readable payload."""
    open_rows = state.filter(status_is(F.col("source_status"), ACTIVE))
    v = F.col("_v")
    return _object_state(open_rows).select(
        "source_job_id",
        json_string(v, "$.title").alias("title"),
        json_string(v, "$.employer.name").alias("employer"),
        "last_seen_at",
    )


def ad_locations(state: DataFrame) -> DataFrame:
    """One row per work location of each current advertisement, in payload order."""
    locs = _object_state(state).select("source_job_id", json_array(F.col("_v"), "$.workLocations").alias("_locs"))
    return locs.select("source_job_id", F.posexplode("_locs").alias("location_pos", "_loc")).select(
        "source_job_id",
        F.col("location_pos").cast("int").alias("location_pos"),
        element_string(F.col("_loc"), "city").alias("city"),
        element_string(F.col("_loc"), "county").alias("county"),
        element_string(F.col("_loc"), "postalCode").alias("postal_code"),
        element_string(F.col("_loc"), "country").alias("country"),
    )


def advertisement_fact(state: DataFrame) -> DataFrame:
    """Advertisement fact: employer key, location and skill counts, status and seen times."""
    obj = is_object(F.col("current_payload"))
    v = F.when(obj, parsed(F.col("current_payload")))
    locs = json_array(v, "$.workLocations")
    skills = string_elements(json_array(v, "$.skills"))
    return state.select(
        "source_job_id",
        normalise_name(json_string(v, "$.employer.name")).alias("employer_norm"),
        F.coalesce(F.size(locs), F.lit(0)).cast("int").alias("location_count"),
        F.coalesce(F.size(skills), F.lit(0)).cast("int").alias("skill_count"),
        F.coalesce(status_is(F.col("source_status"), ACTIVE), F.lit(False)).alias("is_active"),
        "first_seen_at",
        "last_seen_at",
    )


def employer_dimension(ads: DataFrame) -> DataFrame:
    """One row per normalised employer name with spelling variants and volume.

    ``employer_id`` is a 64-bit hash of the normalised name, so it is stable across runs and
    needs no global ordering.
    """
    named = ads.select(normalise_name(F.col("employer")).alias("employer_norm"), "employer")
    return named.groupBy("employer_norm").agg(
        F.xxhash64("employer_norm").alias("employer_id"),
        F.count_distinct("employer").alias("variant_count"),
        F.count(F.lit(1)).alias("advertisement_count"),
    )


def closures_by_week(events: DataFrame) -> DataFrame:
    """Advertisements turned inactive per week of source time."""
    closed = events.filter(status_is(F.col("source_status"), INACTIVE) & F.col("source_updated_at").isNotNull())
    return (
        closed.groupBy(utc_week_start(F.col("source_updated_at")).alias("week_start"))
        .agg(
            F.count_distinct("source_job_id").alias("closed_ads"),
            F.count(F.lit(1)).alias("closure_events"),
        )
        .orderBy("week_start")
    )


CLOSURES_BY_WEEK_SQL = f"""
SELECT CAST(date_trunc('week', source_updated_at) AS DATE) AS week_start,
       COUNT(DISTINCT source_job_id) AS closed_ads, COUNT(*) AS closure_events
FROM ad_events
WHERE upper(regexp_replace(source_status, '^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$', '', 'g')) = 'INACTIVE'
  AND source_updated_at IS NOT NULL
GROUP BY 1
"""


def ad_lifetimes(events: DataFrame) -> DataFrame:
    """Per advertisement: first storage, first inactive version and the days in between."""
    inactive = status_is(F.col("source_status"), INACTIVE)
    per_job = events.groupBy("source_job_id").agg(
        F.min("ingested_at").alias("first_seen_at"),
        F.min_by(F.col("ingested_at"), F.when(inactive, F.col("event_id"))).alias("closed_at"),
    )
    days = (F.unix_micros("closed_at") - F.unix_micros("first_seen_at")) / F.lit(86_400_000_000.0)
    return per_job.select("source_job_id", "first_seen_at", "closed_at", days.alias("open_days"))


AD_LIFETIMES_SQL = f"""
WITH e AS (SELECT *, upper(regexp_replace(source_status,
                   '^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$', '', 'g')) AS st
           FROM ad_events)
SELECT source_job_id, MIN(ingested_at) AS first_seen_at,
       arg_min(ingested_at, event_id) FILTER (WHERE st = 'INACTIVE') AS closed_at,
       (epoch_us(arg_min(ingested_at, event_id) FILTER (WHERE st = 'INACTIVE'))
        - epoch_us(MIN(ingested_at))) / 86400e6 AS open_days
FROM e GROUP BY source_job_id
"""


def vacancy_survival(events: DataFrame) -> DataFrame:
    """Share of vacancies still open after so many whole days, per role family (Kaplan-Meier estimate).

    Advertisements that have not closed count as open for as long as they were watched. They are reduced to one
    row per role and length before anything is ordered.
    """
    role = F.when(is_object(F.col("payload")), F.struct(json_string(parsed(F.col("payload")), "$.occupation").alias("role")))
    roles = events.select("source_job_id", "event_id", role.alias("_r")).where("_r IS NOT NULL")
    first_role = roles.groupBy("source_job_id").agg(F.min_by("_r", "event_id").alias("_r"))
    end = events.agg(F.max("ingested_at").alias("_end"))
    lengths = (
        ad_lifetimes(events)
        .where("closed_at IS NULL OR closed_at > first_seen_at")
        .join(first_role, "source_job_id", "left")
        .crossJoin(F.broadcast(end))
        .select(
            F.col("_r.role").alias("role_family"),
            F.expr("(unix_micros(coalesce(closed_at, _end)) - unix_micros(first_seen_at)) div 86400000000").cast("int").alias("days"),
            F.col("closed_at").isNotNull().alias("_closed"),
        )
    )
    per_length = lengths.groupBy("role_family", "days").agg(F.count(F.lit(1)).alias("_ads"), F.count_if("_closed").alias("closed"))
    longest_first = Window.partitionBy("role_family").orderBy(F.desc("days"))
    at_risk = per_length.withColumn("at_risk", F.sum("_ads").over(longest_first)).where("closed > 0")
    remaining = F.product(1 - F.col("closed") / F.col("at_risk")).over(Window.partitionBy("role_family").orderBy("days"))
    return at_risk.select("role_family", "days", "at_risk", "closed", remaining.alias("share_open"))


def event_field_changes(events: DataFrame) -> DataFrame:
    """Top-level payload fields that changed between consecutive stored versions."""
    versions = materialize(
        events.select("event_id", "source_job_id", "payload").select(
            "event_id", "source_job_id", top_level_values(F.col("payload")).alias("_fields")
        ).filter(
            F.col("_fields").isNotNull()
        ),
        "event-fields",
    )
    linked = previous_id_in_group(versions, "source_job_id", "event_id", "previous_event_id")
    prev = versions.select(
        F.col("event_id").alias("previous_event_id"),
        "source_job_id",
        F.col("_fields").alias("_prev_fields"),
    )
    pairs = linked.filter(F.col("previous_event_id").isNotNull()).join(prev, ["previous_event_id", "source_job_id"])
    keys = F.array_union(F.map_keys("_fields"), F.map_keys("_prev_fields"))
    changed = F.filter(keys, lambda k: ~F.try_element_at("_fields", k).eqNullSafe(F.try_element_at("_prev_fields", k)))
    return pairs.select(
        "event_id", F.explode(changed).alias("field"), "source_job_id", "previous_event_id"
    )


def repost_intervals(ads: DataFrame) -> DataFrame:
    """Days between consecutive postings of the same normalised title at the same normalised
    employer, which separates refreshed advertisements from new openings.

    Titles and employers are compared in NFKC form, trimmed, with white space collapsed and
    case folded. Postings of one pair are ordered by publication date, then job id; the first
    posting of a pair has no row.
    """
    keyed = ads.select(
        "job_id",
        "publication_date",
        normalise_name(F.col("title")).alias("title_norm"),
        normalise_name(F.col("employer")).alias("employer_norm"),
    ).withColumn("_pair", F.concat_ws("\u0000", "title_norm", "employer_norm"))
    keyed = materialize(keyed, "repost-keys")
    with_prev = previous_in_group(keyed, "_pair", "publication_date", "job_id", "previous_publication_date")
    firsts = keyed.groupBy("_pair").agg(F.min_by("job_id", F.struct("publication_date", "job_id")).alias("_first_id"))
    return (
        with_prev.join(firsts, "_pair", "inner")
        .filter(F.col("job_id") != F.col("_first_id"))
        .select(
            "job_id",
            "title_norm",
            "employer_norm",
            "publication_date",
            "previous_publication_date",
            F.datediff("publication_date", "previous_publication_date").cast("long").alias("days_since_previous"),
        )
    )


def employer_activity_by_week(events: DataFrame) -> DataFrame:
    """Per ingestion week (UTC) and normalised employer: stored versions that opened a new
    advertisement, updated one, or closed one.

    A version is ``new`` when it is its advertisement's lowest event id, otherwise ``closed``
    when its status (trimmed, any case) is INACTIVE, otherwise ``updated``. The employer is the
    payload's ``employer.name`` normalised as in the employer dimension (NULL when the payload
    is not an object or has no such string). The first version of each advertisement comes
    from an aggregation joined back by key, not from a window over the advertisement.
    """
    firsts = events.groupBy("source_job_id").agg(F.min("event_id").alias("_first_id"))
    obj = is_object(F.col("payload"))
    versions = events.select(
        "event_id",
        "source_job_id",
        "ingested_at",
        "source_status",
        normalise_name(json_string(F.when(obj, parsed(F.col("payload"))), "$.employer.name")).alias("employer_norm"),
    ).join(firsts, "source_job_id", "inner")
    kind = (
        F.when(F.col("event_id") == F.col("_first_id"), "new")
        .when(status_is(F.col("source_status"), INACTIVE), "closed")
        .otherwise("updated")
    )
    return (
        versions.groupBy(utc_week_start(F.col("ingested_at")).alias("week_start"), "employer_norm")
        .agg(
            F.count_if(kind == "new").alias("new_ads"),
            F.count_if(kind == "updated").alias("updated_ads"),
            F.count_if(kind == "closed").alias("closed_ads"),
        )
        .orderBy("week_start", "employer_norm")
    )
