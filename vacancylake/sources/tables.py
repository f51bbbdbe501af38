"""Explicit schemas of the feed tables and a reader that applies them.

Nothing is inferred: every table is read with its declared schema so that a drifted file fails
loudly instead of silently changing types, and so that Catalyst can prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_PAGES = T.StructType(
    [
        T.StructField("feed_name", T.StringType()),
        T.StructField("page_seq", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("last_modified", T.StringType()),
    ]
)

AD_DELIVERIES = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("source_event_id", T.StringType()),
        T.StructField("source_job_id", T.StringType()),
        T.StructField("feed_page_id", T.StringType()),
        T.StructField("source_status", T.StringType()),
        T.StructField("source_updated_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

AD_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("source_event_id", T.StringType()),
        T.StructField("source_job_id", T.StringType()),
        T.StructField("feed_page_id", T.StringType()),
        T.StructField("source_status", T.StringType()),
        T.StructField("source_updated_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("payload_hash", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("contact_data_removed", T.BooleanType()),
    ]
)

AD_STATE = T.StructType(
    [
        T.StructField("source_job_id", T.StringType()),
        T.StructField("latest_event_id", T.LongType()),
        T.StructField("source_status", T.StringType()),
        T.StructField("source_updated_at", T.TimestampType()),
        T.StructField("first_seen_at", T.TimestampType()),
        T.StructField("last_seen_at", T.TimestampType()),
        T.StructField("current_payload", T.StringType()),
    ]
)

JOB_ADS = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("employer", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("role_family", T.StringType()),
        T.StructField("working_language", T.StringType()),
        T.StructField("skills", T.ArrayType(T.StringType())),
        T.StructField("publication_date", T.DateType()),
        T.StructField("active_status", T.BooleanType()),
    ]
)

AD_TEXTS = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

FEED_PROGRESS = T.StructType(
    [
        T.StructField("feed_name", T.StringType()),
        T.StructField("next_url", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("last_modified", T.StringType()),
        T.StructField("last_successful_poll_at", T.TimestampType()),
        T.StructField("last_event_source_time", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SKILL_ALIASES = T.StructType(
    [
        T.StructField("alias", T.StringType()),
        T.StructField("skill", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "feed_pages": FEED_PAGES,
    "ad_deliveries": AD_DELIVERIES,
    "ad_events": AD_EVENTS,
    "ad_state": AD_STATE,
    "job_ads": JOB_ADS,
    "ad_texts": AD_TEXTS,
    "feed_progress": FEED_PROGRESS,
    "skill_aliases": SKILL_ALIASES,
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: a ``name.parquet`` file or folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the feed tables from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
