"""Feed pages: response classification, items, next links and the resume cursor."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from vacancylake import jobs
from vacancylake.sources.tables import FEED_PAGES

BASE = "https://feed.example.test/api/v1/feed"
ITEM = {"id": "e1", "uuid": "j1", "status": "ACTIVE", "updated": "2026-01-01T08:55:00Z", "type": "CREATE"}


def body(items=(ITEM,), next_url="/api/v1/feed?page=2", **extra):
    page = {"items": list(items), **extra}
    if next_url is not ...:
        page["next_url"] = next_url
    return json.dumps(page)


def _pages(spark, rows):
    return spark.createDataFrame(rows, FEED_PAGES)


T0 = dt.datetime(2026, 1, 1, 10)


def test_jobs_run_on_tables(spark, sf_small):
    pages = jobs.ingest_feed_pages(spark, sf_small).toPandas()
    assert not pages.duplicated(["feed_name", "page_seq"]).any()
    items = jobs.feed_items_to_deliveries(spark, sf_small).toPandas()
    ok = pages[pages.outcome == "ok"]
    assert len(items) == ok.item_count.sum()
    cursor = jobs.advance_feed_progress(spark, sf_small).toPandas()
    assert cursor.feed_name.is_unique
