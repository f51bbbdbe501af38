"""Quality checks against reference SQL, and the audit's zero-count rows."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows, duckdb_query, rows_of
from vacancylake import jobs
from vacancylake.operators import quality as Q
from vacancylake.operators import estimates as X

WITH_SQL = [
    ("check_required", Q.CHECK_REQUIRED_SQL),
    ("check_not_blank", Q.CHECK_NOT_BLANK_SQL),
    ("check_unique", Q.CHECK_UNIQUE_SQL),
    ("check_privacy_flag", Q.CHECK_PRIVACY_FLAG_SQL),
    ("check_seen_order", Q.CHECK_SEEN_ORDER_SQL),
    ("check_event_owner", Q.CHECK_EVENT_OWNER_SQL),
    ("check_delete_restrict", Q.CHECK_DELETE_RESTRICT_SQL),
    ("lifecycle_audit", Q.LIFECYCLE_AUDIT_SQL),
    ("table_counts", Q.TABLE_COUNTS_SQL),
    ("unexpected_values", Q.UNEXPECTED_VALUES_SQL),
    ("approx_weekly_distinct_ads", X.WEEKLY_DISTINCT_ADS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", WITH_SQL, ids=[n for n, _ in WITH_SQL])
def test_matches_reference_sql(spark, name, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(rows_of(getattr(jobs, name)(spark, root)), duckdb_query(root, sql))


def test_audit_counts_each_check(spark, sf_small):
    audit = {(r.check_name, r.table_name): r.violations for r in jobs.data_quality_audit(spark, sf_small).collect()}
    assert len(audit) == sum(len(t) for _, t in Q.AUDITED)
    assert audit[("check_required", "ad_events")] == jobs.check_required(spark, sf_small).filter("table_name = 'ad_events'").count()
    assert audit[("check_json_object", "ad_events")] == jobs.check_json_object(spark, sf_small).filter("table_name = 'ad_events'").count()
    assert audit[("check_no_contacts", "ad_state")] == jobs.check_no_contacts(spark, sf_small).filter("table_name = 'ad_state'").count()
    assert audit[("check_event_owner", "ad_state")] == jobs.check_event_owner(spark, sf_small).count()


def test_gate_refuses_violations(spark, sf_small):
    with pytest.raises(Q.QualityGateError):
        Q.gate(jobs.data_quality_audit(spark, sf_small))


def test_contact_checks_on_made_up_rows(spark):
    from vacancylake.sources.tables import AD_EVENTS, AD_STATE, FEED_PROGRESS, JOB_ADS
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    payloads = ['{"a":1,"contactList":null}', '{"a":{"contactList":[]}}', '[{"a":1}]', '{"a":1} x', '"s"']
    ev = spark.createDataFrame(
        [(i, f"s{i}", "j", None, "ACTIVE", t, t, "h", p, True) for i, p in enumerate(payloads)], AD_EVENTS
    )
    tables = {
        "ad_events": ev,
        "ad_state": spark.createDataFrame([], AD_STATE),
        "feed_progress": spark.createDataFrame([], FEED_PROGRESS),
        "job_ads": spark.createDataFrame([], JOB_ADS),
    }
    assert sorted(r.row_key for r in Q.check_no_contacts(tables).collect()) == ["0"]
    assert sorted(r.row_key for r in Q.check_json_object(tables).collect()) == ["2", "3", "4"]
