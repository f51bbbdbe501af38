"""Values that no double holds, NaN and deep nesting, each beside a good row. All rows are made up for these tests."""

from __future__ import annotations

import json

from tests.test_repair import T
from vacancylake.operators.payloads import prepare_delivery_payloads
from vacancylake.operators.quality import check_json_object
from vacancylake.sources.tables import AD_DELIVERIES, AD_EVENTS, AD_STATE

DEEP = "[" * 200_000
PAYLOADS = {
    '{"a":1}': None,
    "[NaN," + DEEP: "invalid_json",
    DEEP: "invalid_json",
    '{"a":' * 100_000: "invalid_json",
    '{"a":' + "9" * 5_000 + "}": "non_finite",
    '{"a":-' + "9" * 310 + "}": "non_finite",
    '{"a":' + "9" * 308 + "}": None,
    "[" + "9" * 5_000 + "]": "not_object",
    '{"a":1e999}': "non_finite",
    '{"a":NaN} x': "invalid_json",
}


def test_payloads(spark):
    rows = [(i, f"e{i}", "j", None, "ACTIVE", T(1), T(1), p) for i, p in enumerate(PAYLOADS)]
    got = {r.arrival_seq: r.reject_reason for r in prepare_delivery_payloads(spark.createDataFrame(rows, AD_DELIVERIES)).collect()}
    assert got == dict(enumerate(PAYLOADS.values()))


def test_stored_payloads(spark):
    rows = [(i, f"e{i}", "j", None, "ACTIVE", T(1), T(1), "h", p, True) for i, p in enumerate(PAYLOADS)]
    tables = {"ad_events": spark.createDataFrame(rows, AD_EVENTS), "ad_state": spark.createDataFrame([], AD_STATE)}
    expected = {str(i) for i, reason in enumerate(PAYLOADS.values()) if reason in ("invalid_json", "not_object")}
    assert {r.row_key for r in check_json_object(tables).collect()} == expected
