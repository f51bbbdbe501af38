"""Payload preparation: golden hash, canonical form, contact removal and rejections."""

from __future__ import annotations

import hashlib
import json

import pandas as pd
import pyarrow as pa
import pytest

from vacancylake.functions.jsontext import TEXTS_AT_ONCE, convert_texts, prepare_text
from vacancylake.operators.payloads import prepare_delivery_payloads, verify_stored_hashes
from vacancylake.operators.quality import json_shape
from vacancylake.operators.structure import PAYLOADS_AT_ONCE, _count_batches
from vacancylake.sources.tables import AD_DELIVERIES, AD_EVENTS


def canonical(text):
    return prepare_text(text)[0]


def test_golden_hash():
    out = canonical('{"title":"Data Engineer","location":{"city":"Oslo"},"active":true}')
    assert hashlib.sha256(out.encode()).hexdigest() == "715bc915d2d113bac6812feff7cca0f4a440228134ce5eb5a31a28622446538f"


def test_only_top_level_contacts_are_removed():
    # made-up contact data for the test
    text = '{"a": 1, "contactList": [{"name": "Kari"}], "metadata": {"contactList": ["x"]}}'
    assert canonical(text) == '{"a":1,"metadata":{"contactList":["x"]}}'
    assert canonical('{"a": 1, "contactList": null}') == '{"a":1}'


def test_contacts_do_not_change_the_hash():
    with_contacts = prepare_text('{"b": 2, "a": 1, "contactList": []}')
    without = prepare_text('{"a":1,"b":2}')
    assert with_contacts[0] == without[0]


@pytest.mark.parametrize(
    "text,reason",
    [
        ("null", "not_object"),
        ("[]", "not_object"),
        ('"text"', "not_object"),
        ("42", "not_object"),
        ('{"a": NaN}', "non_finite"),
        ('{"a": Infinity}', "non_finite"),
        ('{"a": 1e999}', "non_finite"),
        ('{"a": 1', "invalid_json"),
        ('{"a": 1} tail', "invalid_json"),
        ("", "invalid_json"),
    ],
)
def test_rejections(text, reason):
    assert prepare_text(text)[1] == reason


@pytest.mark.parametrize(
    "text,expected",
    [
        ('{"x": 1.0}', '{"x":1.0}'),
        ('{"x": -0.0}', '{"x":-0.0}'),
        ('{"x": 1e-7}', '{"x":1e-07}'),
        ('{"x": 1e16}', '{"x":1e+16}'),
        ('{"x": 10000000000000000000000}', '{"x":10000000000000000000000}'),
        ('{"x": "\\u001f"}', '{"x":"\\u001f"}'),
        ('{"x": "a\\nb\\t\\"q\\"\\\\"}', '{"x":"a\\nb\\t\\"q\\"\\\\"}'),
        ('{"x": "Ærlig ø å"}', '{"x":"Ærlig ø å"}'),
        ('{"x": 1, "x": 2}', '{"x":2}'),
        ('{"b": [3, 1], "a": {"d": 1, "c": 2}}', '{"a":{"c":2,"d":1},"b":[3,1]}'),
    ],
)
def test_canonical_form(text, expected):
    assert canonical(text) == expected


def test_keys_sort_by_code_point():
    text = json.dumps({"\U0001F600": 1, "￿": 2, "a": 3})
    assert canonical(text) == '{"a":3,"￿":2,"\U0001F600":1}'


def test_key_order_and_escaping_do_not_change_the_hash():
    a = prepare_text('{"b": {"y": 1, "x": "\\u00e6"}, "a": [1, 2]}')[0]
    b = prepare_text('{"a":[1,2],"b":{"x":"æ","y":1}}')[0]
    assert a == b


def test_one_changed_value_changes_the_hash():
    a = prepare_text('{"a": 1, "b": 2}')[0]
    b = prepare_text('{"a": 1, "b": 3}')[0]
    assert hashlib.sha256(a.encode()).digest() != hashlib.sha256(b.encode()).digest()


def test_spark_job_hashes_equal_stdlib(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    texts = ['{"a": 1, "contactList": null}', '{"z": "ø", "a": [1.0, -0.0]}', "[1]", '{"a": NaN}']
    rows = [(i, "e", "j", None, "ACTIVE", None, t, p) for i, p in enumerate(texts)]
    out = {r.arrival_seq: r for r in prepare_delivery_payloads(spark.createDataFrame(rows, AD_DELIVERIES)).collect()}
    for i, text in enumerate(texts):
        payload, reason, _, _ = prepare_text(text)
        assert out[i].payload == payload and out[i].reject_reason == reason
        expected_hash = hashlib.sha256(payload.encode()).hexdigest() if payload is not None else None
        assert out[i].payload_hash == expected_hash


def test_verify_stored_hashes(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    good = '{"a":1}'
    good_hash = hashlib.sha256(good.encode()).hexdigest()
    rows = [
        (1, "s1", "j", None, "ACTIVE", None, t, good_hash, good, True),
        (2, "s2", "j", None, "ACTIVE", None, t, " ", good, True),
        (3, "s3", "j", None, "ACTIVE", None, t, "abc", "[1]", True),
        (4, "s4", "j", None, "ACTIVE", None, t, "abc", good, True),
    ]
    got = {r.event_id: r.problem for r in verify_stored_hashes(spark.createDataFrame(rows, AD_EVENTS)).collect()}
    assert got == {2: "missing", 3: "unparseable", 4: "mismatch"}


def test_long_batches_are_converted_a_few_texts_at_a_time():
    alive, most = [0], [0]

    class Value(str):
        def __new__(cls, text):
            alive[0] += 1
            most[0] = max(most[0], alive[0])
            return super().__new__(cls, text)

        def __del__(self):
            alive[0] -= 1

    texts = pa.array([None if i == 7 else str(i) for i in range(5000)])
    assert convert_texts(texts, lambda text: text and Value(text), pa.string()) == texts
    assert most[0] <= 2 * TEXTS_AT_ONCE
    assert len(convert_texts(texts[:0], str, pa.string())) == 0


def test_shapes_of_payloads():
    shapes = json_shape.func(pa.array(['{"contactList":[]}', '{"a":1}', "[]", "{", None])).to_pylist()
    assert [tuple(shape.values()) for shape in shapes] == [("object", True), ("object", False), ("other", None), ("invalid", None), (None, None)]


def test_structure_is_counted_some_payloads_at_a_time():
    texts = pd.DataFrame({"payload": [f'{{"a":{i}}}' for i in range(2 * PAYLOADS_AT_ONCE + 1)]})
    counted = list(_count_batches(iter([texts])))
    assert [frame["payloads"].sum() for frame in counted] == [PAYLOADS_AT_ONCE, PAYLOADS_AT_ONCE, 1]
