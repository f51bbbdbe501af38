"""Event log and current state against a sequential, one-delivery-at-a-time model."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re

import pandas as pd
import pytest

from tests.conftest import rows_of
from vacancylake import jobs
from vacancylake.functions.jsontext import prepare_text

BLANK = re.compile(r"^[\t\n\x0b\f\r \x85\xa0  -     　]*$")


def _ts(v):
    if v is None or pd.isna(v):
        return None
    return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_pydatetime()


def sequential_model(deliveries: pd.DataFrame, events: pd.DataFrame, state: pd.DataFrame):
    """Apply deliveries one by one, as a transactional store would."""
    log = {}
    for row in events.sort_values("event_id").itertuples():
        log.setdefault(row.source_event_id, (row.event_id, row.source_job_id, row.source_status, _ts(row.source_updated_at)))
    by_pair = {(r.event_id, r.source_job_id): r for r in events.itertuples()}
    current = {}
    lost = set()
    for r in state.itertuples():
        ev = by_pair.get((r.latest_event_id, r.source_job_id))
        if ev is None:
            lost.add(r.source_job_id)
        else:
            current[r.source_job_id] = (r.latest_event_id, ev.source_event_id, _ts(ev.source_updated_at))
    outcomes, appended, counts = {}, {}, {"rejected": 0, "inserted": 0, "duplicates": 0}
    for d in deliveries.sort_values("arrival_seq").itertuples():
        if d.source_event_id is None or d.source_event_id.strip(" ") == "" or d.source_job_id is None or d.source_job_id.strip(" ") == "":
            counts["rejected"] += 1
            continue
        payload, reason, _, _ = prepare_text(d.payload)
        if reason:
            counts["rejected"] += 1
            continue
        if d.source_event_id in log:
            counts["duplicates"] += 1
        else:
            counts["inserted"] += 1
            log[d.source_event_id] = (d.arrival_seq, d.source_job_id, d.source_status, _ts(d.source_updated_at))
            appended[d.source_event_id] = (d.arrival_seq, hashlib.sha256(payload.encode()).hexdigest())
        event_id, job, status, t = log[d.source_event_id]
        if job != d.source_job_id:
            outcomes[d.arrival_seq] = ("event_not_found", None, None)
            continue
        if status is None or BLANK.match(status):
            outcomes[d.arrival_seq] = ("unusable_status", None, None)
            continue
        if job in lost:
            outcomes[d.arrival_seq] = ("current_not_found", None, None)
            continue
        cur = current.get(job)
        if cur is None:
            op = "created"
        elif cur[0] == event_id:
            op = "unchanged"
        elif cur[2] is None or t is None:
            op = "ordering_unresolved"
        elif t < cur[2]:
            op = "stale_event_ignored"
        elif t == cur[2]:
            op = "ordering_unresolved"
        else:
            op = "updated"
        if op in ("created", "updated"):
            current[job] = (event_id, d.source_event_id, t)
        c = current[job]
        outcomes[d.arrival_seq] = (op, c[1], c[2])
    return outcomes, appended, counts


@pytest.fixture(scope="module")
def tables(sf_small):
    return {n: pd.read_parquet(os.path.join(sf_small, f"{n}.parquet")) for n in ("ad_deliveries", "ad_events", "ad_state")}


def test_outcomes_equal_sequential_model(spark, sf_small, tables):
    expected, _, _ = sequential_model(tables["ad_deliveries"], tables["ad_events"], tables["ad_state"])
    got = {r[0]: (r[3], r[4], r[5]) for r in rows_of(jobs.state_outcomes(spark, sf_small))}
    assert got == expected


def test_append_equals_sequential_model(spark, sf_small, tables):
    _, appended, counts = sequential_model(tables["ad_deliveries"], tables["ad_events"], tables["ad_state"])
    got = {r.source_event_id: (r.event_id, r.payload_hash) for r in jobs.append_event_log(spark, sf_small).collect()}
    assert got == appended
    stored = set(tables["ad_events"].event_id)
    assert not stored & {v[0] for v in got.values()}
    run = jobs.ingest_run_counts(spark, sf_small).collect()[0].asDict()
    assert {k: run[k] for k in counts} == counts
    assert run["received"] == run["rejected"] + run["inserted"] + run["duplicates"]
    assert run["received"] == run["rejected"] + sum(
        run[k] for k in ("created", "updated", "unchanged", "stale_ignored", "unresolved", "state_rejected")
    )


def test_receipts_share_one_id_per_event(spark, sf_small):
    rec = jobs.delivery_receipts(spark, sf_small).toPandas()
    assert rec.groupby("source_event_id").event_id.nunique().max() == 1
    assert (rec[rec.inserted].groupby("source_event_id").size() == 1).all()
    assert (rec.inserted != rec.duplicate).all()


def D(n):
    return dt.datetime(2026, 1, n, 8, 55)
