"""Constraint enforcement and log replay against models that take one row at a time."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

from tests.conftest import rows_of
from vacancylake import jobs
from vacancylake.operators import replay as R
from vacancylake.operators.quality import NOT_BLANK, REQUIRED
from vacancylake.sources.tables import AD_EVENTS, read_table

SPACES = "\t\n\x0b\f\r \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))


def T(day, hour=9):
    return dt.datetime(2026, 1, 1, hour) + dt.timedelta(days=day - 1)


def read_json(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def row_failure(table: str, row: dict) -> str | None:
    if any(row[c] is None for c in REQUIRED[table]):
        return "check_required"
    if any(row[c] is not None and not row[c].strip(" ") for c in NOT_BLANK[table]):
        return "check_not_blank"
    payload = row.get("payload", row.get("current_payload"))
    if table != "feed_progress" and not isinstance(read_json(payload), dict):
        return "check_json_object"
    if table != "feed_progress" and "contactList" in read_json(payload):
        return "check_no_contacts"
    if table == "ad_events" and row["contact_data_removed"] is not True:
        return "check_privacy_flag"
    if table == "ad_state" and row["last_seen_at"] < row["first_seen_at"]:
        return "check_seen_order"
    return None


def model_of_refusals(tables: dict[str, list[dict]]) -> set[tuple]:
    """One row after another, events by rising id, as a database with these constraints would take them."""
    refused, taken, owners = set(), set(), set()
    for row in sorted(tables["ad_events"], key=lambda r: r["event_id"]):
        failure = row_failure("ad_events", row)
        if failure is None and row["source_event_id"] in taken:
            failure = "check_unique"
        if failure:
            refused.add(("ad_events", str(row["event_id"]), failure))
        else:
            taken.add(row["source_event_id"])
            owners.add((row["event_id"], row["source_job_id"]))
    for row in tables["ad_state"]:
        failure = row_failure("ad_state", row)
        if failure is None and (row["latest_event_id"], row["source_job_id"]) not in owners:
            failure = "check_event_owner"
        if failure:
            refused.add(("ad_state", row["source_job_id"], failure))
    for row in tables["feed_progress"]:
        failure = row_failure("feed_progress", row)
        if failure:
            refused.add(("feed_progress", row["feed_name"], failure))
    return refused


def model_of_replay(events: list[dict], refused: set[tuple]) -> dict[str, list[dict]]:
    """Accepted events per advertisement."""
    gone = {key for table, key, _ in refused if table == "ad_events"}
    accepted = defaultdict(list)
    for row in sorted(events, key=lambda r: r["event_id"]):
        if str(row["event_id"]) in gone or row["source_status"] is None or not row["source_status"].strip(SPACES):
            continue
        last = accepted[row["source_job_id"]][-1:]
        times = [r["source_updated_at"] for r in (*last, row)]
        if not last or None not in times and times[0] < times[1]:
            accepted[row["source_job_id"]].append(row)
    return accepted


def load(spark, root) -> dict[str, list[dict]]:
    return {t: [r.asDict() for r in read_table(spark, root, t).collect()] for t in ("ad_events", "ad_state", "feed_progress")}


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_refusals_equal_a_sequential_model(spark, root):
    got = rows_of(jobs.enforce_constraints(spark, root))
    assert len(got) == len(set(got))
    assert set(got) == model_of_refusals(load(spark, root))


def test_rebuilt_state_equals_a_sequential_replay(spark, root):
    tables = load(spark, root)
    accepted = model_of_replay(tables["ad_events"], model_of_refusals(tables))
    stored = {r["source_job_id"]: r for r in tables["ad_state"]}
    expected = {}
    for job in {*accepted, *stored}:
        events = accepted.get(job)
        row = None
        if events:
            last = events[-1]
            seen = [e["ingested_at"] for e in events]
            row = (last["event_id"], last["source_status"], last["source_updated_at"], seen[0], max(seen), last["payload"])
        old = tuple(stored[job].values())[1:] if job in stored else None
        comparison = "missing" if old is None else "surplus" if row is None else "same" if row == old else "different"
        expected[job] = (*(row or [None] * 6), comparison)
    got = {r[0]: tuple(r[1:]) for r in jobs.rebuild_state_from_log(spark, root).collect()}
    assert got == expected


def plain_stock(accepted: dict[str, list[dict]]) -> set[tuple]:
    monday = lambda t: t.date() - dt.timedelta(days=t.weekday())
    dated = defaultdict(list)
    for job, events in accepted.items():
        for e in events:
            role = read_json(e["payload"]).get("occupation")
            is_open = e["source_status"].strip(SPACES).upper() == "ACTIVE"
            dated[job].append((e["source_updated_at"] or e["ingested_at"], is_open, role if isinstance(role, str) else None))
    weeks = [monday(t) for events in dated.values() for t, _, _ in events]
    roles = {role for events in dated.values() for _, is_open, role in events if is_open}
    out, before, week = set(), {}, min(weeks)
    while week <= max(weeks):
        end = dt.datetime.combine(week + dt.timedelta(days=7), dt.time())
        now = {}
        for job, events in dated.items():
            past = [e for e in events if e[0] < end]
            if past and past[-1][1]:
                now[job] = past[-1][2]
        stays = Counter(role for job, role in now.items() if job in before and before[job] == role)
        ends, begins = Counter(now.values()), Counter(before.values())
        out |= {(week, role, ends[role], ends[role] - stays[role], begins[role] - stays[role]) for role in roles}
        before, week = now, week + dt.timedelta(days=7)
    return out


def test_weekly_stock_equals_a_plain_count(spark, root):
    tables = load(spark, root)
    accepted = {job: events for job, events in model_of_replay(tables["ad_events"], model_of_refusals(tables)).items() if events}
    got = rows_of(jobs.vacancy_stock_weekly(spark, root))
    assert len(got) == len(set(got))
    assert set(got) == plain_stock(accepted)


def test_weekly_stock_of_changing_roles(spark):
    payload = lambda role: json.dumps({"occupation": role})
    row = lambda i, job, status, day, role: (i, f"e{i}", job, None, status, T(day), T(day), "h", payload(role), True)
    events = [
        row(1, "a", "ACTIVE", 5, "x"), row(2, "a", " active ", 13, "y"), row(3, "a", "INACTIVE", 27, None),
        row(4, "b", "ACTIVE", 6, None), row(5, "c", "ACTIVE", 14, "brief"), row(6, "c", "INACTIVE", 15, "brief"),
    ]
    frame = spark.createDataFrame(events, AD_EVENTS)
    model = model_of_replay([dict(zip(AD_EVENTS.fieldNames(), e)) for e in events], set())
    got = set(rows_of(R.vacancy_stock_weekly(frame)))
    assert got == plain_stock(model)
    assert (dt.date(2026, 1, 12), "brief", 0, 0, 0) in got and len(got) == 4 * 4
