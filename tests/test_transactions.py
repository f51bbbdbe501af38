"""Page transactions against a model that tries one page after another. Small deliveries are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from tests.test_repair import SPACES, T
from vacancylake import jobs
from vacancylake.functions.jsontext import prepare_text
from vacancylake.sources.tables import  read_table


def sequential_pages(deliveries: list, events: list, state: list) -> tuple[set[tuple], dict, dict]:
    """Results per page, and the log and state that committed pages leave."""
    log = {}
    for e in sorted(events, key=lambda e: e.event_id):
        log.setdefault(e.source_event_id, (e.event_id, e.source_job_id, e.source_status, e.source_updated_at))
    by_pair = {(e.event_id, e.source_job_id): e.source_updated_at for e in events}
    current = {s.source_job_id: (s.latest_event_id, by_pair.get((s.latest_event_id, s.source_job_id), "lost")) for s in state}
    pages = defaultdict(list)
    for d in sorted(deliveries, key=lambda d: d.arrival_seq):
        pages[d.feed_page_id or d.arrival_seq].append(d)
    out = set()
    for page in sorted(pages.values(), key=lambda page: page[-1].arrival_seq):
        new_log, new_current, rejects, inserted, changes = {}, {}, 0, 0, 0
        for d in page:
            blank = not (d.source_event_id or "").strip(" ") or not (d.source_job_id or "").strip(" ")
            if blank or prepare_text(d.payload)[1]:
                rejects += 1
                continue
            if d.source_event_id not in log and d.source_event_id not in new_log:
                inserted += 1
                new_log[d.source_event_id] = (d.arrival_seq, d.source_job_id, d.source_status, d.source_updated_at)
            event_id, job, status, time = log.get(d.source_event_id) or new_log[d.source_event_id]
            shown = new_current.get(d.source_job_id) or current.get(d.source_job_id)
            if job != d.source_job_id or not (status or "").strip(SPACES) or shown and shown[1] == "lost":
                rejects += 1
            elif shown is None or None not in (shown[1], time) and time > shown[1] and event_id != shown[0]:
                changes += 1
                new_current[job] = (event_id, time)
        if not rejects:
            log |= new_log
            current |= new_current
        done = (inserted, changes) if not rejects else (0, 0)
        out.add((page[-1].arrival_seq, page[-1].feed_page_id, len(page), rejects, not rejects, *done))
    return out, {e: v[0] for e, v in log.items()}, {job: v[0] for job, v in current.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_deliveries_equal_the_model(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    tables = [read_table(spark, root, t).collect() for t in ("ad_deliveries", "ad_events", "ad_state")]
    got = [tuple(r) for r in jobs.commit_by_page(spark, root).collect()]
    assert len(got) == len(set(got))
    assert set(got) == sequential_pages(*tables)[0]
