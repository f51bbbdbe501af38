"""A landed batch in which every feed page is a transaction of its own.

The batch writes what its committed pages change, and the feed cursor last, so log and state take effect together;
a refused page leaves nothing but its line in the results and its rejected deliveries' keys and reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.operators import state as C
from vacancylake.operators.events import screened_once
from vacancylake.operators.transactions import apply_pages
from vacancylake.plans.batch import QUARANTINE, RESULTS
from vacancylake.plans.store import IngestStore
from vacancylake.session import materialize
from vacancylake.sources.tables import AD_DELIVERIES


def run_pages(store: IngestStore, batch_id: int, deliveries: DataFrame) -> DataFrame:
    """Apply the pages of ``deliveries`` to ``store`` one by one; return one row per page."""
    if store.is_committed(batch_id):
        return store.read(RESULTS, batch_id).drop("batch_id")
    prior = store.last_committed(before=batch_id)
    events = store.events(upto=prior)
    screened = screened_once(deliveries.select(*AD_DELIVERIES.fieldNames()))

    jobs = screened.where("reject_reason IS NULL").select(store.bucket_of(F.col("source_job_id")).alias("bucket"))
    touched = [row.bucket for row in jobs.distinct().collect()]  # no more than the store has buckets
    state = materialize(store.state(prior, buckets=touched), "touched-state")
    result = apply_pages(screened, events, state)

    # log rows that committed deliveries met: the stored ones, and the first deliveries of new events
    first = result["owners"].select(F.col("owner.own.event_id").alias("event_id"))
    fresh = screened.withColumn("event_id", F.col("arrival_seq")).join(first, "event_id", "left_semi")
    met = result["decided"].where("accepted AND NOT is_seed").select("event_id").distinct()
    stored = events.select(C.LOG_KEYS).join(met, "event_id", "left_semi").withColumn("_fresh", F.lit(False))
    plan = {
        "screened": screened,
        "decided": result["decided"],
        "resolved": materialize(stored.unionByName(fresh.select(*C.LOG_KEYS, F.lit(True).alias("_fresh"))), "resolved"),
    }

    rejected = result["deliveries"].where("reason IS NOT NULL")
    store.write(QUARANTINE, batch_id, rejected.select("arrival_seq", "source_event_id", "source_job_id", F.col("reason").alias("reject_reason")))
    store.write_log(batch_id, C.appended_from(plan))
    store.write_state(batch_id, C.state_from(plan, events, state))
    store.write(RESULTS, batch_id, result["transactions"])
    store.commit(batch_id, store.progress(prior))
    return store.read(RESULTS, batch_id).drop("batch_id")
