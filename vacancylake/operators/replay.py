"""Replay of the stored log: which events an advertisement's state would have taken, and what follows.

Only events that hold to every constraint count. Per advertisement, in storage order, events without a
usable status are passed over; the first other one is accepted, and after it each one whose source time is later
than that of the last accepted one. A missing time on either side never wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.functions.payload_fields import json_string, parsed
from vacancylake.functions.text import is_unicode_blank, status_is, utc_week_start
from vacancylake.operators.constraints import kept_events
from vacancylake.operators.state import scan_in_order
from vacancylake.session import materialize
from vacancylake.sources.tables import AD_STATE

MISSING, SURPLUS, SAME, DIFFERENT = "missing", "surplus", "same", "different"


def accepted_events(events: DataFrame) -> DataFrame:
    """(source_job_id, event_id) of the events that a replay of the whole log accepts."""
    usable = kept_events(events).where(F.col("source_status").isNotNull() & ~is_unicode_blank(F.col("source_status")))
    rows = usable.select(
        "source_job_id",
        F.col("event_id").alias("ord"),
        "event_id",
        "source_event_id",
        F.col("source_updated_at").alias("t"),
    )
    ordered = scan_in_order(materialize(rows, "replayed-events"))
    return materialize(ordered.where("accepted").select("source_job_id", "event_id"), "accepted-events")


def rebuilt_state(events: DataFrame) -> DataFrame:
    """The state table that replaying the log gives, one row per advertisement with an accepted event."""
    accepted = accepted_events(events).select("event_id")
    seen = events.select("event_id", "source_job_id", "ingested_at").join(accepted, "event_id", "left_semi")
    last = seen.groupBy("source_job_id").agg(
        F.max("event_id").alias("latest_event_id"),
        F.min_by("ingested_at", "event_id").alias("first_seen_at"),
        F.max("ingested_at").alias("last_seen_at"),
    )
    content = events.select(
        F.col("event_id").alias("latest_event_id"), "source_status", "source_updated_at", F.col("payload").alias("current_payload")
    )
    return last.join(content, "latest_event_id").select(AD_STATE.fieldNames())


def compare_states(rebuilt: DataFrame, state: DataFrame) -> DataFrame:
    """Every advertisement of either table with its rebuilt row and how the stored row compares."""
    columns = [c for c in AD_STATE.fieldNames() if c != "source_job_id"]
    as_row = lambda table, name: table.select("source_job_id", F.struct(*columns).alias(name))
    both = as_row(rebuilt, "_new").join(as_row(state, "_old"), "source_job_id", "full")
    comparison = (
        F.when(F.col("_old").isNull(), MISSING)
        .when(F.col("_new").isNull(), SURPLUS)
        .when(F.col("_new").eqNullSafe(F.col("_old")), SAME)
        .otherwise(DIFFERENT)
    )
    return both.select("source_job_id", *[F.col(f"_new.{c}").alias(c) for c in columns], comparison.alias("comparison"))


def vacancy_stock_weekly(events: DataFrame) -> DataFrame:
    """Per week and role family: vacancies open at the week's end, and how many opened and closed.

    Only an advertisement's last accepted event of a week decides how it ends the week, so its events are first
    reduced to one row a week. Neighbouring weeks then give changes of +1 and -1, which running totals turn into
    the stock.
    """
    accepted = accepted_events(events).select("event_id")
    rows = events.select("event_id", "source_job_id", "source_status", "source_updated_at", "ingested_at", "payload").join(
        accepted, "event_id", "left_semi"
    )
    is_open = status_is(F.col("source_status"), "ACTIVE")
    in_force = materialize(
        rows.select(
            "source_job_id",
            "event_id",
            utc_week_start(F.coalesce("source_updated_at", "ingested_at")).alias("week_start"),
            is_open.alias("open"),
            F.when(is_open, json_string(parsed(F.col("payload")), "$.occupation")).alias("role"),
        ),
        "dated-events",
    )

    ends = in_force.groupBy("source_job_id", "week_start").agg(F.max_by(F.struct("open", "role"), "event_id").alias("now"))
    before = F.lag("now").over(Window.partitionBy("source_job_id").orderBy("week_start"))
    steps = ends.withColumn("before", before).where(~F.col("now").eqNullSafe(F.col("before")))
    change = lambda side, opened, closed: F.when(
        F.col(f"{side}.open"),
        F.struct(F.col(f"{side}.role").alias("role"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed")),
    )
    changes = steps.select("week_start", F.explode(F.array_compact(F.array(change("now", 1, 0), change("before", 0, 1)))).alias("c"))
    changes = changes.select("week_start", "c.*")

    weeks = in_force.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    roles = in_force.where("open").select("role").distinct()
    calendar = roles.crossJoin(F.broadcast(weeks)).select(
        F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week_start"), "role", F.lit(0).alias("opened"), F.lit(0).alias("closed")
    )
    weekly = changes.unionByName(calendar).groupBy("week_start", "role").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    stock = F.sum(F.col("opened") - F.col("closed")).over(Window.partitionBy("role").orderBy("week_start"))
    return weekly.select("week_start", F.col("role").alias("role_family"), stock.alias("open_at_end"), "opened", "closed")
