"""What became of every feed entry: landed, delivered, stored, shown.

Each stage adds rows that carry the entry's id and a mark for the stage; one aggregation then brings all marks of
an entry together, however many stages there are and however often an entry repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.operators import state as C
from vacancylake.operators.events import screened_once
from vacancylake.operators.pages import decoded_pages, page_items

STAGES = ("page_items", "deliveries", "in_log", "is_current")


def trace_feed_entries(pages: DataFrame, deliveries: DataFrame, events: DataFrame, state: DataFrame) -> DataFrame:
    """Per entry of a page or a delivery: how often each holds it, whether the log and the state after this batch
    do, and the first stage where it is missing."""
    screened = screened_once(deliveries)
    after = C.state_from(C.decide(None, events, state, screened=screened), events, state)
    marked = [
        ("page_items", page_items(decoded_pages(pages)).select("source_event_id")),
        ("deliveries", screened.select("source_event_id")),
        ("in_log", events.select("source_event_id")),
        ("in_log", screened.where("reject_reason IS NULL").select("source_event_id")),
        ("is_current", after.select(F.col("latest_source_event_id").alias("source_event_id"))),
    ]
    rows = None
    for stage, ids in marked:
        part = ids.where("source_event_id IS NOT NULL").withColumn("stage", F.lit(stage))
        rows = part if rows is None else rows.unionByName(part)
    counts = rows.groupBy("source_event_id").agg(*[F.count_if(F.col("stage") == stage).alias(stage) for stage in STAGES])
    gap = (
        F.when(F.col("page_items") == 0, "no_page").when(F.col("deliveries") == 0, "no_delivery").when(F.col("in_log") == 0, "not_in_log")
    )
    return counts.where("page_items > 0 OR deliveries > 0").select(
        "source_event_id",
        "page_items",
        "deliveries",
        (F.col("in_log") > 0).alias("in_log"),
        (F.col("is_current") > 0).alias("is_current"),
        gap.alias("gap"),
    )
