"""Feed responses classified as they land, and weekly delivery counts kept up to date.

Page streams drop re-landed responses with Spark's streaming deduplication on
(feed_name, page_seq) and no watermark, so a copy is recognised however late it arrives.
Weekly counts keep their distinct-event bookkeeping in versioned tables, because a streaming
distinct count is not available and late rows must update old weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.functions.text import utc_week_start
from vacancylake.operators import pages as S
from vacancylake.plans.store import VersionedFolder
from vacancylake.session import materialize
from vacancylake.sources.tables import FEED_PAGES
from vacancylake.streaming.ingest import run_stream

OUTCOMES = "page_outcomes"
ITEMS = "page_items"
QUARANTINE = "page_quarantine"


def page_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Landed responses as a stream, one copy per (feed_name, page_seq) for all time."""
    raw = (
        spark.readStream.schema(FEED_PAGES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )
    return raw.dropDuplicates(["feed_name", "page_seq"])


def run_page_stream(spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_dir: str, files_per_trigger: int = 1) -> None:
    """Classify landed responses; write outcomes, items of ok pages and quarantined failures."""
    out = VersionedFolder(spark, out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = batch.withColumn("d", S.decode(F.col("request_url"), F.col("status_code"), F.col("body"))).drop("body")
        decoded = materialize(decoded, "decoded-pages")
        out.write(OUTCOMES, batch_id, S.page_outcomes(decoded))
        out.write(ITEMS, batch_id, S.page_items(decoded))
        out.write(QUARANTINE, batch_id, S.quarantined_pages(decoded))

    run_stream(page_stream(spark, landing_dir, files_per_trigger), checkpoint_dir, handle)


def page_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/{OUTCOMES}").drop("batch_id")


WEEKLY = "weekly"
PAIRS = "week_events"


def run_weekly_deliveries(spark: SparkSession, stream: DataFrame, checkpoint_dir: str, out_dir: str) -> None:
    """Keep weekly delivery and distinct-event counts by source week as deliveries stream in.

    Each batch appends the (week, event id) pairs it sees for the first time and writes a new
    snapshot of the weekly counts; the snapshot write commits the batch.
    """
    store = VersionedFolder(spark, out_dir)

    def committed(before: int) -> list[int]:
        return [i for i in store.batch_ids(WEEKLY) if i < before]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_id = int(batch_id)
        if batch_id in store.batch_ids(WEEKLY):
            return
        done = committed(batch_id)
        keyed = batch.select(utc_week_start(F.col("source_updated_at")).alias("week_start"), "source_event_id")
        # a text key that is never NULL, so rows without a source time join like any week
        wk = F.coalesce(F.col("week_start").cast("string"), F.lit("none"))
        seen = keyed.distinct().withColumn("_wk", wk)
        pair_paths = [store.path(PAIRS, i) for i in done if store.exists(store.path(PAIRS, i))]
        if pair_paths:
            old = spark.read.parquet(*pair_paths).select("source_event_id", wk.alias("_wk"))
            seen = seen.join(old, ["_wk", "source_event_id"], "left_anti")
        store.write(PAIRS, batch_id, seen.select("week_start", "source_event_id"))
        fresh = spark.read.parquet(store.path(PAIRS, batch_id))
        zero = F.lit(0).cast("long")
        parts = [
            keyed.groupBy("week_start").agg(F.count(F.lit(1)).alias("deliveries"), zero.alias("distinct_events")),
            fresh.groupBy("week_start").agg(zero.alias("deliveries"), F.count(F.lit(1)).alias("distinct_events")),
        ]
        if done:
            parts.append(spark.read.parquet(store.path(WEEKLY, done[-1])))
        merged = parts[0].unionByName(parts[1])
        for extra in parts[2:]:
            merged = merged.unionByName(extra)
        merged = merged.groupBy("week_start").agg(
            F.sum("deliveries").cast("long").alias("deliveries"),
            F.sum("distinct_events").cast("long").alias("distinct_events"),
        )
        store.write(WEEKLY, batch_id, merged.coalesce(1))

    run_stream(stream, checkpoint_dir, handle)


def weekly_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest committed snapshot of the weekly counts."""
    store = VersionedFolder(spark, out_dir)
    ids = store.batch_ids(WEEKLY)
    if not ids:
        return spark.createDataFrame([], "week_start date, deliveries long, distinct_events long")
    return spark.read.parquet(store.path(WEEKLY, ids[-1]))
