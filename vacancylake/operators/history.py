"""What each advertisement said, and whether it was open, at any past time.

Its versions are the events that a replay of the log accepts. A stopped advertisement may lose fields, so a text that
a version lacks keeps the last value known. Neighbouring versions that then say the same form one period.

An advertisement may have any number of versions. They are cut into chunks of the log; each chunk is summed up
in one row, and what the chunks before it leave behind is handed to it. So no task sorts a whole long history; only
the periods that remain, without texts, are put in order per advertisement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.functions.payload_fields import json_string, parsed
from vacancylake.functions.text import status_is, with_value
from vacancylake.operators.replay import accepted_events
from vacancylake.session import materialize

TEXT_FIELDS = {"title": "$.title", "employer": "$.employer.name", "city": "$.workLocations[0].city", "role_family": "$.occupation"}
# Width of a chunk in event numbers.
CHUNK = 1_000_000


def dated_versions(events: DataFrame) -> DataFrame:
    """(source_job_id, event_id, at, is_active, texts) of each accepted event."""
    accepted = accepted_events(events).select("event_id")
    texts = with_value(parsed(F.col("payload")), lambda v: F.struct(*[json_string(v, path).alias(name) for name, path in TEXT_FIELDS.items()]))
    return events.join(accepted, "event_id", "left_semi").select(
        "source_job_id",
        "event_id",
        F.coalesce("source_updated_at", "ingested_at").alias("at"),
        F.coalesce(status_is(F.col("source_status"), "ACTIVE"), F.lit(False)).alias("is_active"),
        texts.alias("texts"),
    )


def periods(versions: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """One row per advertisement and period in which all its versions say the same."""
    rows = materialize(versions.select("source_job_id", "event_id", "at", "is_active", "texts.*", F.expr(f"event_id div {chunk}").alias("chunk")), "dated-versions")
    by_chunk = Window.partitionBy("source_job_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    known = [F.max_by(name, F.when(F.col(name).isNotNull(), F.col("event_id"))).alias(name) for name in TEXT_FIELDS]
    sums = rows.groupBy("source_job_id", "chunk").agg(*known, F.max_by("is_active", "event_id").alias("is_active"), F.count(F.lit(1)).alias("n"))
    before = sums.select(
        "source_job_id",
        "chunk",
        *[F.last(name, ignorenulls=True).over(by_chunk).alias(f"{name}_before") for name in TEXT_FIELDS],
        F.last("is_active").over(by_chunk).alias("is_active_before"),
        F.coalesce(F.sum("n").over(by_chunk), F.lit(0)).alias("n_before"),
    )

    in_chunk = Window.partitionBy("source_job_id", "chunk").orderBy("event_id")
    filled = rows.join(before, ["source_job_id", "chunk"]).select(
        "source_job_id", "chunk", "event_id", "at", "is_active", "is_active_before",
        *[F.coalesce(F.last(name, ignorenulls=True).over(in_chunk), f"{name}_before").alias(name) for name in TEXT_FIELDS],
        *[f"{name}_before" for name in TEXT_FIELDS],
        (F.col("n_before") + F.row_number().over(in_chunk)).alias("number"),
    )
    values = [*TEXT_FIELDS, "is_active"]
    now, handed = F.struct(*values), F.struct(*[F.col(f"{name}_before").alias(name) for name in values])
    previous = F.when(F.row_number().over(in_chunk) == 1, handed).otherwise(F.lag(now).over(in_chunk))
    changed = filled.withColumn("previous", previous).where((F.col("number") == 1) | ~now.eqNullSafe(F.col("previous")))
    starts = materialize(changed.select("source_job_id", "number", "at", *values), "periods")

    # The end of a period and of its versions is the start of the next one, or the end of the history.
    totals = sums.groupBy("source_job_id").agg(F.sum("n").alias("total"))
    order = Window.partitionBy("source_job_id").orderBy("number")
    ends = starts.select("source_job_id", "number", F.lead("at").over(order).alias("valid_to"), F.lead("number").over(order).alias("next"))
    return starts.join(ends, ["source_job_id", "number"]).join(totals, "source_job_id").select(
        "source_job_id", F.col("at").alias("valid_from"), "valid_to", *values,
        (F.coalesce("next", F.col("total") + 1) - F.col("number")).alias("versions"),
    )


def advertisement_history(events: DataFrame) -> DataFrame:
    """The dated history of each advertisement: exactly one row applies at any time from its first one on."""
    return periods(dated_versions(events))
