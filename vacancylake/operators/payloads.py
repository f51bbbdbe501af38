"""Payload preparation and payload-level audits.

Preparation removes the top-level contact list, validates the rest and writes canonical JSON
with its SHA-256; it is a projection, so it never shuffles. The audits read the prepared
struct (top-level keys, null keys) rather than parsing the text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.jsontext import prepare_payload

# Top-level fields whose absence or null value makes an advertisement hard to use.
IMPORTANT_FIELDS = (
    "title",
    "status",
    "updated",
    "published",
    "employer",
    "workLocations",
    "occupation",
    "skills",
    "description",
)

# Documented top-level keys of an advertisement payload.
EXPECTED_KEYS = (
    "uuid",
    "title",
    "status",
    "updated",
    "published",
    "employer",
    "workLocations",
    "occupation",
    "engagementType",
    "extent",
    "positionCount",
    "skills",
    "description",
    "applicationUrl",
    "contactList",
)


def with_prepared(df: DataFrame, text_col: str = "payload") -> DataFrame:
    """Add ``_prep`` (prepared struct) and replace nothing; callers pick the fields they need."""
    return df.withColumn("_prep", prepare_payload(F.col(text_col)))


def prepared_payloads(deliveries: DataFrame) -> DataFrame:
    """Deliveries with ``payload`` replaced by its prepared form, plus hash, reason and keys."""
    prep = with_prepared(deliveries)
    other = [c for c in deliveries.columns if c != "payload"]
    return prep.select(
        *other,
        F.col("_prep.payload").alias("payload"),
        F.sha2(F.col("_prep.payload"), 256).alias("payload_hash"),
        F.col("_prep.reject_reason").alias("payload_reject_reason"),
        F.col("_prep.top_keys").alias("top_keys"),
        F.col("_prep.null_keys").alias("null_keys"),
    )


def prepare_delivery_payloads(deliveries: DataFrame) -> DataFrame:
    """One row per delivery: canonical payload without contacts, its hash, or a reject reason."""
    return prepared_payloads(deliveries.select("arrival_seq", "payload")).select(
        "arrival_seq",
        "payload",
        "payload_hash",
        F.col("payload_reject_reason").alias("reject_reason"),
    )


def verify_stored_hashes(events: DataFrame) -> DataFrame:
    """Stored events whose hash is missing, cannot be recomputed, or differs from the payload's."""
    prep = prepared_payloads(events.select("event_id", "payload", F.col("payload_hash").alias("stored_hash")))
    computed = F.col("payload_hash")
    stored = F.col("stored_hash")
    problem = (
        F.when(stored.isNull() | (F.btrim(stored, F.lit(" ")) == ""), "missing")
        .when(computed.isNull(), "unparseable")
        .when(stored != computed, "mismatch")
    )
    return (
        prep.select(
            "event_id",
            problem.alias("problem"),
            "stored_hash",
            computed.alias("computed_hash"),
        )
        .filter(F.col("problem").isNotNull())
    )


def payload_null_rates(deliveries: DataFrame, fields: tuple[str, ...] = IMPORTANT_FIELDS) -> DataFrame:
    """Share of object payloads in which each important field is absent or null.

    One pass with one conditional count per field; the per-field rows come from ``stack``.
    """
    objects = prepared_payloads(deliveries.select("arrival_seq", "payload")).filter(
        F.col("payload_reject_reason").isNull()
    )
    aggs = [F.count(F.lit(1)).alias("total")]
    for i, field in enumerate(fields):
        missing = ~F.array_contains("top_keys", field) | F.array_contains("null_keys", field)
        aggs.append(F.count_if(missing).alias(f"m{i}"))
    counts = objects.agg(*aggs)
    stack = ", ".join(f"'{field}', m{i}" for i, field in enumerate(fields))
    return counts.selectExpr("total", f"stack({len(fields)}, {stack}) AS (field, missing_count)").select(
        "field",
        "total",
        F.col("missing_count").cast("long").alias("missing_count"),
        F.when(F.col("total") > 0, F.col("missing_count") / F.col("total")).alias("missing_rate"),
    )


def schema_drift(deliveries: DataFrame, expected: tuple[str, ...] = EXPECTED_KEYS) -> DataFrame:
    """Top-level keys seen but not documented, and documented keys seen in no payload."""
    objects = prepared_payloads(deliveries.select("arrival_seq", "payload")).filter(
        F.col("payload_reject_reason").isNull()
    )
    key_counts = (
        objects.select(F.explode(F.array_distinct("top_keys")).alias("key_name"))
        .groupBy("key_name")
        .agg(F.count(F.lit(1)).alias("payload_count"))
    )
    spark = deliveries.sparkSession
    documented = spark.createDataFrame([(k, True) for k in expected], "key_name string, _documented boolean")
    both = key_counts.join(F.broadcast(documented), "key_name", "full")
    kind = F.when(F.col("_documented").isNull(), "unexpected").when(F.col("payload_count").isNull(), "missing")
    return both.select(
        "key_name", kind.alias("kind"), F.coalesce("payload_count", F.lit(0)).cast("long").alias("payload_count")
    ).filter(F.col("kind").isNotNull())
