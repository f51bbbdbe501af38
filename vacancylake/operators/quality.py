"""Constraint checks over the stored tables, run as data-quality jobs.

Parquet enforces no keys or checks, so each constraint of the stored model is a job that lists
its violations as ``(table_name, constraint_name, row_key)`` rows. The output carries keys and
reasons only, never payload text. :func:`data_quality_audit` runs them together and
:func:`gate` turns violations into a refused write.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacancylake.functions.jsontext import CONTACT_KEY, convert_texts, loads_structure

# Required (non-null) columns of each stored table.
REQUIRED = {
    "ad_events": (
        "event_id",
        "source_event_id",
        "source_job_id",
        "ingested_at",
        "payload_hash",
        "payload",
        "contact_data_removed",
    ),
    "ad_state": (
        "source_job_id",
        "latest_event_id",
        "source_status",
        "first_seen_at",
        "last_seen_at",
        "current_payload",
    ),
    "feed_progress": ("feed_name", "updated_at"),
    "job_ads": (
        "job_id",
        "title",
        "employer",
        "role_family",
        "working_language",
        "skills",
        "publication_date",
        "active_status",
    ),
}
# Row key of each stored table, as reported in violations.
ROW_KEY = {"ad_events": "event_id", "ad_state": "source_job_id", "feed_progress": "feed_name", "job_ads": "job_id"}
# Text columns that must not be blank (empty after removing spaces).
NOT_BLANK = {
    "ad_events": ("source_event_id", "source_job_id", "payload_hash"),
    "ad_state": ("source_job_id", "source_status"),
    "feed_progress": ("feed_name",),
}
# Keys that must be unique; a tuple names a composite key.
UNIQUE = {
    "ad_events": (("event_id",), ("source_event_id",), ("event_id", "source_job_id")),
    "ad_state": (("source_job_id",),),
    "feed_progress": (("feed_name",),),
    "job_ads": (("job_id",),),
}
# Payload columns that must hold JSON objects without a top-level contact list.
PAYLOAD_COLUMNS = {"ad_events": "payload", "ad_state": "current_payload"}
# Default retention cutoff for proposed event deletions.
DEFAULT_PURGE_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _key_text(table: str) -> Column:
    return F.col(ROW_KEY[table]).cast("string")


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls in required columns: one row per (table, row, null column)."""
    parts = []
    for table, cols in REQUIRED.items():
        df = tables[table]
        nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
        parts.append(
            df.select(F.lit(table).alias("table_name"), F.explode(nulls).alias("constraint_name"), _key_text(table).alias("row_key"))
        )
    return _union(parts)


CHECK_REQUIRED_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS constraint_name, CAST({ROW_KEY[t]} AS VARCHAR) AS row_key "
    f"FROM {t} WHERE {c} IS NULL"
    for t, cols in REQUIRED.items()
    for c in cols
)


def check_not_blank(tables: dict[str, DataFrame]) -> DataFrame:
    """Values that are empty after removing U+0020 spaces; NULLs are left to check_required."""
    parts = []
    for table, cols in NOT_BLANK.items():
        df = tables[table]
        blanks = F.array_compact(F.array(*[F.when(F.btrim(F.col(c), F.lit(" ")) == "", F.lit(c)) for c in cols]))
        parts.append(
            df.select(F.lit(table).alias("table_name"), F.explode(blanks).alias("constraint_name"), _key_text(table).alias("row_key"))
        )
    return _union(parts)


CHECK_NOT_BLANK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS constraint_name, CAST({ROW_KEY[t]} AS VARCHAR) AS row_key "
    f"FROM {t} WHERE trim({c}, ' ') = ''"
    for t, cols in NOT_BLANK.items()
    for c in cols
)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row, with the number of rows holding them."""
    parts = []
    for table, keys in UNIQUE.items():
        df = tables[table]
        for key in keys:
            present = F.lit(True)
            for c in key:
                present = present & F.col(c).isNotNull()
            value = F.concat_ws("|", *[F.col(c).cast("string") for c in key])
            parts.append(
                df.filter(present)
                .groupBy(value.alias("key_value"))
                .agg(F.count(F.lit(1)).alias("row_count"))
                .filter(F.col("row_count") > 1)
                .select(
                    F.lit(table).alias("table_name"),
                    F.lit("+".join(key)).alias("constraint_name"),
                    "key_value",
                    "row_count",
                )
            )
    return _union(parts)


def _unique_sql(table: str, key: tuple[str, ...]) -> str:
    value = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in key)
    present = " AND ".join(f"{c} IS NOT NULL" for c in key)
    return (
        f"SELECT '{table}' AS table_name, '{'+'.join(key)}' AS constraint_name, {value} AS key_value, "
        f"COUNT(*) AS row_count FROM {table} WHERE {present} GROUP BY 1, 2, 3 HAVING COUNT(*) > 1"
    )


CHECK_UNIQUE_SQL = " UNION ALL ".join(_unique_sql(t, k) for t, keys in UNIQUE.items() for k in keys)


def _shape_of(text):
    if text is None:
        return None
    try:
        value = loads_structure(text)
    except ValueError:
        return ("invalid", None)
    if isinstance(value, dict):
        return ("object", CONTACT_KEY in value)
    return ("other", None)


SHAPE_TYPE = T.StructType([T.StructField("kind", T.StringType()), T.StructField("has_contacts", T.BooleanType())])


@F.arrow_udf(SHAPE_TYPE)
def json_shape(texts: pa.Array) -> pa.Array:
    """Kind of JSON (object, other, invalid) and whether an object has a top-level contact list."""
    shape = lambda text: dict(zip(SHAPE_TYPE.names, _shape_of(text) or (None, None)))
    return convert_texts(texts, shape, pa.struct([("kind", pa.string()), ("has_contacts", pa.bool_())]))


# marked non-deterministic so Catalyst never copies the call into a pushed-down filter
json_shape = json_shape.asNondeterministic()

def _payload_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table, col in PAYLOAD_COLUMNS.items():
        df = tables[table].filter(F.col(col).isNotNull())
        parts.append(
            df.select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("constraint_name"),
                _key_text(table).alias("row_key"),
                json_shape(F.col(col)).alias("shape"),
            )
        )
    return _union(parts)


def check_json_object(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored payloads that are not a single JSON object."""
    shapes = _payload_shapes(tables)
    return shapes.filter(F.col("shape.kind") != "object").select("table_name", "constraint_name", "row_key")


def check_no_contacts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored object payloads that still hold a top-level contact list (even a null one)."""
    shapes = _payload_shapes(tables)
    return shapes.filter(F.col("shape.has_contacts")).select(
        "table_name", F.lit(CONTACT_KEY).alias("constraint_name"), "row_key"
    )


def check_privacy_flag(events: DataFrame) -> DataFrame:
    """Stored events whose contact-removal flag is false or null."""
    return events.filter(~F.col("contact_data_removed").eqNullSafe(True)).select(
        F.col("event_id").cast("string").alias("row_key"), F.col("contact_data_removed").alias("flag_value")
    )


CHECK_PRIVACY_FLAG_SQL = """
SELECT CAST(event_id AS VARCHAR) AS row_key, contact_data_removed AS flag_value
FROM ad_events WHERE contact_data_removed IS NOT TRUE
"""


def check_seen_order(state: DataFrame) -> DataFrame:
    """State rows last seen strictly before they were first seen."""
    return state.filter(F.col("last_seen_at") < F.col("first_seen_at")).select(
        "source_job_id", "first_seen_at", "last_seen_at"
    )


CHECK_SEEN_ORDER_SQL = """
SELECT source_job_id, first_seen_at, last_seen_at FROM ad_state WHERE last_seen_at < first_seen_at
"""


def check_event_owner(state: DataFrame, events: DataFrame) -> DataFrame:
    """State rows pointing at a missing event or at another advertisement's event."""
    ev = events.select(F.col("event_id").alias("latest_event_id"), F.col("source_job_id").alias("_owner"))
    joined = state.select("source_job_id", "latest_event_id").join(ev, "latest_event_id", "left")
    flags = joined.groupBy("source_job_id", "latest_event_id").agg(
        F.max(F.col("_owner").isNotNull()).alias("_found"),
        F.max(F.coalesce(F.col("_owner") == F.col("source_job_id"), F.lit(False))).alias("_owned"),
    )
    return flags.filter(~F.col("_owned")).select(
        "source_job_id",
        "latest_event_id",
        F.when(~F.col("_found"), "missing_event").otherwise("other_owner").alias("problem"),
    )


CHECK_EVENT_OWNER_SQL = """
SELECT s.source_job_id, s.latest_event_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM ad_events e WHERE e.event_id = s.latest_event_id)
            THEN 'missing_event' ELSE 'other_owner' END AS problem
FROM ad_state s
WHERE NOT EXISTS (SELECT 1 FROM ad_events e
                  WHERE e.event_id = s.latest_event_id AND e.source_job_id = s.source_job_id)
"""


def check_delete_restrict(events: DataFrame, state: DataFrame, cutoff: dt.datetime = DEFAULT_PURGE_CUTOFF) -> DataFrame:
    """Events a purge before ``cutoff`` would delete although current state refers to them."""
    proposed = events.filter(F.col("ingested_at") < F.lit(cutoff)).select("event_id", "source_job_id", "ingested_at")
    refs = state.select(F.col("latest_event_id").alias("event_id"), "source_job_id")
    return proposed.join(refs, ["event_id", "source_job_id"], "left_semi")


CHECK_DELETE_RESTRICT_SQL = """
SELECT e.event_id, e.source_job_id, e.ingested_at FROM ad_events e
WHERE e.ingested_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
  AND EXISTS (SELECT 1 FROM ad_state s
              WHERE s.latest_event_id = e.event_id AND s.source_job_id = e.source_job_id)
"""

# Every (check, table) pair the audit reports, including pairs without violations.
AUDITED = (
    ("check_required", ("ad_events", "ad_state", "feed_progress", "job_ads")),
    ("check_not_blank", ("ad_events", "ad_state", "feed_progress")),
    ("check_unique", ("ad_events", "ad_state", "feed_progress", "job_ads")),
    ("check_json_object", ("ad_events", "ad_state")),
    ("check_no_contacts", ("ad_events", "ad_state")),
    ("check_privacy_flag", ("ad_events",)),
    ("check_seen_order", ("ad_state",)),
    ("check_event_owner", ("ad_state",)),
    ("check_delete_restrict", ("ad_events",)),
)


def data_quality_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation count per (check, table), zero counts included."""
    ev, st = tables["ad_events"], tables["ad_state"]
    shape_counts = _payload_shapes(tables).groupBy("table_name").agg(
        F.count_if(F.col("shape.kind") != "object").alias("check_json_object"),
        F.count_if(F.col("shape.has_contacts")).alias("check_no_contacts"),
    ).selectExpr(
        "stack(2, 'check_json_object', table_name, check_json_object, "
        "'check_no_contacts', table_name, check_no_contacts) AS (check_name, table_name, violations)"
    )
    per_table = [
        ("check_required", check_required(tables)),
        ("check_not_blank", check_not_blank(tables)),
        ("check_unique", check_unique(tables)),
    ]
    single = [
        ("check_privacy_flag", "ad_events", check_privacy_flag(ev)),
        ("check_seen_order", "ad_state", check_seen_order(st)),
        ("check_event_owner", "ad_state", check_event_owner(st, ev)),
        ("check_delete_restrict", "ad_events", check_delete_restrict(ev, st)),
    ]
    counts = [
        df.groupBy("table_name").agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "table_name", "violations")
        for name, df in per_table
    ] + [
        df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), F.lit(table).alias("table_name"), "violations")
        for name, table, df in single
    ] + [shape_counts]
    spark = ev.sparkSession
    pairs = spark.createDataFrame([(c, t) for c, ts in AUDITED for t in ts], "check_name string, table_name string")
    found = _union(counts)
    return pairs.join(found, ["check_name", "table_name"], "left").select(
        "check_name", "table_name", F.coalesce("violations", F.lit(0)).cast("long").alias("violations")
    )


class QualityGateError(RuntimeError):
    """Raised when a gating check finds violations; carries (check, table, count) triples."""

    def __init__(self, failures: list[tuple[str, str, int]]):
        self.failures = failures
        super().__init__("quality gate failed: " + ", ".join(f"{c}/{t}={n}" for c, t, n in failures))


def gate(audit: DataFrame, gating: Iterable[str] | None = None) -> None:
    """Raise :class:`QualityGateError` if any gating check reports violations.

    Only the small audit table (one row per check and table) reaches the driver.
    """
    bad = audit.filter(F.col("violations") > 0)
    if gating is not None:
        bad = bad.filter(F.col("check_name").isin(*list(gating)))
    failures = [(r.check_name, r.table_name, r.violations) for r in bad.collect()]
    if failures:
        raise QualityGateError(failures)


def lifecycle_audit(events: DataFrame, state: DataFrame) -> DataFrame:
    """Per advertisement: stored history against its state row."""
    ev = events.groupBy("source_job_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.max("event_id").alias("max_event_id"),
        F.min("ingested_at").alias("_min_seen"),
        F.max("ingested_at").alias("_max_seen"),
    )
    st = state.groupBy("source_job_id").agg(
        F.count(F.lit(1)).alias("state_rows"),
        F.min_by(
            F.struct("latest_event_id", "source_status", "first_seen_at", "last_seen_at"), F.col("latest_event_id")
        ).alias("_s"),
    )
    both = ev.join(st, "source_job_id", "full")
    has_both = F.col("state_rows").isNotNull() & F.col("event_count").isNotNull()
    first_ok = F.col("_s.first_seen_at") == F.col("_min_seen")
    last_ok = (F.col("_s.last_seen_at") >= F.col("_s.first_seen_at")) & (F.col("_s.last_seen_at") <= F.col("_max_seen"))
    return both.select(
        "source_job_id",
        F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count"),
        F.coalesce("state_rows", F.lit(0)).cast("long").alias("state_rows"),
        "max_event_id",
        F.col("_s.latest_event_id").alias("state_event_id"),
        F.col("_s.source_status").alias("state_status"),
        F.when(has_both, F.col("_s.latest_event_id") == F.col("max_event_id")).alias("state_on_latest"),
        F.when(has_both, first_ok).alias("first_seen_ok"),
        F.when(has_both, last_ok).alias("last_seen_ok"),
    )


LIFECYCLE_AUDIT_SQL = """
WITH ev AS (SELECT source_job_id, COUNT(*) AS event_count, MAX(event_id) AS max_event_id,
                   MIN(ingested_at) AS min_seen, MAX(ingested_at) AS max_seen
            FROM ad_events GROUP BY 1),
     st AS (SELECT source_job_id, COUNT(*) AS state_rows, MIN(latest_event_id) AS state_event_id,
                   arg_min(source_status, latest_event_id) AS state_status,
                   arg_min(first_seen_at, latest_event_id) AS first_seen_at,
                   arg_min(last_seen_at, latest_event_id) AS last_seen_at
            FROM ad_state GROUP BY 1)
SELECT COALESCE(ev.source_job_id, st.source_job_id) AS source_job_id,
       COALESCE(event_count, 0) AS event_count, COALESCE(state_rows, 0) AS state_rows,
       max_event_id, state_event_id, state_status,
       CASE WHEN state_rows IS NOT NULL AND event_count IS NOT NULL
            THEN state_event_id = max_event_id END AS state_on_latest,
       CASE WHEN state_rows IS NOT NULL AND event_count IS NOT NULL
            THEN first_seen_at = min_seen END AS first_seen_ok,
       CASE WHEN state_rows IS NOT NULL AND event_count IS NOT NULL
            THEN last_seen_at >= first_seen_at AND last_seen_at <= max_seen END AS last_seen_ok
FROM ev FULL OUTER JOIN st ON ev.source_job_id = st.source_job_id
"""


def table_counts(events: DataFrame, state: DataFrame, progress: DataFrame) -> DataFrame:
    """Row counts of the log, the state table and the cursor table, in one row."""
    return (
        events.agg(F.count(F.lit(1)).alias("event_count"))
        .crossJoin(state.agg(F.count(F.lit(1)).alias("state_count")))
        .crossJoin(progress.agg(F.count(F.lit(1)).alias("progress_count")))
    )


TABLE_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM ad_events) AS event_count, (SELECT COUNT(*) FROM ad_state) AS state_count,
       (SELECT COUNT(*) FROM feed_progress) AS progress_count
"""

# Expected category values, exact text.
EXPECTED_VALUES = (
    ("ad_deliveries", "source_status", ("ACTIVE", "INACTIVE")),
    ("job_ads", "role_family", ("Data Engineering", "Applied AI", "Analytics", "Computer Vision", "Software Engineering", "Other")),
    ("job_ads", "working_language", ("English", "Norwegian", "English and Norwegian")),
)


def unexpected_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Category values that are null or outside the expected set, with their row counts."""
    parts = []
    for table, col, allowed in EXPECTED_VALUES:
        df = tables[table]
        bad = F.col(col).isNull() | ~F.col(col).isin(*allowed)
        parts.append(
            df.filter(bad)
            .groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "row_count")
        )
    return _union(parts)


UNEXPECTED_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, COUNT(*) AS row_count FROM {t} "
    f"WHERE {c} IS NULL OR {c} NOT IN ({', '.join(repr(v) for v in allowed)}) GROUP BY {c}"
    for t, c, allowed in EXPECTED_VALUES
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
