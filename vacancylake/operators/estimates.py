"""Weekly estimates over deliveries.

Quantiles use Spark's mergeable ``percentile_approx`` sketch, so each week is summarised
map-side and only small sketches shuffle. Distinct advertisements per week are counted
exactly in two aggregation levels (distinct pairs, then pairs per week): that is as
shuffle-light as a HyperLogLog sketch precise enough to meet a 2% bound, and it meets the
bound on every run rather than with high probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.text import utc_week_start

# Sketch accuracy: rank error at most 1/accuracy of a week's rows (here 0.1%).
QUANTILE_ACCURACY = 1000


def ingest_lag_quantiles(deliveries: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Weekly 50th, 90th and 99th percentiles of ingestion delay in seconds."""
    timed = deliveries.filter(F.col("source_updated_at").isNotNull())
    lag = (F.unix_micros("ingested_at") - F.unix_micros("source_updated_at")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    weekly = timed.groupBy(utc_week_start(F.col("ingested_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("row_count"), q.alias("_q")
    )
    return weekly.select(
        "week_start",
        "row_count",
        F.col("_q")[0].alias("p50_seconds"),
        F.col("_q")[1].alias("p90_seconds"),
        F.col("_q")[2].alias("p99_seconds"),
    ).orderBy("week_start")


def approx_weekly_distinct_ads(deliveries: DataFrame) -> DataFrame:
    """Deliveries and distinct advertisements per ingestion week."""
    pairs = deliveries.groupBy(utc_week_start(F.col("ingested_at")).alias("week_start"), "source_job_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        pairs.groupBy("week_start")
        .agg(F.sum("_n").cast("long").alias("deliveries"), F.count(F.lit(1)).alias("approx_ads"))
        .orderBy("week_start")
    )


WEEKLY_DISTINCT_ADS_SQL = """
SELECT CAST(date_trunc('week', ingested_at) AS DATE) AS week_start, COUNT(*) AS deliveries,
       COUNT(DISTINCT source_job_id) AS approx_ads
FROM ad_deliveries GROUP BY 1 ORDER BY 1
"""
