"""Exact deduplication that keeps hot texts out of the shuffle.

Texts are equal when they are identical after each run of white space is replaced by one space. A
Misra-Gries summary (Spark's frequent-items sketch) names the digests that may be frequent; their exact
counts and winners are computed and broadcast, at most ``MAX_FREQUENT`` rows, and decide every row of
those groups where it is read. All other digests go through an ordinary aggregation and join.

A null text counts as empty, so all null, empty texts are copies of each other. The smallest doc_id of a
group stays, null ids last. Rows that repeat both id and text are copies too: each is reported as kept,
and ``without_copies`` leaves one of them. An empty table gives an empty result; further columns pass
through ``without_copies`` unchanged and are ignored otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vacancylake.llm.common import SPACES, documents, with_neutral_names
from vacancylake.session import materialize

# Rows of the broadcast table, and counters of the summary: a digest with more than about
# rows / MAX_COUNTERS copies is always among the frequent ones.
MAX_FREQUENT = 500
MAX_COUNTERS = 2000


def text_digest(text: F.Column | str) -> F.Column:
    """Lower-case hex SHA-256 of the text with each run of white space as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ").cast("binary"), 256)


def _frequent_groups(digests: DataFrame) -> DataFrame:
    """(text_sha256, keep_id, group_size) of the digests that the summary names, counted exactly."""
    summary = digests.agg(F.expr(f"approx_top_k(text_sha256, {MAX_FREQUENT}, {MAX_COUNTERS})").alias("top"))
    names = summary.select(F.explode("top.item").alias("text_sha256"))
    return materialize(_sized(digests.join(F.broadcast(names), "text_sha256", "left_semi")), "frequent-texts")


def _sized(digests: DataFrame) -> DataFrame:
    return digests.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: its group's keep_id and size, whether it stays, and its digest."""
    digests = materialize(docs.select("doc_id", text_digest(docs["text"]).alias("text_sha256")), "text-digests")
    frequent = _frequent_groups(digests)
    rest = digests.join(F.broadcast(frequent), "text_sha256", "left_anti")
    decided = digests.join(F.broadcast(frequent), "text_sha256").unionByName(rest.join(_sized(rest), "text_sha256"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return decided.select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row left of each group of equal texts, all columns as they were.

    Copies of frequent texts are removed where they are read; each text that remains is shuffled once.
    """
    return with_neutral_names(docs, _first_of_each_text)


def _first_of_each_text(docs: DataFrame) -> DataFrame:
    digests = materialize(docs.select("doc_id", text_digest(docs["text"]).alias("text_sha256")), "text-digests")
    winners = _frequent_groups(digests).select(
        F.col("text_sha256").alias("__digest"), F.col("keep_id").alias("__keep"), F.lit(True).alias("__hot")
    )
    rows = docs.withColumn("__digest", text_digest(docs["text"])).join(F.broadcast(winners), "__digest", "left")
    candidates = rows.where(F.col("__hot").isNull() | docs["doc_id"].eqNullSafe(F.col("__keep")))
    place = F.row_number().over(Window.partitionBy("__digest").orderBy(docs["doc_id"].asc_nulls_last()))
    return candidates.withColumn("__place", place).where("__place = 1").select(docs.columns)


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which row of each group stays."""
    return exact_copies(documents(spark, folder))
