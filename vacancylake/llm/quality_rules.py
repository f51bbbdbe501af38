"""Quality rules for documents: counts within a text, and lines that many documents of a source share.

Fixed rules reject texts that are short or repeat themselves. Beyond them, lines are compared across
documents: normalised lines are hashed, the distinct texts of a source that hold a line are counted,
lines above the limits are taken out, and a document of which too little remains is rejected. Equal
texts count once, so a document is not rejected for having copies.

Words are runs of characters other than white space. A null text has no words and is rejected. Repeated
rows and null ids are judged like any others. An empty table gives an empty result. Rows without a
source form one source. Further columns are ignored. Windows of three words and lines are compared by
64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.llm.common import SPACES, documents
from vacancylake.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line is boilerplate if at least this many distinct texts of a source hold it, and this share of them.
MIN_LINE_TEXTS = 20
MIN_LINE_SHARE = 0.002
# A document is depleted if less than this share of its words remains.
MIN_REMAINING_SHARE = 0.3

SYMBOLS = r"[^#*$%&|<>]+"
WORD = r"[^\x20\x09-\x0D]"


def _covered(starts: F.Column) -> F.Column:
    """Number of words in the three-word windows that begin at these ascending places."""
    gaps = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
    return F.aggregate(gaps, F.lit(0), lambda total, n: total + n)


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """``rows`` with n_repeat_words: words inside three-word windows found twice or more in ``words``.

    Windows are compared by hash. Only a text with equal hashes has them sorted with their places.
    """
    window = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    hashed = rows.withColumn("windows", F.slice(window, 1, F.greatest(F.size("words") - 2, F.lit(0))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    places = F.sequence(F.lit(0), F.size("windows") - 1)
    ordered = hashed.withColumn("ordered", F.when(repeats, F.sort_array(F.arrays_zip(F.col("windows").alias("key"), places.alias("at")))))
    same = lambda found, i: found["key"].eqNullSafe(F.get("ordered", i)["key"])
    twice = F.filter("ordered", lambda found, i: same(found, i - 1) | same(found, i + 1))
    found = ordered.withColumn("starts", F.sort_array(twice["at"]))
    return found.withColumn("n_repeat_words", F.coalesce(_covered(F.col("starts")), F.lit(0)).cast("bigint"))


def text_measures(docs: DataFrame) -> DataFrame:
    """Per row: a row number, doc_id, source, counts within the text, and its lines.

    ``lines`` holds (line, words) of each line that has a word: the hash of its normalised text and its
    number of words.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), docs["doc_id"], docs["source"],
        F.coalesce(docs["text"], F.lit("")).alias("text"),
    )
    split = rows.withColumns({
        "words": F.array_remove(F.split("text", SPACES), ""),
        "full_lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
    })
    plain = F.transform("full_lines", lambda line: F.trim(F.regexp_replace(F.lower(line), SPACES, " ")))
    lines = F.transform("plain", lambda line: F.struct(F.xxhash64(line).alias("line"), F.size(F.split(line, " ")).alias("words")))
    return with_repeated_words(split).withColumn("plain", plain).select(
        "row", "doc_id", "source", F.xxhash64("text").alias("text_hash"),
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_repeat_words",
        F.length(F.regexp_replace("text", SYMBOLS, "")).cast("bigint").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("bigint").alias("n_dup_lines"),
        lines.alias("lines"),
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, the verdict of the fixed rules, and whether it is kept."""
    measures = materialize(text_measures(docs), "text-measures")
    lines = measures.select("row", F.coalesce("source", F.lit("")).alias("source"), "text_hash", F.explode("lines").alias("x"))
    lines = lines.select("row", "source", "text_hash", "x.line", "x.words")
    texts = measures.select(F.coalesce("source", F.lit("")).alias("source"), "text_hash").distinct()
    texts = texts.groupBy("source").agg(F.count(F.lit(1)).alias("texts"))
    common = (
        lines.select("source", "line", "text_hash").distinct()
        .groupBy("source", "line").agg(F.count(F.lit(1)).alias("held_by"))
        .where(F.col("held_by") >= MIN_LINE_TEXTS)
        .join(texts, "source")
        .where(F.col("held_by") >= MIN_LINE_SHARE * F.col("texts"))
        .select("source", "line")
    )
    removed = lines.join(common, ["source", "line"]).groupBy("row").agg(F.sum("words").alias("removed"))
    judged = measures.join(removed, "row", "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (left >= MIN_REMAINING_SHARE * F.col("n_words"))).alias("kept"),
        left.alias("words_left"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that decide it."""
    return judge_documents(documents(spark, folder))
