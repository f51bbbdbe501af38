"""Advertisements whose texts best fit a question, as evidence for an answer.

Texts are ranked by BM25: a word of the question counts more the fewer texts hold it, and less with each repetition
and in long texts. Each text is reduced to its length and the words that some question asks for before anything is
shuffled. The questions are a parameter, so their words are few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.functions.text import with_value
from vacancylake.operators.vacancies import words_of
from vacancylake.session import materialize

QUESTIONS = (
    "Are there advertisements that mention Copilot Studio?",
    "What skills do employers commonly expect from junior AI engineers?",
    "Which locations have the most English-friendly AI vacancies?",
)
BEST = 20
# How fast repetitions of a word stop counting, and how much a text's length matters.
REPETITION = 1.2
LENGTH = 0.75


def question_evidence(ads: DataFrame, texts: DataFrame, questions: Sequence[str] = QUESTIONS) -> DataFrame:
    """The best active advertisements for each question, with rank and score; ties go to the smaller id."""
    asked = ads.sparkSession.createDataFrame(list(enumerate(questions, 1)), "question_no int, question string")
    asked = asked.select("question_no", F.explode(F.array_distinct(words_of(F.col("question")))).alias("word"))
    wanted = F.array(*[F.lit(row.word) for row in asked.select("word").distinct().collect()]).cast("array<string>")

    whole = ads.where("active_status").select("job_id", "title").join(texts.select("job_id", "text"), "job_id", "left")
    reduced = with_value(
        words_of(F.concat_ws(" ", "title", "text")),
        lambda words: F.struct(F.size(words).alias("length"), F.filter(words, lambda word: F.array_contains(wanted, word)).alias("found")),
    )
    documents = materialize(whole.select("job_id", reduced.alias("of")).select("job_id", "of.*"), "question-words")
    n_documents, mean_length = documents.agg(F.count(F.lit(1)), F.avg("length")).first()

    times = documents.select("job_id", "length", F.explode("found").alias("word")).groupBy("job_id", "length", "word").agg(F.count(F.lit(1)).alias("f"))
    holders = times.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(n_documents) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    damping = REPETITION * (1 - LENGTH + LENGTH * F.col("length") / F.lit(mean_length))
    weight = rarity * (REPETITION + 1) * F.col("f") / (F.col("f") + damping)
    terms = F.broadcast(asked.join(holders, "word"))  # no more rows than words in the questions
    scores = times.join(terms, "word").groupBy("question_no", "job_id").agg(F.sum(weight).alias("score"))
    best_first = Window.partitionBy("question_no").orderBy(F.round("score", 6).desc(), "job_id")
    return scores.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= BEST).select("question_no", "rank", "job_id", "score")
