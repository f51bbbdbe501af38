"""Role-family classifier learnt from advertisement titles and skills.

Features are hashed title words and skill names (no dictionary to collect), and the model is
multinomial naive Bayes, whose training is one distributed aggregation of feature counts per
class. Advertisements whose ``job_id`` is a multiple of ``holdout_modulus`` are held out and
predicted; the others train the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every fifth advertisement (by id) is held out for prediction.
HOLDOUT_MODULUS = 5
NUM_FEATURES = 1 << 18


def _tokens(ads: DataFrame) -> DataFrame:
    words = F.filter(F.split(F.lower(F.col("title")), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    skills = F.transform(F.coalesce(F.col("skills"), F.array().cast("array<string>")), lambda s: F.concat(F.lit("skill:"), F.lower(F.trim(s))))
    return ads.withColumn("_tokens", F.concat(words, skills))


def role_family_classifier(ads: DataFrame, holdout_modulus: int = HOLDOUT_MODULUS, smoothing: float = 0.5) -> DataFrame:
    """Predicted role family of each held-out advertisement."""
    featured = _tokens(ads.select("job_id", "title", "skills", "role_family"))
    held = F.col("job_id") % holdout_modulus == 0
    train = featured.filter(~held & F.col("role_family").isNotNull())
    test = featured.filter(held)
    indexer = StringIndexer(inputCol="role_family", outputCol="_label", handleInvalid="skip").fit(train)
    tf = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=NUM_FEATURES)
    nb = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_prediction", smoothing=smoothing, modelType="multinomial")
    model = Pipeline(stages=[tf, nb]).fit(indexer.transform(train))
    back = IndexToString(inputCol="_prediction", outputCol="predicted_role", labels=indexer.labels)
    predicted = back.transform(model.transform(test.drop("role_family")))
    return predicted.select("job_id", "predicted_role")
