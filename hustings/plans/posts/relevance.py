"""Train a relevance classifier to find on-topic posts that the search phrases miss."""

import logging

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.phrases import Phrases, contains_phrase, phrase_words
from hustings.functions.words import words
from hustings.settings import STOPWORDS
from hustings.sources.scratch import materialize, materialize_with

log = logging.getLogger(__name__)


def score_relevance(
    posts: DataFrame, phrases: Phrases, hold_out_every: int = 5
) -> tuple[DataFrame, float | None]:
    """Score each post's similarity to posts containing a phrase, ignoring the phrases' own words.

    Trains a fixed-size naive Bayes model, holding out posts whose ID is divisible by
    ``hold_out_every``. Returns the scores for all posts and the ROC AUC on the held-out set,
    which is ``None`` unless that set contains both classes.
    """
    # Splitting on apostrophes stops phrase words from leaking into features, but leaves an "s".
    tokens = words(F.replace("text", F.lit("'"), F.lit(" ")))
    excluded_words = [*phrase_words(phrases), *STOPWORDS, "s"]
    labelled = (
        posts.where("text IS NOT NULL")
        .groupBy("tweet_id")
        .agg(F.min("text").alias("text"))
        .select(
            "tweet_id",
            contains_phrase("text", phrases).cast("double").alias("label"),
            (F.col("tweet_id") % hold_out_every == 0).alias("held_out"),
            F.array_except(tokens, F.lit(excluded_words)).alias("words"),
        )
    )
    examples, (train_labels, test_labels) = materialize_with(
        HashingTF(inputCol="words", outputCol="features")
        .transform(labelled)
        .drop("words"),
        F.expr(
            "array(collect_set(if(held_out, NULL, label)), collect_set(if(held_out, label, NULL)))"
        ),
    )
    if len(train_labels) == 2:
        model = NaiveBayes(predictionCol="").fit(examples.where("NOT held_out"))
        scored = model.transform(examples).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        scored = examples.withColumn("score", F.lit(max(train_labels, default=0.0)))
    scored = materialize(scored.select("tweet_id", "label", "held_out", "score"))

    auc = None
    if len(test_labels) == 2:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        auc = evaluator.evaluate(scored.where("held_out"))
    log.info("area under the ROC curve on held-out posts: %s", auc)
    return (
        scored.selectExpr("tweet_id", "label = 1 AS has_phrase", "held_out", "score"),
        auc,
    )
