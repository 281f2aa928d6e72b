"""Predict high engagement for new posts with logistic regression on hashed features."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.engagement import is_high_engagement
from postlake.functions.text import link_host, words
from postlake.functions.times import utc_hour
from postlake.models.backtest import BacktestResult, split_by_creation
from postlake.runtime.scratch import held, materialize, scratch_folder

# Feature hashing keeps the model size fixed regardless of the number of words, authors and hosts.
FEATURE_COUNT = 2**16

# L2 regularization strength, expressed as an equivalent number of posts.
_PRIOR_POSTS = 5.0


def with_features(posts: DataFrame) -> DataFrame:
    """Add a ``features`` vector using only information available when the post is created."""
    feature_cols = {
        "community": F.col("community"),
        "author": F.col("author"),
        "host": link_host(F.col("url")),
        "time_of_day": F.floor(utc_hour(F.col("created_utc")) / 3),
        "video": F.col("is_video"),
        "adult": F.col("over_18"),
        "question": F.col("title").contains("?"),
        "has_body": F.col("selftext") != "",
        "title_size": F.floor(F.log1p(F.length("title"))),
        "body_size": F.floor(F.log1p(F.length("selftext"))),
    }
    feature_tokens = [
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in feature_cols.items()
    ]
    tokenized_df = posts.withColumn(
        "tokens", F.concat(F.array(*feature_tokens), words(F.col("title")))
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=FEATURE_COUNT
    )
    return hashing_tf.setBinary(True).transform(tokenized_df).drop("tokens")


def predict(train_df: DataFrame, posts: DataFrame) -> DataFrame:
    """Train on ``train_df`` and add the ``probability`` of high engagement to ``posts``.

    If either class is missing from the training data, every post gets the smoothed base rate.
    """
    label = is_high_engagement().cast("double").alias("label")
    with held(
        with_features(train_df).select("features", label), high=F.sum("label")
    ) as examples:
        total = examples.count
        positives = examples.measures["high"] or 0
        if positives in (0, total):
            return posts.withColumn("probability", F.lit((positives + 1) / (total + 2)))
        estimator = LogisticRegression(
            regParam=_PRIOR_POSTS / total, standardization=False, tol=1e-3
        )
        # Save and reload the model: a freshly fitted one references the SparkSession, which cannot
        # always be serialized to executors.
        model_path = f"{scratch_folder(posts.sparkSession, 'model').path}/engagement"
        estimator.setProbabilityCol("odds").fit(examples.rows).save(model_path)
    model = LogisticRegressionModel.load(model_path)
    probability = vector_to_array("odds")[1].alias("probability")
    return model.transform(with_features(posts)).select(*posts.columns, probability)


def backtest(posts: DataFrame, cutoff: dt.date) -> BacktestResult:
    """Train on posts created before ``cutoff`` and evaluate ROC AUC on later posts."""
    scored_df = predict(*split_by_creation(posts, cutoff))
    predictions = materialize(
        scored_df.select(
            "id", is_high_engagement().alias("high_engagement"), "probability"
        ),
        high=F.count_if("high_engagement"),
    )
    auc = None
    if 0 < predictions.measures["high"] < predictions.count:
        labelled_df = predictions.rows.withColumn(
            "label", F.col("high_engagement").cast("double")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            labelled_df
        )
    return BacktestResult(predictions.rows, {"area_under_roc": auc})
