"""Predict a respondent's user type from the response text."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.functions.columns import string_array
from civicmill.functions.text import words
from civicmill.operators.joins import lookup
from civicmill.sources.scratch import materialize_measured

# Number of feature hashing buckets, which bounds the model size regardless of vocabulary size.
NUM_WORD_FEATURES = 1 << 20
# A word is discriminative if it occurs in at least this many responses and its chi-squared statistic is
# more than this many standard deviations above the value expected under independence.
_MIN_RESPONSES = 10
_MIN_DEVIATIONS = 4.5


def assign_train_test_split(details: DataFrame) -> DataFrame:
    """Assign each response with text to a ``subset``.

    Responses without a user type are 'unlabelled'. The rest are split by reference number into 'test' (20%) and
    'train'.
    """
    is_holdout = F.right("feedback_reference", F.lit(1)).isin("0", "5")
    subset = (
        F.when(F.col("user_type") == "", "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    return details.filter("feedback_text <> ''").select(
        "feedback_url", subset.alias("subset"), "user_type", "feedback_text"
    )


def select_discriminative_words(train_df: DataFrame) -> list[str]:
    """Select the hashed ``words`` associated with ``user_type`` using a chi-squared test.

    Most words reflect the consultation's subject and would otherwise dominate the features.
    """
    occurrences = train_df.select(
        "user_type", F.explode(F.array_distinct("words")).alias("word")
    )
    counts, metrics = materialize_measured(
        occurrences.groupBy("user_type", "word").agg(F.count("*").alias("observed")),
        total=F.sum("observed"),
    )
    class_shares = counts.groupBy("user_type").agg(
        (F.sum("observed") / metrics["total"]).alias("share")
    )
    chi2_scores = (
        lookup(counts, class_shares, ["user_type"])
        .groupBy("word")
        .agg(
            F.expr("sum(observed) AS n"),
            F.expr(
                "sum(pow(observed, 2) / share) / sum(observed) - sum(observed) AS chi2"
            ),
        )
    )
    dof = max(class_shares.count() - 1, 1)
    significant_words = chi2_scores.filter(
        (F.col("n") >= _MIN_RESPONSES)
        & (F.col("chi2") > dof + _MIN_DEVIATIONS * math.sqrt(2 * dof))
    )
    return sorted(row.word for row in significant_words.select("word").collect())


def fit_classifier(train_df: DataFrame) -> PipelineModel:
    """Fit a Naive Bayes classifier on the discriminative words of ``feedback_text``.

    If there are none, the model always predicts the majority class.
    """
    train_df = _with_hashed_words(train_df)
    stages = [
        CountVectorizerModel.from_vocabulary(
            select_discriminative_words(train_df) or [""],
            inputCol="words",
            outputCol="features",
        ),
        StringIndexer(inputCol="user_type", outputCol="label", handleInvalid="keep"),
        NaiveBayes(),
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict_user_types(model: PipelineModel | None, responses: DataFrame) -> DataFrame:
    """Add a ``predicted_type`` column, which is null only when ``model`` is None."""
    if model is None:
        return responses.withColumn("predicted_type", F.lit(None).cast("string"))
    user_types = string_array(model.stages[-2].labels)
    predicted_type = user_types[F.col("prediction").cast("int")]
    return model.transform(_with_hashed_words(responses)).select(
        *responses.columns, predicted_type.alias("predicted_type")
    )


def evaluate_accuracy(model: PipelineModel, predictions: DataFrame) -> dict:
    """Return the test accuracy of the model and of a baseline that always predicts the majority training class."""
    majority_class = model.stages[-2].labels[0]
    return (
        predictions.filter("subset = 'test'")
        .agg(
            F.avg((F.col("user_type") == F.col("predicted_type")).cast("double")).alias(
                "test_accuracy"
            ),
            F.avg((F.col("user_type") == majority_class).cast("double")).alias(
                "baseline_accuracy"
            ),
        )
        .first()
        .asDict()
    )


def _with_hashed_words(responses: DataFrame) -> DataFrame:
    # Lowercase, then uppercase, so that both forms of sharp s (U+00DF, U+1E9E) normalize to SS.
    feature_indices = F.transform(
        words(F.upper(F.lower("feedback_text"))),
        lambda word: F.pmod(F.xxhash64(word), NUM_WORD_FEATURES),
    )
    return responses.withColumn("words", feature_indices.cast("array<string>"))
