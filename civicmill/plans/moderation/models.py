"""ML models of platform behaviour. They are trained on aggregates, so the facts are scanned only once."""

import math
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmill.functions.columns import count_flags
from civicmill.operators.aggregates import flag_totals
from civicmill.operators.filters import filter_in
from civicmill.plans.moderation.facts import FULLY_AUTOMATED, filter_attributed
from civicmill.session import run_concurrently
from civicmill.sources.moderation_schema import CATEGORY_LABELS, CODE_LABELS
from civicmill.sources.scratch import checkpoint, materialize_measured

AUTOMATION_FEATURES = ["platform_name", "source_type", "flag"]

# Features are hashed, so the model's size does not grow with the number of platforms.
_NUM_HASH_FEATURES = 1 << 14
_PROBABILITY_EPSILON = 1e-6

# Each attempt fits k-means with several seeds concurrently. Retry only if every fit has an empty cluster.
_STARTS_PER_ATTEMPT = 3
_MAX_ATTEMPTS = 10
_PLATFORMS_PER_PARTITION = 200_000


def build_automation_examples(facts: DataFrame, held_out: Column) -> DataFrame:
    """Count total (``n_rows``) and fully automated (``n_fully``) examples per platform, source and category.

    Each row with all three features is one example, regardless of ``count``. ``held_out`` marks the test set.
    """
    labelled = filter_in(facts, "automated_decision", CODE_LABELS["automated_decision"])
    complete_rows = labelled.dropna(
        subset=["platform_name", "source_type", "application_date"]
    )
    category = F.expr(
        f"CASE {' '.join(f'WHEN {flag} THEN {flag!r}' for flag in CATEGORY_LABELS)} END"
    )
    return (
        complete_rows.filter(count_flags(CATEGORY_LABELS) == 1)
        .groupBy(
            "platform_name",
            "source_type",
            category.alias("flag"),
            held_out.alias("held_out"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("automated_decision") == FULLY_AUTOMATED).alias("n_fully"),
        )
    )


def fit_automation_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on hashed features, which lets it score unseen platforms."""
    weighted_examples = examples.selectExpr(
        *AUTOMATION_FEATURES,
        "stack(2, 1D, n_fully, 0D, n_rows - n_fully) AS (label, weight)",
    )
    hasher = FeatureHasher(
        inputCols=AUTOMATION_FEATURES,
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="weight",
        probabilityCol="chances",
        regParam=0.002,
        maxIter=30,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_examples)


def score_automation(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Add the ``probability`` of full automation, clipped to exclude 0 and 1. Defaults to 0.5 if ``model`` is None."""
    if model is None:
        return examples.withColumn("probability", F.lit(0.5))
    probability = vector_to_array(F.col("chances"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
    return model.transform(examples).select(
        *examples.columns, clipped.alias("probability")
    )


def evaluate_log_loss(predictions: DataFrame, base_rate: float) -> dict:
    """Compute mean log loss for the predictions and for a baseline that always predicts the training base rate."""

    def log_loss(probability: Column) -> Column:
        n_negative = F.col("n_rows") - F.col("n_fully")
        return -F.sum(
            F.col("n_fully") * F.log(probability) + n_negative * F.log1p(-probability)
        ) / F.sum("n_rows")

    baseline = F.lit(
        min(max(base_rate, _PROBABILITY_EPSILON), 1 - _PROBABILITY_EPSILON)
    )
    return (
        predictions.agg(
            log_loss(F.col("probability")).alias("test_loss"),
            log_loss(baseline).alias("constant_loss"),
        )
        .first()
        .asDict()
    )


def build_category_profiles(facts: DataFrame) -> DataFrame:
    """Build a ``profile`` array per platform, holding each category's share of its ``category_actions``."""
    totals = flag_totals(
        filter_attributed(facts), CATEGORY_LABELS, "count", ["platform_name"]
    )
    totals = totals.withColumn(
        "category_actions", F.expr(" + ".join(CATEGORY_LABELS))
    ).filter("category_actions > 0")
    shares = F.expr(
        f"array({', '.join(f'{flag} / category_actions' for flag in CATEGORY_LABELS)})"
    )
    return totals.select("platform_name", "category_actions", shares.alias("profile"))


def cluster_platforms(profiles: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Assign each platform to one of ``k`` clusters by profile and compute its distance to the centroid.

    Clusters are numbered by their minimum platform name. With fewer than ``k`` distinct profiles, each forms a cluster.
    """
    profiles, metrics = materialize_measured(profiles, platforms=F.count("*"))
    if profiles.select("profile").distinct().count() <= k:
        assignments = profiles.withColumn("cluster", F.xxhash64("profile"))
    else:
        assignments = _fit_best_k_means(
            profiles,
            math.ceil(metrics["platforms"] / _PLATFORMS_PER_PARTITION),
            k,
            seed,
        )

    clusters = assignments.groupBy("cluster").agg(
        F.min("platform_name").alias("first_name"),
        vector_to_array(Summarizer.mean(array_to_vector(F.col("profile")))).alias(
            "centre"
        ),
    )
    # At most k rows, so the unpartitioned window and the broadcast are safe.
    numbered_clusters = F.broadcast(
        clusters.withColumn(
            "cluster_no", F.row_number().over(Window.orderBy("first_name"))
        )
    )
    distance = F.expr(
        "sqrt(aggregate(zip_with(profile, centre, (p, c) -> (p - c) * (p - c)), 0D, (a, b) -> a + b))"
    )
    return assignments.join(numbered_clusters, "cluster").select(
        "platform_name", "category_actions", "cluster_no", distance.alias("distance")
    )


def _fit_best_k_means(
    profiles: DataFrame, num_partitions: int, k: int, seed: int
) -> DataFrame:
    """Run k-means to convergence with several seeds and apply the lowest-cost model that has no empty clusters."""
    # Random initialisation depends on partitioning and row order, so fix both for reproducibility.
    repartitioned = profiles.repartition(
        num_partitions, "platform_name"
    ).sortWithinPartitions("platform_name")
    features = checkpoint(
        repartitioned.withColumn("features", array_to_vector(F.col("profile")))
    )

    def fit(seed_offset: int) -> KMeansModel:
        return KMeans(
            k=k,
            seed=seed + seed_offset,
            initSteps=k,
            tol=0.0,
            maxIter=500,
            predictionCol="cluster",
        ).fit(features)

    for attempt in range(_MAX_ATTEMPTS):
        seed_offsets = range(
            attempt * _STARTS_PER_ATTEMPT, (attempt + 1) * _STARTS_PER_ATTEMPT
        )
        models = run_concurrently(
            profiles.sparkSession,
            *[partial(fit, seed_offset) for seed_offset in seed_offsets],
        )
        valid_models = [
            model
            for model in models
            if sum(size > 0 for size in model.summary.clusterSizes) == k
        ]
        if valid_models:
            return min(
                valid_models, key=lambda model: model.summary.trainingCost
            ).transform(features)
    raise RuntimeError(
        f"k-means left a cluster empty from every start; try fewer than {k} clusters"
    )
