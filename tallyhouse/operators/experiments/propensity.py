"""Propensity model that predicts whether a first-time investor will make a second deposit."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.ratios import ratio
from tallyhouse.operators.experiments.events import is_event
from tallyhouse.sources.workspace import store

FEATURES = ["ab_group", "risk_level", "platform", "country_code"]

_HASH_BUCKETS = 1 << 9

# L2 regularisation strength, expressed as a number of additional users showing no effect.
_PRIOR_USERS = 30

# Weight each user gives to the opposite label, which keeps probabilities away from 0 and 1.
_LABEL_SMOOTHING = 0.001


def build_investor_dataset(events: DataFrame, holdout_start: date) -> DataFrame:
    """Return one row per user who bought an asset, with first-purchase features, `split` and `label`."""
    nulls_last_keys = [key for name in FEATURES for key in (F.isnull(name), name)]
    purchase = F.when(
        is_event("asset_purchase"), F.struct("event_ts", *nulls_last_keys)
    )
    users = events.groupBy("user_id").agg(
        F.min(purchase).alias("first"),
        F.when(F.min("first_dt") < holdout_start, "train")
        .otherwise("holdout")
        .alias("split"),
        F.bool_or(is_event("second_deposit")).alias("label"),
    )
    feature_cols = [f"first.{name}" for name in FEATURES]
    return users.filter(F.col("first").isNotNull()).select(
        "user_id", *feature_cols, "split", "label"
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Hash each feature and the arm-risk interaction into `features`, treating null as its own category."""
    terms = {f"{name}_term": [name] for name in FEATURES} | {
        "arm_risk_term": FEATURES[:2]
    }
    encoded = df.withColumns(
        {term: F.to_json(F.struct(*cols)) for term, cols in terms.items()}
    )
    hasher = FeatureHasher(
        numFeatures=_HASH_BUCKETS, inputCols=list(terms), outputCol="features"
    )
    return hasher.transform(encoded)


def score_investors(users: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training split and add each user's predicted `probability`.

    Users with identical features are aggregated into one weighted row, so training iterations do not
    rescan the user-level data.
    """
    positives = F.count_if("label")
    user_count = F.count("*")
    smoothed = positives + _LABEL_SMOOTHING * (user_count - 2 * positives)
    grouped = users.filter(F.col("split") == "train").groupBy(FEATURES)
    train_df = store(
        grouped.agg((smoothed / user_count).alias("label"), user_count.alias("weight")),
        "training-cells",
    )
    num_train_users = train_df.agg(F.sum("weight")).first()[0]
    if not num_train_users:
        return users.withColumn("probability", F.lit(0.5))

    estimator = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        regParam=_PRIOR_USERS / num_train_users,
        predictionCol="probability",
    )
    predictions = estimator.fit(_with_features(train_df)).transform(
        _with_features(users)
    )
    return predictions.select(*users.columns, "probability")


def compute_holdout_log_loss(predictions: DataFrame) -> DataFrame:
    """Compute mean holdout log loss for the model and for a baseline of smoothed rates by arm and risk."""
    counts = predictions.groupBy(
        "ab_group", "risk_level", "split", "label", "probability"
    ).count()
    label, user_count = F.col("label"), F.col("count")
    train_count = F.when(F.col("split") == "train", user_count).otherwise(0)
    arm_risk_window = Window.partitionBy("ab_group", "risk_level")
    positives = F.sum(train_count * label.cast("int")).over(arm_risk_window)
    counts = counts.withColumn(
        "baseline", (positives + 1) / (F.sum(train_count).over(arm_risk_window) + 2)
    )

    def mean_log_loss(probability: Column) -> Column:
        likelihood = F.when(label, probability).otherwise(1 - probability)
        return ratio(F.sum(-F.ln(likelihood) * user_count), F.sum(user_count))

    return counts.filter(F.col("split") == "holdout").agg(
        F.sum(user_count).alias("holdout_users"),
        mean_log_loss(F.col("probability")).alias("model_log_loss"),
        mean_log_loss(F.col("baseline")).alias("baseline_log_loss"),
    )
