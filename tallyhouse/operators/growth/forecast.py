"""Forecast each user's 28-day revenue from their first-week activity."""

import math
from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_match, sum_or_zero
from tallyhouse.functions.dates import midnight
from tallyhouse.functions.money import from_cents
from tallyhouse.operators.growth.attribution import (
    get_orders_with_lifetime,
    with_lifetime,
)
from tallyhouse.sources.workspace import materialize_if_large

OBSERVED_DAYS, HORIZON_DAYS = 7, 28

_HASH_BUCKETS = 1 << 9

# L2 regularization strength: coefficients shrink as if this many additional users had shown no effect.
_PRIOR_USERS = 5


def build_first_week_dataset(
    visits: DataFrame, orders: DataFrame, holdout_from: date, immature_from: date
) -> DataFrame:
    """Return each user's first-week features, `revenue_28` and a `split` based on their first visit."""
    first_visits = visits.groupBy("user_id").agg(
        F.min("session_start").alias("first_ts")
    )
    first_visits = materialize_if_large(first_visits, "first-visits")
    lifetime = F.col("lifetime")
    first_ts = F.min("first_ts")
    split_rules = [
        ("train", first_ts < midnight(holdout_from)),
        ("holdout", first_ts < midnight(immature_from)),
    ]
    touchpoint = F.when(
        F.col("channel").isNotNull(), F.struct("session_start", "channel")
    )
    day_bit = F.call_function("shiftleft", F.lit(1), lifetime.cast("int"))
    engagement = (
        with_lifetime(
            visits.select("user_id", "session_start", "channel"),
            "session_start",
            first_visits,
        )
        .filter(lifetime < OBSERVED_DAYS)
        .groupBy("user_id")
        .agg(
            first_match(split_rules, "young").alias("split"),
            F.min(touchpoint)["channel"].alias("channel"),
            F.bit_count(F.bit_or(day_bit)).alias("active_days"),
        )
    )
    payments = (
        get_orders_with_lifetime(orders, first_visits)
        .filter(lifetime < HORIZON_DAYS)
        .groupBy("user_id")
        .agg(
            F.count_if(lifetime < OBSERVED_DAYS).alias("orders_7"),
            from_cents(sum_or_zero("cents", where=lifetime < OBSERVED_DAYS)).alias(
                "revenue_7"
            ),
            from_cents(sum_or_zero("cents")).alias("revenue_28"),
        )
    )
    return engagement.join(payments, "user_id", "left").fillna(0)


def _with_features(users: DataFrame) -> DataFrame:
    """Add hashed `features`. Order counts and revenue are log-transformed to limit the effect of outliers."""
    has_paid = F.col("orders_7") > 0
    revenue = F.col("revenue_7")
    feature_exprs = {
        "paid": has_paid.cast("double"),
        "log_orders": F.log1p("orders_7"),
        "log_revenue": F.signum(revenue) * F.log1p(F.abs(revenue)),
        "channel_and_paid": F.to_json(F.struct("channel", has_paid)),
    }
    input_cols = [*feature_exprs, "active_days"]
    hasher = FeatureHasher(
        numFeatures=_HASH_BUCKETS, inputCols=input_cols, outputCol="features"
    )
    return hasher.transform(users.withColumns(feature_exprs))


def build_training_targets(users: DataFrame, clip_multiple: float | None) -> DataFrame:
    """Return training users with the `later_revenue` target (revenue after week one) and an `is_clipped` flag.

    Targets are winsorised at `clip_multiple` times the geometric mean of their non-zero absolute values, so
    that a single bot's payments do not inflate the forecast for similar users. Pass None to disable clipping.
    """
    training = users.filter(F.col("split") == "train")
    target = F.col("revenue_28") - F.col("revenue_7")
    clip_limit = math.inf
    if clip_multiple is not None:
        (geometric_mean,) = training.agg(F.exp(F.avg(F.ln(F.abs(target))))).first()
        clip_limit = round(clip_multiple * (geometric_mean or 0.0), 2)
    clipped = F.greatest(F.lit(-clip_limit), F.least(target, F.lit(clip_limit)))
    return training.withColumns(
        {"later_revenue": clipped, "is_clipped": F.abs(target) > clip_limit}
    )


def clipped_targets(training: DataFrame) -> DataFrame:
    """Report how many targets `build_training_targets` clipped, and at what threshold."""
    return training.agg(
        F.count("*").alias("training_users"),
        F.count_if("is_clipped").alias("clipped_users"),
        F.max(F.when(F.col("is_clipped"), F.abs("later_revenue"))).alias("clipped_at"),
    )


def forecast_revenue(users: DataFrame, training: DataFrame) -> DataFrame:
    """Compute `predicted_28` as first-week revenue plus a ridge regression estimate of the remainder.

    The model is fitted to the output of `build_training_targets` in a single pass, using the normal equations.
    """
    if num_training_users := training.count():
        estimator = LinearRegression(
            labelCol="later_revenue",
            solver="normal",
            regParam=_PRIOR_USERS / num_training_users,
            standardization=False,
        )
        scored = estimator.fit(_with_features(training)).transform(
            _with_features(users)
        )
    else:
        scored = users.withColumn("prediction", F.lit(0.0))
    predicted = F.round(F.col("revenue_7") + F.col("prediction"), 6).alias(
        "predicted_28"
    )
    return scored.select("user_id", "split", "revenue_7", "revenue_28", predicted)


def compute_holdout_mse(forecast: DataFrame) -> DataFrame:
    """Compute holdout MSE for the model and two baselines: the training mean and first-week revenue."""
    actual = F.col("revenue_28")
    training_mean = (
        forecast.filter(F.col("split") == "train").agg(F.avg(actual)).scalar()
    )
    holdout = forecast.filter(F.col("split") == "holdout").withColumn(
        "training_mean", training_mean
    )

    def mean_squared_error(prediction_col: str) -> Column:
        return F.avg((F.col(prediction_col) - actual) ** 2)

    return holdout.agg(
        F.count("*").alias("holdout_users"),
        mean_squared_error("predicted_28").alias("model_mse"),
        mean_squared_error("training_mean").alias("training_mean_mse"),
        mean_squared_error("revenue_7").alias("first_week_mse"),
        F.sum("predicted_28").alias("predicted_total"),
        F.sum(actual).alias("actual_total"),
    )
