"""Per-arm metrics from exact totals that can be updated incrementally by adding and retracting users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import amount_per, from_cents
from tallyhouse.functions.ratios import ratio, to_wide_integer
from tallyhouse.operators.experiments.events import explode_arms


def aggregate_arm_totals(users: DataFrame, sign: int = 1) -> DataFrame:
    """Sum `aggregate_user_outcomes` output by arm. Pass `sign=-1` to negate the totals for retraction."""
    aggs = {
        "users": F.count("*"),
        "mixed_users": F.count_if(F.col("in_control") & F.col("in_test")),
        "registered": F.count_if("registered"),
        "first_depositors": F.count_if("first_deposit"),
        "second_depositors": F.count_if("second_deposit"),
        "cents": F.sum("cents"),
        "squares": F.sum(to_wide_integer("cents") * F.col("cents")),
    }
    return (
        explode_arms(users)
        .groupBy("ab_group")
        .agg(*[(sign * agg).alias(name) for name, agg in aggs.items()])
    )


def compute_arm_metrics(totals: DataFrame) -> DataFrame:
    """Return user and conversion counts, ARPU and deposit standard deviation from `aggregate_arm_totals`."""
    users, cents = F.col("users"), F.col("cents")
    variance_numerator = (
        F.col("squares") * users - to_wide_integer(cents) * cents
    ).cast("double")
    stddev = from_cents(F.sqrt(ratio(variance_numerator / users, users - 1)))
    return totals.withColumns(
        {"arpu": amount_per(cents, users), "deposit_std": stddev}
    ).drop("cents", "squares")
