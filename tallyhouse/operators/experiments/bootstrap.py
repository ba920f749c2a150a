"""Bootstrap confidence intervals for percentile differences between two experiment arms.

Resampling n ranked units with replacement is equivalent to drawing n uniform variates and taking the units
at those quantiles. A percentile of the resample depends on just two of the uniform order statistics, and
any subset of these can be sampled directly, as normalised sums of gamma variables (Devroye,
"Non-Uniform Random Variate Generation", 1986, chapter V). The units are therefore ranked once, and each
resample needs only a few lookups. The distribution is exactly that of the ordinary bootstrap, at the
cost of one sort instead of a copy of the data per resample.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import from_cents
from tallyhouse.operators.core.frames import (
    create_literal_df,
    union_by_name,
    union_with_labels,
)
from tallyhouse.operators.core.ranking import with_running_totals
from tallyhouse.operators.experiments.inference import ARMS
from tallyhouse.operators.profiling import compute_histogram
from tallyhouse.sources.workspace import store, materialize_if_large

QUARTILES = (25, 50, 75)
RESAMPLES, SEED = 1000, 341

_OBSERVED_RESAMPLE_ID = 0


def build_percentile_lookups(
    sample_size: int,
    percentiles: Sequence[int],
    resamples: int,
    rng: np.random.Generator,
) -> dict[str, np.ndarray]:
    """Return the two ranks to interpolate for each percentile of each resample, with weights in hundredths.

    Resample 0 is the observed sample itself.
    """
    lower_index, upper_weight = np.divmod(
        (sample_size - 1) * np.array(percentiles), 100
    )
    ranks = np.concatenate([lower_index + 1, np.minimum(lower_index + 2, sample_size)])
    unique_ranks, rank_index = np.unique(ranks, return_inverse=True)
    gaps = np.diff(unique_ranks, prepend=0, append=sample_size + 1)
    gamma_sums = rng.standard_gamma(gaps, size=(resamples, len(gaps))).cumsum(axis=1)
    sampled_ranks = np.ceil(
        sample_size * gamma_sums[:, rank_index] / gamma_sums[:, -1:]
    ).clip(1, sample_size)
    return {
        "resample": np.repeat(np.arange(resamples + 1), len(ranks)),
        "percentile": np.tile(percentiles, 2 * (resamples + 1)).astype(np.int32),
        "position": np.vstack([ranks, sampled_ranks]).astype(np.int64).ravel(),
        "weight": np.tile(
            np.concatenate([100 - upper_weight, upper_weight]), resamples + 1
        ),
    }


def resample_percentiles(
    units_df: DataFrame, percentiles: Sequence[int], resamples: int, seed: int
) -> DataFrame:
    """Return the `control` and `test` values per `percentile` and `resample`, in hundredths of a cent.

    `units_df` has one row per `ab_group` and `user_id`, with the amount in `cents`.
    """
    units_df = materialize_if_large(
        units_df.select("ab_group", "user_id", "cents"), "bootstrap-units"
    )
    arm_sizes = units_df.agg(
        *[F.count_if(F.col("ab_group") == arm) for arm in ARMS]
    ).first()
    tables = []
    for arm, size, rng in zip(
        ARMS, arm_sizes, np.random.default_rng(seed).spawn(len(ARMS))
    ):
        lookups = pa.table(
            build_percentile_lookups(max(size, 1), percentiles, resamples, rng)
        )
        tables.append(lookups.append_column("ab_group", pa.repeat(arm, len(lookups))))
    # Safe to broadcast: four rows per resample and percentile, regardless of the number of units.
    lookup_df = F.broadcast(
        units_df.sparkSession.createDataFrame(pa.concat_tables(tables))
    )

    ranked_df = with_running_totals(units_df, ["cents", "user_id"], ["ab_group"])
    weighted_cents = F.col("cents") * F.col("weight")
    return (
        ranked_df.join(lookup_df, ["ab_group", "position"])
        .groupBy("percentile", "resample")
        .agg(
            *[
                F.sum(F.when(F.col("ab_group") == arm, weighted_cents)).alias(arm)
                for arm in ARMS
            ]
        )
    )


def bootstrap_percentile_shift(
    units_df: DataFrame,
    percentiles: Sequence[int] = QUARTILES,
    resamples: int = RESAMPLES,
    seed: int = SEED,
    confidence: float = 0.95,
) -> DataFrame:
    """Return both arms' values, their difference and its confidence interval for each percentile of `cents`."""
    resampled_df = resample_percentiles(units_df, percentiles, resamples, seed)
    is_observed = F.col("resample") == _OBSERVED_RESAMPLE_ID
    diff = F.col("test") - F.col("control")
    ci_bounds = F.percentile(
        F.when(~is_observed, diff), [(1 - confidence) / 2, (1 + confidence) / 2]
    )
    agg_exprs = {
        "control_value": F.max(F.when(is_observed, F.col("control"))),
        "test_value": F.max(F.when(is_observed, F.col("test"))),
        "observed_diff": F.max(F.when(is_observed, diff)),
        "ci_low": ci_bounds[0],
        "ci_high": ci_bounds[1],
    }
    all_percentiles_df = create_literal_df(
        units_df.sparkSession, [{"percentile": value} for value in percentiles]
    )
    return (
        union_by_name([resampled_df, all_percentiles_df])
        .groupBy("percentile")
        .agg(
            *[from_cents(value / 100).alias(name) for name, value in agg_exprs.items()]
        )
        .withColumn("significant", (F.col("ci_low") > 0) | (F.col("ci_high") < 0))
    )


def compute_bootstrap_histogram(
    units_df: DataFrame,
    bins: int,
    percentiles: Sequence[int] = QUARTILES,
    resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute a histogram of the resampled differences used for each percentile's confidence interval."""
    resampled_df = resample_percentiles(units_df, percentiles, resamples, seed)
    replicates_df = store(
        resampled_df.filter(F.col("resample") != _OBSERVED_RESAMPLE_ID), "resamples"
    )
    diff = from_cents((F.col("test") - F.col("control")) / 100)
    histograms = {
        percentile: compute_histogram(
            replicates_df.filter(F.col("percentile") == percentile),
            diff,
            bins,
            "resamples",
        )
        for percentile in percentiles
    }
    return union_with_labels(histograms, "percentile")
