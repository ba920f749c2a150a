"""Data quality checks that each date of a mart must pass before it is published."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.core.frames import union_and_sum, union_with_labels
from tallyhouse.operators.listening.marts import MEASURES, Mart
from tallyhouse.sources.dated_table import BUSINESS_DATE_COLUMN, create_dates_df

NO_DATA = "no_data"
DUPLICATE_KEY = "duplicate_key"


def _row_violation_rules() -> dict[str, Column]:
    """Return predicates that match invalid rows, keyed by violation name."""
    negative_rules = {f"negative_{name}": F.col(name) < 0 for name in MEASURES}
    return negative_rules | {
        "users_exceed_sessions": F.col("unique_users") > F.col("sessions")
    }


def _count_violations_per_key(mart: Mart, df: DataFrame) -> DataFrame:
    per_key = df.groupBy(BUSINESS_DATE_COLUMN, *mart.key).agg(
        F.count("*").alias("row_count"),
        F.sum(F.pmod(F.hash(*df.columns), 1024)).alias("checksum"),
        *[
            F.count_if(predicate).alias(name)
            for name, predicate in _row_violation_rules().items()
        ],
        (F.count("*") - 1).alias(DUPLICATE_KEY),
    )
    return per_key.drop(*mart.key)


def count_violations(
    marts: Mapping[Mart, DataFrame], dates: Collection[date]
) -> DataFrame:
    """Return one row per mart and expected date, with its `row_count` and a `violations` count per check.

    `checksum` forces the scan to read every column, so that corruption anywhere in a file surfaces here.
    """
    key_counts = union_with_labels(
        {mart.name: _count_violations_per_key(mart, marts[mart]) for mart in marts},
        "mart",
    )
    mart_names = F.explode(F.lit([mart.name for mart in marts]))
    expected_dates = create_dates_df(key_counts.sparkSession, dates).withColumn(
        "mart", mart_names
    )
    per_date = union_and_sum(
        [key_counts, expected_dates], ["mart", BUSINESS_DATE_COLUMN]
    ).fillna(0)
    check_names = [NO_DATA, *_row_violation_rules(), DUPLICATE_KEY]
    return per_date.withColumn(
        NO_DATA, (F.col("row_count") == 0).cast("bigint")
    ).select(
        "mart",
        BUSINESS_DATE_COLUMN,
        "row_count",
        "checksum",
        F.map_from_arrays(F.lit(check_names), F.array(*check_names)).alias(
            "violations"
        ),
    )


def list_violations(violation_counts: DataFrame) -> DataFrame:
    """Return one row per mart, date and failed check. Valid dates produce no rows."""
    violation_cols = F.explode("violations").alias("problem", "violations")
    return violation_counts.select("mart", BUSINESS_DATE_COLUMN, violation_cols).filter(
        F.col("violations") > 0
    )


def summarize_validation_results(violation_counts: DataFrame) -> DataFrame:
    """Return `row_count`, `problems`, `failed_marts` and `passed` per date. Any failed check fails the date."""
    num_failed_checks = F.size(F.array_remove(F.map_values("violations"), 0))
    return violation_counts.groupBy(BUSINESS_DATE_COLUMN).agg(
        F.sum("row_count").alias("row_count"),
        F.sum(num_failed_checks).alias("problems"),
        F.count_if(num_failed_checks > 0).alias("failed_marts"),
        (F.sum(num_failed_checks) == 0).alias("passed"),
    )


def collect_passing_dates(violation_counts: DataFrame) -> set[date]:
    """Return the dates that may be published. Collects one row per passing date to the driver."""
    return {
        row[BUSINESS_DATE_COLUMN]
        for row in summarize_validation_results(violation_counts)
        .filter("passed")
        .collect()
    }
