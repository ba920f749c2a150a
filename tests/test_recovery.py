"""Tests that operators using sampling, partitioning or salting return the same rows after shuffle file loss."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.core.joins import lookup_join
from tallyhouse.operators.core.ranking import with_running_totals
from tallyhouse.plans.sales.queries import match_cancellations
from tests.helpers import collect_sorted_tuples
from tests.losses import run_with_shuffle_file_loss


def make_skewed_facts(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    return spark.range(6000).withColumn("key", skewed_key).repartition("id")


def salted_join(spark, _):
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS value")
    return lookup_join(make_skewed_facts(spark), lookup_df, ["key"], "left")


def running_totals(spark, _):
    return with_running_totals(
        make_skewed_facts(spark), ["id"], by=["key"], amounts=["id"]
    )


@pytest.mark.parametrize("job", [salted_join, running_totals, match_cancellations])
def test_results_are_unchanged_after_shuffle_file_loss(spark, data_root, job):
    data_dir = f"{data_root}/sf0.01"
    assert run_with_shuffle_file_loss(spark, job, data_dir) == collect_sorted_tuples(
        job(spark, data_dir)
    )
