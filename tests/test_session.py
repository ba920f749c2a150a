import pytest

from tallyhouse.session import run_concurrently, unless_configured


def test_temporary_defaults_respect_session_config_and_are_reverted(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with pytest.raises(InterruptedError), unless_configured(
        spark, {configured_key: "3", unset_key: "3"}
    ):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
        raise InterruptedError
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
