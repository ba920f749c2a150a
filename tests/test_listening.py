"""Tests for listening sessions, marts, the data quality gate and the publishing runs."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import cli
from tallyhouse.errors import DataCheckError, MissingDataError
from tallyhouse.operators.listening import gate, sessions
from tallyhouse.operators.listening.marts import GEO_MART, TITLE_MART
from tallyhouse.plans.listening import queries, runs
from tallyhouse.plans.listening.mart_store import MartStore
from tallyhouse.plans.listening.raw_layer import RawLayer, land_csv
from tallyhouse.plans.plain_sql import build_statement
from tallyhouse.sources.dated_table import DatePartitionedTable
from tests.helpers import (
    make_audition,
    index_by_key,
    make_df,
    run_sql,
    make_title,
    collect_sorted_tuples,
)

SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (
    date(2024, 9, day) for day in range(1, 6)
)

LISTENING_LOG = [
    make_audition(1, "2024-09-01", hours=0.5),
    make_audition(1, "2024-09-02"),
    make_audition(2, "2024-09-02", kids_content_flg=None),
    make_audition(3, "2024-09-03", hours=-2.0),
    make_audition(4, "2024-09-04", adult_content_flg=None),
]


def build_enriched_sessions(spark, log_rows, catalog_rows):
    log_df = sessions.parse_business_date(make_df(spark, "auditions", log_rows))
    return sessions.deduplicate_sessions(
        log_df,
        sessions.deduplicate_titles(make_df(spark, "content_catalog", catalog_rows)),
    )


@pytest.fixture
def folders(spark, tmp_path):
    raw_dir, staging_dir, serving_dir = (
        str(tmp_path / name) for name in ("raw", "staging", "serving")
    )
    RawLayer(spark, raw_dir).land(
        make_df(spark, "content_catalog", [make_title()]),
        make_df(spark, "auditions", LISTENING_LOG),
    )
    return raw_dir, staging_dir, serving_dir


def read_serving_rows(spark, serving_dir):
    return collect_sorted_tuples(
        MartStore(spark, serving_dir, serving=True).read_stacked()
    )


def test_minutes_are_truncated_toward_zero_or_null_when_invalid(spark):
    hours = [0.5, 2.05, -0.51, float("nan"), float("inf"), 4e7, None]
    sessions_df = build_enriched_sessions(
        spark,
        [make_audition(n, hours=value) for n, value in enumerate(hours)],
        [make_title()],
    )
    assert collect_sorted_tuples(sessions_df, "audition_id", "minutes") == list(
        enumerate([30, 122, -30, *[None] * 4])
    )


def test_deduplication_keeps_longest_session_with_known_title(either_spark):
    log_rows = [
        make_audition(1, hours=1.0),
        make_audition(1, hours=2.0, user=None),
        make_audition(1, hours=2.0, user="u9"),
        make_audition(1, hours=3.0, title="unknown"),
        make_audition(2, adult_content_flg=None),
        make_audition(None),
        make_audition(None, hours=None),
    ]
    sessions_df = build_enriched_sessions(
        either_spark,
        log_rows,
        [make_title(name=None), make_title(name="B"), make_title(name="C")],
    )
    assert collect_sorted_tuples(
        sessions_df, "audition_id", "puid", "main_content_name", "minutes"
    ) == [
        (1, "u9", "B", 120),
        (None, "u1", "B", 60),
    ]


def test_quality_gate_lists_all_violations(spark):
    rows = [
        (SUNDAY, "t1", "A", "Book", None, 1, 1),
        (MONDAY, None, "A", "Book", -5, 1, 2),
        (MONDAY, None, "B", "Book", -1, -1, -1),
    ]
    staged_df = make_df(spark, TITLE_MART.schema, rows)
    violation_counts = gate.count_violations(
        {TITLE_MART: staged_df}, [SUNDAY, MONDAY, TUESDAY]
    )
    assert collect_sorted_tuples(
        gate.list_violations(violation_counts).drop("mart")
    ) == [
        (MONDAY, "duplicate_key", 1),
        (MONDAY, "negative_sessions", 1),
        (MONDAY, "negative_total_minutes", 2),
        (MONDAY, "negative_unique_users", 1),
        (MONDAY, "users_exceed_sessions", 1),
        (TUESDAY, "no_data", 1),
    ]
    assert collect_sorted_tuples(
        gate.summarize_validation_results(violation_counts).filter("passed"),
        "business_dt",
    ) == [(SUNDAY,)]


def test_land_csv_is_idempotent(spark, tmp_path):
    (tmp_path / "catalog.csv").write_text('t1,Book,"A, ""b""\nc",NaN,,\n')
    (tmp_path / "log.csv").write_text(
        "1,oops,u1,,2024-09-01,,true,1.5,1.0,false,t1,,\n" * 2
        + "1,2,u1,,2024-9-1,,true,1,1,false,t1,,\n"
    )
    paths = [str(tmp_path / name) for name in ("catalog.csv", "log.csv", "raw")]
    for _ in range(2):
        assert collect_sorted_tuples(land_csv(spark, *paths)) == [
            ("auditions", SUNDAY, 2, 1, 8, 3.0),
            ("content_catalog", None, 1, 1, 14, 0.0),
        ]


def test_land_day_preserves_other_partitions(spark, folders):
    raw_layer = RawLayer(spark, folders[0])
    incoming_df = make_df(
        spark,
        "auditions",
        [make_audition(7, "2024-09-02"), make_audition(8, "2024-09-03")],
    )
    raw_layer.land_day(
        make_df(spark, "content_catalog", [make_title()]), incoming_df, MONDAY
    )
    landed_rows = collect_sorted_tuples(
        raw_layer.log.read(), "business_dt", "audition_id"
    )
    assert landed_rows == [(SUNDAY, 1), (MONDAY, 7), (TUESDAY, 3), (WEDNESDAY, 4)]


def test_missing_or_invalid_day_fails_without_publishing(spark, folders):
    with pytest.raises(MissingDataError):
        runs.run_day(spark, *folders, THURSDAY)
    with pytest.raises(DataCheckError, match="negative_total_minutes"):
        runs.run_day(spark, *folders, TUESDAY)
    assert read_serving_rows(spark, folders[2]) == []


def test_stale_staged_rows_do_not_mask_empty_day(spark, folders):
    runs.run_day(spark, *folders, SUNDAY)
    RawLayer(spark, folders[0]).land(
        make_df(spark, "content_catalog", []),
        make_df(spark, "auditions", LISTENING_LOG),
    )
    with pytest.raises(DataCheckError, match="no_data"):
        runs.run_day(spark, *folders, SUNDAY)


def test_backfill_matches_daily_runs_after_interrupted_publish(
    spark, folders, tmp_path, monkeypatch
):
    report_df = runs.backfill(spark, *folders, SUNDAY, THURSDAY)
    assert collect_sorted_tuples(
        report_df, "business_dt", "status", "raw_rows", "sessions", "total_minutes"
    ) == [
        (SUNDAY, "published", 1, 1, 30),
        (MONDAY, "published", 2, 2, 120),
        (TUESDAY, "rejected", 1, 0, 0),
        (WEDNESDAY, "empty", 1, 0, 0),
        (THURSDAY, "missing", 0, 0, 0),
    ]

    daily_dirs = (*folders[:2], str(tmp_path / "daily"))
    original_copy_dates = DatePartitionedTable.copy_dates

    def interrupt_geo_mart_publish(table, *args):
        if table.path == f"{daily_dirs[2]}/{GEO_MART.name}":
            raise InterruptedError
        original_copy_dates(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatePartitionedTable, "copy_dates", interrupt_geo_mart_publish)
        runs.run_day(spark, *daily_dirs, MONDAY)
    for day in (MONDAY, SUNDAY):
        runs.run_day(spark, *daily_dirs, day)
    assert read_serving_rows(spark, daily_dirs[2]) == read_serving_rows(
        spark, folders[2]
    )

    weekend_df = runs.served_dashboard(spark, daily_dirs[2]).filter("chart = 'weekend'")
    assert collect_sorted_tuples(weekend_df, "label", "minutes_percent") == [
        ("weekday", 80.0),
        ("weekend", 20.0),
    ]


def test_registered_marts_expose_new_and_republished_partitions_to_sql(spark, folders):
    spark.sql("CREATE DATABASE listening")
    for day, expected_minutes in ((SUNDAY, 30), (MONDAY, 150), (MONDAY, 150)):
        runs.run_day(spark, *folders, day)
        runs.register_marts(spark, folders[2], "listening")
        assert (
            spark.sql("SELECT sum(total_minutes) FROM listening.mart_geo").first()[0]
            == expected_minutes
        )
    assert (
        dict(spark.table("listening.mart_daily_content_type").dtypes)["is_weekend"]
        == "tinyint"
    )


@pytest.mark.parametrize("content", ["not Parquet", ""])
def test_unreadable_file_fails_only_its_partition(spark, folders, content):
    runs.backfill(spark, *folders, SUNDAY, MONDAY)
    staging = MartStore(spark, folders[1])
    for mart, day in ((GEO_MART, SUNDAY), (TITLE_MART, MONDAY)):
        # Synthetic, deliberately corrupt file content.
        Path(staging.table(mart).folder(day), "part-extra.parquet").write_text(content)
    assert collect_sorted_tuples(
        runs.check_staged(spark, folders[1], SUNDAY, MONDAY)
    ) == [
        (TITLE_MART.name, MONDAY, "no_data", 1),
        (GEO_MART.name, SUNDAY, "no_data", 1),
    ]


def test_corrupt_files_are_detected_in_one_retry_despite_ignore_corrupt_files(
    spark, folders, monkeypatch
):
    runs.backfill(spark, *folders, SUNDAY, MONDAY)
    staging = MartStore(spark, folders[1])
    (file_to_truncate,), (file_to_corrupt,), (valid_file,) = (
        Path(staging.table(mart).folder(day)).glob("*.parquet")
        for mart, day in ((GEO_MART, SUNDAY), (GEO_MART, MONDAY), (TITLE_MART, MONDAY))
    )
    # Simulate corruption beside the valid files: a truncated copy, and one with an intact footer but corrupt pages.
    file_to_truncate.with_name("part-cut.parquet").write_bytes(
        file_to_truncate.read_bytes()[:-20]
    )
    file_to_corrupt.with_name("part-garbled.parquet").write_bytes(
        b"PAR1" + b"\xff" * 40 + file_to_corrupt.read_bytes()[44:]
    )
    pq.write_table(
        pq.ParquetFile(valid_file).read()[:0],
        valid_file.with_name("part-empty.parquet"),
    )

    lenient_session = spark.newSession()
    scans = []
    original_count_violations = gate.count_violations
    lenient_session.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    monkeypatch.setattr(
        gate,
        "count_violations",
        lambda *args: scans.append(1) or original_count_violations(*args),
    )
    violations = collect_sorted_tuples(
        runs.check_staged(lenient_session, folders[1], SUNDAY, MONDAY)
    )
    assert (
        violations == [(GEO_MART.name, day, "no_data", 1) for day in (SUNDAY, MONDAY)]
        and len(scans) == 2
    )


def test_cli_commands_write_output_and_exit_with_check_status(
    spark, folders, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    raw_arg, staging_arg, serving_arg = (
        f"--{name}-dir={path}"
        for name, path in zip(("raw", "staging", "serving"), folders)
    )
    for command in (
        ["check_raw", raw_arg],
        ["backfill", raw_arg, staging_arg, serving_arg],
        ["check_staged", staging_arg],
    ):
        argv = [*command, f"--first={SUNDAY}", f"--output-dir={tmp_path}/out"]
        assert [
            cli.main([*argv, f"--last={end_date}"]) for end_date in (MONDAY, THURSDAY)
        ] == [0, 1]
        assert (THURSDAY,) in collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/out/{command[0]}"), "business_dt"
        )


def test_check_raw_reports_readiness_from_raw_layer(spark, folders, tmp_path):
    readiness_df = runs.check_raw(spark, folders[0], WEDNESDAY, THURSDAY)
    assert collect_sorted_tuples(readiness_df) == [
        (WEDNESDAY, True, 1),
        (THURSDAY, False, 0),
    ]
    assert collect_sorted_tuples(runs.check_raw(spark, folders[0], MONDAY)) == [
        (MONDAY, True, 2)
    ]
    assert collect_sorted_tuples(
        runs.check_raw(spark, str(tmp_path / "absent"), MONDAY)
    ) == [(MONDAY, False, 0)]


def test_approx_unique_listeners_is_close_to_exact_counts(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    _, exact_rows = run_sql(
        data_dir,
        f"""SELECT grain, period_start::DATE, main_content_type, count(*),
                   count(DISTINCT (business_dt, puid)) FILTER (puid IS NOT NULL), count(DISTINCT puid)
            FROM (SELECT *, unnest(['week', 'month', 'all']) AS grain,
                         unnest([date_trunc('week', business_dt), date_trunc('month', business_dt)])
                             AS period_start
                  FROM ({build_statement("enriched_sessions")}))
            GROUP BY ALL""",
    )
    estimates_df = queries.approx_unique_listeners(spark, data_dir)
    estimates_by_key = index_by_key(
        estimates_df, "grain", "period_start", "main_content_type"
    )
    assert len(estimates_by_key) == len(exact_rows)
    for *key, session_count, user_days, listeners in exact_rows:
        row = estimates_by_key[tuple(key)]
        assert (row.sessions, row.user_days) == (session_count, user_days)
        assert row.listeners == pytest.approx(listeners, rel=0.03, abs=1)
