from datetime import date, datetime
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.operators.retail.settings import Period, ShopSettings
from tallyhouse.plans.catalog import get_all_jobs
from tallyhouse.plans.plain_sql import build_statement
from tallyhouse.sources.tables import read_table
from tests.helpers import assert_same_rows, run_sql, collect_sorted_tuples


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def parse_job_arguments(command):
    args = cli.build_parser().parse_args(command.split())
    return cli.build_job_kwargs(get_all_jobs()[args.job], args)


def test_options_are_parsed_into_settings():
    job_kwargs = parse_job_arguments(
        "assortment_decision --data invoice_lines=/shop/year=2011 --holdout 2011-12:2012-01"
        " --exclusions 1:10001,2:10002 --abc-bounds 0.7:0.9 --weak-max-buyers none"
        " --added-rules bulk=quantity<=100;home=country=left('Utopia',3)"
    )
    assert job_kwargs == {
        "data": {"invoice_lines": "/shop/year=2011"},
        "settings": ShopSettings(
            holdout=Period(date(2011, 12, 1), date(2012, 1, 1)),
            exclusions=(("1", "10001"), ("2", "10002")),
            abc_bounds=(0.7, 0.9),
            weak_max_buyers=None,
            added_rules=(
                ("bulk", "quantity<=100"),
                ("home", "country=left('Utopia',3)"),
            ),
        ),
    }
    assert parse_job_arguments("mart_geo --data /tables/v=2") == {"data": "/tables/v=2"}


def test_help_text_supports_percent_signs():
    def job(spark, share: str = "5% of all"):
        """Spare 95% of the rows."""

    assert (
        "95% of the rows"
        in cli.build_parser({"job": job} | get_all_jobs()).format_help()
    )


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in get_all_jobs() if f"`{name}`" not in job_docs] == []


@pytest.mark.parametrize(
    "command",
    [
        "clean_sales --main 2011-01:2011-02",
        "clean_sales --decision-date soon",
        "abc_classes --abc-bounds 0.9:0.7",
        "budget_reallocation --elasticity 3",
        "partition_readiness --first 2024-09-02 --last 2024-09-01",
    ],
)
def test_rejects_invalid_options(data_root, command):
    with pytest.raises(SystemExit, match="2"):
        cli.main([*command.split(), "--data", f"{data_root}/sf0.001"])


def test_missing_table_returns_nonzero_exit_code(tmp_path, caplog):
    assert cli.main(["daily_active_users", "--data", str(tmp_path)]) == 1
    assert "app_visits.parquet" in caplog.text


def test_missing_daily_partition_returns_nonzero_exit_code(tmp_path):
    dir_args = [
        f"--{layer}-dir={tmp_path / layer}" for layer in ("raw", "staging", "serving")
    ]
    assert cli.main(["run_day", *dir_args, "--day", "2024-09-01"]) == 1


def test_loaded_extracts_can_be_queried(spark, tmp_path):
    (tmp_path / "visits.csv").write_text(
        "user_id,channel,session_start,session_end,device,region\n"
        "1,,2024-04-01 10:00:00,,,\n2,search,2024-04-01 11:00:00,,,\n"
    )
    tables_dir = f"{tmp_path}/tables"
    output_dir = f"{tmp_path}/out"
    load_command = f"load_extracts --extracts app_visits={tmp_path}/visits.csv --tables-dir {tables_dir}"
    assert cli.main([*load_command.split(), "--output-dir", output_dir]) == 0
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/load_extracts").drop("table_name")
    ) == [
        ("channel", "text", 2, 1, 1),
        ("device", "text", 2, 0, 0),
        ("region", "text", 2, 0, 0),
        ("session_end", "timestamp", 2, 0, 0),
        ("session_start", "timestamp", 2, 2, 2),
        ("user_id", "integer", 2, 2, 2),
    ]
    assert (
        cli.main(
            ["daily_active_users", "--data", tables_dir, "--output-dir", output_dir]
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/daily_active_users")
    ) == [(date(2024, 4, 1), 2)]


def test_import_table_maps_source_columns_to_input_schema(spark, tmp_path):
    (tmp_path / "old.csv").write_text("User ID,EventDt\n1,2024-04-01 10:00:00\n")
    (tmp_path / "new.csv").write_text(
        "paid,user_id,EventDt\n5,2,2024-04-02\nn/a,3,2024-04-03\n"
    )
    sources = f"{tmp_path}/old.csv,{tmp_path}/new.csv"
    command = f"import_table --table app_orders --sources {sources} --tables-dir {tmp_path}".split()
    assert cli.main(command) == 1
    assert cli.main([*command, "--renames", "paid=revenue"]) == 0
    assert collect_sorted_tuples(read_table(spark, str(tmp_path), "app_orders")) == [
        (1, datetime(2024, 4, 1, 10), None),
        (2, datetime(2024, 4, 2), 5.0),
        (3, datetime(2024, 4, 3), None),
    ]


@pytest.mark.parametrize(
    "first, second, other_tables",
    [
        ("clean_sales", "item_mart_export", []),
        ("user_profiles", "weekly_channel_roi", ["app_orders", "ad_costs"]),
    ],
)
def test_job_can_read_saved_output_of_upstream_job(
    spark, data_root, tmp_path, first, second, other_tables
):
    data_dir = f"{data_root}/sf0.001"
    output_arg = f"--output-dir={tmp_path}"
    assert cli.main([first, "--data", data_dir, output_arg]) == 0
    paths = [
        f"{first}={tmp_path}/{first}",
        *[f"{name}={data_dir}/{name}.parquet" for name in other_tables],
    ]
    assert cli.main([second, "--data", ",".join(paths), output_arg]) == 0
    _, expected = run_sql(data_dir, build_statement(second))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/{second}").collect(), expected)
