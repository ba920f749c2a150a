import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tallyhouse.errors import DataCheckError, MissingDataError, TallyhouseError
from tallyhouse.sources import workspace
from tallyhouse.sources.csv_files import (
    export_csv,
    read_inferred_csv,
    read_text_csv,
    read_typed_csv,
    write_csv,
)
from tallyhouse.sources.dated_table import DatePartitionedTable
from tallyhouse.sources.schemas import INPUT_SCHEMAS
from tallyhouse.sources.tables import read_table
from tests.helpers import (
    make_arrow_table,
    make_df,
    make_invoice_line,
    collect_sorted_tuples,
)

DATED_SCHEMA = {"business_dt": "date", "name": "string"}
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 9, day) for day in (2, 3, 4))


def test_csv_export_preserves_special_characters(spark, tmp_path):
    texts = [
        "a,b",
        'say "hi"',
        "back\\",
        '\\"',
        " edge ",
        "two\nlines",
        "a\r\nb",
        "\r",
        "Ю😀",
        "#",
        "",
        None,
    ]
    df = make_df(
        spark,
        {"first": "string", "n": "int", "last": "string"},
        zip(texts, range(99), texts),
    )
    assert collect_sorted_tuples(
        export_csv(df, str(tmp_path / "out"))
    ) == collect_sorted_tuples(df)


def test_random_punctuation_round_trips_with_and_without_header(spark, tmp_path):
    rng = random.Random(0)
    schema = {"first": "string", "middle": "string", "last": "string"}
    alphabet = [*",\"\\\n\r \t#'a;Ю😀\u2028\u0085", "\r\n", "null"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(5000)]
    records = list(zip(texts, texts[1:], texts[2:]))
    assert collect_sorted_tuples(
        export_csv(make_df(spark, schema, records), str(tmp_path / "headed"))
    ) == sorted(records)
    write_csv(make_df(spark, schema, records), str(tmp_path / "bare"), header=False)
    assert collect_sorted_tuples(
        read_typed_csv(spark, str(tmp_path / "bare"), schema)
    ) == sorted(records)


def test_typed_csv_nulls_only_malformed_fields(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'1,true,a\r\nx,maybe,"b\r\nc"\r\n3\r\n')
    schema = {"n": "bigint", "flag": "boolean", "text": "string"}
    df = read_typed_csv(spark, str(tmp_path), schema)
    assert collect_sorted_tuples(df) == [
        (1, True, "a"),
        (3, None, None),
        (None, None, "b\r\nc"),
    ]


def test_files_with_different_column_orders_and_line_endings_are_aligned_by_name(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_bytes(b"id,channel,device\n1,search,phone\n")
    (tmp_path / "b c.csv").write_bytes(
        b"\xef\xbb\xbfid,device,channel\r\n2,phone,ads\r\n3,tablet,\r\n"
    )
    (tmp_path / "d.csv").write_bytes(
        b'device,channel,id\r\nphone,"two\nlines",4\r\ntablet,ads,5'
    )
    (tmp_path / "empty.csv").write_bytes(b"")
    assert collect_sorted_tuples(read_inferred_csv(spark, str(tmp_path))) == [
        (1, "search", "phone"),
        (2, "ads", "phone"),
        (3, None, "tablet"),
        (4, "two\nlines", "phone"),
        (5, "ads", "tablet"),
    ]


@pytest.mark.parametrize(
    "inside, line_end", [("\n", "\r\n"), ("\r\n", "\n"), ("\r", "\n"), ("\r", "\r\n")]
)
def test_line_ending_detection_ignores_quoted_line_breaks_in_first_record(
    spark, tmp_path, inside, line_end
):
    (tmp_path / "in.csv").write_bytes(
        f'"a{inside}b{inside}c",x{line_end}d,y{line_end}'.encode()
    )
    df = read_typed_csv(spark, str(tmp_path), {"first": "string", "last": "string"})
    assert collect_sorted_tuples(df) == [(f"a{inside}b{inside}c", "x"), ("d", "y")]


@pytest.mark.parametrize(
    "content, error",
    [
        (b"id,other\n1,2\n", MissingDataError),
        (b"id,name\r1,a\r", DataCheckError),
        (b"id,ID\n1,2\n", DataCheckError),
    ],
)
def test_files_with_invalid_headers_or_line_endings_are_rejected(
    spark, tmp_path, content, error
):
    (tmp_path / "a.csv").write_bytes(b"id,name\n1,a\n")
    (tmp_path / "b.csv").write_bytes(content)
    with pytest.raises(error):
        read_text_csv(spark, str(tmp_path))


def test_file_with_single_line_records_is_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    (tmp_path / "in.csv").write_bytes(
        b"n,text\r\n" + b"".join(b'%d,"a, ""b"""\r\n' % n for n in range(5000))
    )
    df = read_text_csv(session, str(tmp_path))
    assert df.rdd.getNumPartitions() > 5
    assert collect_sorted_tuples(df) == sorted((str(n), 'a, "b"') for n in range(5000))


def test_missing_parquet_column_raises(spark, tmp_path):
    renamed_table = make_arrow_table(
        "app_orders", [(1, "2024-04-01", 5.0)]
    ).rename_columns({"revenue": "paid"})
    pq.write_table(renamed_table, tmp_path / "app_orders.parquet")
    with pytest.raises(MissingDataError, match="revenue"):
        read_table(spark, str(tmp_path), "app_orders")


def test_schema_inference_uses_all_rows(spark, tmp_path):
    header = "whole,real,huge,code,blank,at,day,with.dot\n"
    typical_row = "1,1,1,1,,2024-09-08 00:30:00.000001,2024-09-08,1\n"
    (tmp_path / "in.csv").write_text(
        header + typical_row * 2000 + "-2,2.5,9223372036854775808,12d,,,,\n"
    )
    df = read_inferred_csv(
        spark, str(tmp_path), timestamps=["at"], dates=["day", "absent"]
    )
    expected_dtypes = [
        "bigint",
        "double",
        "double",
        "string",
        "string",
        "timestamp_ntz",
        "date",
        "bigint",
    ]
    assert [dtype for _, dtype in df.dtypes] == expected_dtypes
    assert df.first()["at"] == datetime(2024, 9, 8, 0, 30, 0, 1)


def test_float_customer_ids_are_cast_to_integers(spark, tmp_path):
    schema = {**INPUT_SCHEMAS["invoice_lines"], "customer_id": "double"}
    invoice_lines = [
        make_invoice_line(1, customer=value)
        for value in (4400000001.0, float("nan"), None)
    ]
    pq.write_table(make_arrow_table(schema, invoice_lines), tmp_path / "lines.parquet")
    df = read_table(
        spark, {"invoice_lines": str(tmp_path / "lines.parquet")}, "invoice_lines"
    )
    assert dict(df.dtypes) == INPUT_SCHEMAS["invoice_lines"]
    assert collect_sorted_tuples(df, "customer_id") == [(4400000001,), (None,), (None,)]


def test_replace_dates_overwrites_only_requested_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "table"), DATED_SCHEMA, ["name"])
    table.create_if_absent()
    assert table.read().dtypes == list(DATED_SCHEMA.items()) and table.read().isEmpty()
    table.overwrite(
        make_df(
            spark, DATED_SCHEMA, [(MONDAY, "old"), (TUESDAY, "old"), (WEDNESDAY, "old")]
        )
    )

    replacement_df = make_df(
        spark,
        DATED_SCHEMA,
        [(MONDAY, "z"), (MONDAY, "a"), (WEDNESDAY, "not asked for")],
    )
    for _ in range(2):
        table.replace_dates(replacement_df, [MONDAY, TUESDAY])
        assert collect_sorted_tuples(table.read()) == [
            (MONDAY, "a"),
            (MONDAY, "z"),
            (WEDNESDAY, "old"),
        ]
    (file,) = Path(table.folder(MONDAY)).glob("*.parquet")
    assert pq.ParquetFile(file).read()["name"].to_pylist() == ["a", "z"]


def test_read_lists_files_only_from_requested_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "table"), DATED_SCHEMA, [])
    table.overwrite(make_df(spark, DATED_SCHEMA, [(MONDAY, "a"), (TUESDAY, "b")]))
    (file,) = table.read([MONDAY, WEDNESDAY]).inputFiles()
    assert "business_dt=2024-09-02" in file


def test_add_delivery_is_idempotent(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "table"), DATED_SCHEMA, [])
    for batch_id in (0, 1, 1):
        table.add_delivery(
            make_df(spark, DATED_SCHEMA, [(MONDAY, f"from {batch_id}")]), batch_id
        )
    assert collect_sorted_tuples(table.read([MONDAY])) == [
        (MONDAY, "from 0"),
        (MONDAY, "from 1"),
    ]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    stored_df = workspace.store(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in stored_df.inputFiles()
    )


def test_workspace_clear_removes_only_its_own_directory(spark):
    (file,) = workspace.store(spark.range(3, numPartitions=1), "numbers").inputFiles()
    other_app_dir = Path(spark.conf.get("spark.checkpoint.dir"), "another-application")
    other_app_dir.mkdir()
    workspace.clear(spark)
    assert other_app_dir.exists() and not Path(urlparse(file).path).exists()
    assert workspace.store(spark.range(3), "numbers").count() == 3


def test_scope_deletes_its_tables_including_those_from_other_threads(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = workspace.store(spark.range(3), "numbers")
    initial_paths = set(checkpoint_dir.rglob("*"))
    with workspace.scope(spark):
        workspace.materialize_all(
            {size: spark.range(size) for size in (1, 2)}, "numbers"
        )
        assert set(checkpoint_dir.rglob("*")) > initial_paths
    assert set(checkpoint_dir.rglob("*")) == initial_paths and unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(TallyhouseError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
