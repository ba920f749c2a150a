"""Tests that multiline CSV files yield the same rows whether read by one task or split across many."""

import csv
import random

import pytest

from tallyhouse.sources import csv_files
from tests.helpers import assert_same_rows, get_executed_plan

# Synthetic text fragments that exercise CSV parser edge cases.
CSV_FRAGMENTS = [
    "a",
    "é",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    "\\",
    "#",
    "id,name,note\n",
    '1,"x",y\n',
]


@pytest.fixture
def in_splits(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "6")
    monkeypatch.setattr(csv_files, "ONE_TASK_BYTES", 0)
    return session


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("session", ["spark", "in_splits"])
def test_multiline_values_are_preserved(request, tmp_path, session, line_end):
    rng = random.Random(0)
    rows = [
        (
            str(n),
            *("".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(1, 4))) for _ in "ab"),
        )
        for n in range(200)
    ]
    rows += [("200", "a value longer than a split\n" * 80, None), rows[0]]
    with open(tmp_path / "notes.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("id", "full name", "a.note"), *rows[:9], (), *rows[9:]]
        )
    spark = request.getfixturevalue(session)
    if session == "in_splits":
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    df = csv_files.read_text_csv(spark, str(tmp_path))
    assert df.columns == ["id", "full name", "a.note"]
    assert sorted(map(tuple, df.collect())) == sorted(rows)
    assert (
        ("from_csv" in get_executed_plan(df))
        == (df.rdd.getNumPartitions() > 1)
        == (session == "in_splits")
    )


@pytest.mark.parametrize("session", ["spark", "in_splits"])
def test_malformed_missing_and_extra_fields_are_handled_consistently(
    request, tmp_path, session
):
    (tmp_path / "first.csv").write_text('1,"a\nb"\nx,c\n3\n4,d,e\n,""\n')
    (tmp_path / "second.csv").write_text('6,"f\ng"')
    df = csv_files.read_typed_csv(
        request.getfixturevalue(session), str(tmp_path), {"id": "int", "name": "string"}
    )
    assert_same_rows(
        df.collect(),
        [(1, "a\nb"), (None, "c"), (3, None), (4, "d"), (None, None), (6, "f\ng")],
    )
    assert ("from_csv" in get_executed_plan(df)) == (session == "in_splits")


def test_unescaped_quotes_do_not_merge_records(in_splits, tmp_path):
    (tmp_path / "nails.csv").write_text(
        'id,name\n1,5" nail\n2,"two\nlines"\n3,7" nail\n'
    )
    df = csv_files.read_text_csv(in_splits, str(tmp_path))
    assert_same_rows(
        df.collect(), [("1", '5" nail'), ("2", "two\nlines"), ("3", '7" nail')]
    )
