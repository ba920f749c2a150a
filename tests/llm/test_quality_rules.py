import math
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.quality_rules import (
    POOLED_STRATUM,
    RiskControl,
    Rule,
    binomial_upper_bound,
    calibrate_cutoffs,
    evaluate_quality,
    text_counts,
)
from tallyhouse.llm.queries import document_quality
from tests.helpers import assert_same_rows, index_by_key, make_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}
BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_base_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = (text or "").split("\n")
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[start : start + 3]), []).append(start)
    repeated_positions = {
        start + offset
        for starts in trigram_starts.values()
        if len(starts) > 1
        for start in starts
        for offset in range(3)
    }
    n_dup_lines = sum(
        bool(WORD_PATTERN.search(line)) and line in lines[:i]
        for i, line in enumerate(lines)
    )
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        n_dup_lines,
        len(repeated_positions),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(["a ", "a ", "b ", "\n", "\r", "\x0b", "\x1c", " ", "#", "😀"])
    ).map("".join)
)
def test_text_counts_match_reference(text):
    assert text_counts(text)[:5] == expected_base_counts(text)


@pytest.mark.parametrize("failures, trials", [(0, 1), (0, 59), (3, 100), (250, 1000)])
def test_binomial_tail_at_upper_bound_equals_significance_level(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.05)
    tail = sum(
        math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
        for n in range(failures + 1)
    )
    assert tail == pytest.approx(0.05)


def test_upper_bound_is_one_without_successes_and_tight_for_large_samples():
    assert binomial_upper_bound(0, 0, 0.05) == binomial_upper_bound(5, 5, 0.05) == 1
    assert binomial_upper_bound(10**7, 10**9, 0.025) - 0.01 == pytest.approx(
        1.96 * (0.0099 / 1e9) ** 0.5, rel=0.01
    )


def test_false_rejection_bound_holds_per_stratum_when_bad_documents_favor_strict_cutoffs(
    spark,
):
    rng = np.random.default_rng(0)
    n_strata = 40
    stratum_size = 2400
    stratum = np.repeat(np.arange(n_strata), stratum_size)
    quality = np.resize([1, 0, 0], n_strata * stratum_size)
    # Good and bad documents draw their ratios from the same uniform distribution per stratum, so the true risk is known.
    limits = np.linspace(0.1, 0.9, n_strata)
    ids = np.arange(len(quality))
    columns = {
        "doc_id": ids,
        "text_hash": ids,
        "stratum": stratum.astype(str),
        "base_failed": ids < 0,
    }
    ratio_columns = {
        "part": rng.uniform(0, limits[stratum]),
        "whole": np.ones(len(ids)),
    }
    metrics_df = spark.createDataFrame(pa.table(columns | ratio_columns))
    labels_df = spark.createDataFrame(pa.table({"doc_id": ids, "quality": quality}))
    rows = calibrate_cutoffs(
        metrics_df,
        labels_df,
        RiskControl(0.2, rules=(Rule("share", "part", "whole", 0.05),)),
    ).collect()
    risks = [1 - row.cutoffs.share / limits[int(row.tested_as)] for row in rows]
    assert len(risks) == n_strata and max(risks) <= 0.2 and np.mean(risks) > 0.1
    assert all(row.false_rejection_bound <= 0.2 and row.n_good == 800 for row in rows)


def test_calibrates_cutoffs_per_stratum_and_pools_strata_with_few_labels(either_spark):
    def generate_text_with_symbols(seed, interval):
        return " ".join(
            word + "#" * (i % interval == 0)
            for i, word in enumerate(generate_text(seed, 60).split())
        )

    doc_specs = (
        [("prose", 60, 1)] * 120
        + [("prose", 1, 0)] * 10
        + [("code", 1, 1)] * 120
        + [("rare", 1, 0)] * 3
    )
    docs_df = make_df(
        either_spark,
        DOCUMENTS_SCHEMA,
        [
            (n, generate_text_with_symbols(n, interval), lang)
            for n, (lang, interval, _) in enumerate(doc_specs)
        ],
    )
    labels_df = make_df(
        either_spark,
        LABELS_SCHEMA,
        [(n, quality) for n, (_, _, quality) in enumerate(doc_specs)],
    )
    results_by_id = index_by_key(evaluate_quality(docs_df, labels_df), "doc_id")
    outcomes = {
        (*doc_specs[n][::2], row.tested_as, row.kept)
        for n, row in results_by_id.items()
    }
    assert outcomes == {
        ("prose", 1, "prose", True),
        ("prose", 0, "prose", False),
        ("code", 1, "code", True),
        ("rare", 0, POOLED_STRATUM, True),
    }


def test_edge_case_rows_and_labels_fall_back_to_base_rules(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    boundary_rows = [
        (60, generate_text(0, 49)),
        (61, generate_text(0, 50)),
        (62, half_repeated),
        (63, f"more {half_repeated} a a a a"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*make_edge_case_rows(), *boundary_rows], lang=None)
    )
    result_df = evaluate_quality(
        docs_df,
        make_df(
            spark, LABELS_SCHEMA, [(61, 1), (61, 0), (62, None), (None, 1), (999, 0)]
        ),
    )
    expected = [
        (doc_id, *expected_base_counts(text), doc_id in (61, 62))
        for doc_id, text in [*make_edge_case_rows(), *boundary_rows]
    ]
    assert_same_rows(
        result_df.select("doc_id", *BASE_COUNT_COLUMNS, "kept").collect(), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(
            make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, [])
        ).collect()
        == []
    )


def test_document_quality_matches_reference_counts_and_rejects_low_quality(
    spark, sample, sample_documents
):
    rows = index_by_key(document_quality(spark, sample), "doc_id")
    assert {n: row[1:6] for n, row in rows.items()} == {
        n: expected_base_counts(d["text"]) for n, d in sample_documents.items()
    }
    kept_by_quality = {0: [], 1: []}
    for label in pq.read_table(f"{sample}/labels.parquet").to_pylist():
        if not rows[label["doc_id"]].base_failed:
            kept_by_quality[label["quality"]].append(rows[label["doc_id"]].kept)
    assert np.mean(kept_by_quality[0]) < 0.1 and np.mean(kept_by_quality[1]) > 0.98
