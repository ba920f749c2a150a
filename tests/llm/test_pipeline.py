from pathlib import Path

import pytest

import corpus_pipeline
from tests.helpers import index_by_key
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def run_pipeline_stages(spark, docs_df, output_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(output_dir)).write.parquet(f"{output_dir}/{name}")
        results[name] = docs_df = spark.read.parquet(f"{output_dir}/{name}")
    return results


def test_each_stage_transforms_full_output_of_previous_stage(spark, sample, tmp_path):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet").union(
        make_documents_df(spark, [(-1, "1 2 3"), (-2, None)])
    )
    *filtered_dfs, packed_df = run_pipeline_stages(spark, docs_df, tmp_path).values()
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    original, identified, trimmed, deduplicated, redacted = (
        index_by_key(df, "doc_id") for df in [docs_df, *filtered_dfs]
    )

    assert not {-1, -2} & identified.keys() and len(identified) > 0.99 * len(original)
    assert identified.items() <= original.items()
    assert trimmed.keys() == identified.keys() and trimmed != identified
    assert deduplicated.items() < trimmed.items() and len(
        {row.text for row in deduplicated.values()}
    ) == len(deduplicated)
    assert redacted.keys() == deduplicated.keys() and redacted != deduplicated
    assert all(
        row.n_chars == len(row.text) for row in [*trimmed.values(), *redacted.values()]
    )
    assert {row.doc_id for row in packed_df.collect()} == redacted.keys()


def test_edge_case_rows_and_extra_columns_pass_through_every_stage(spark, tmp_path):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    *filtered_dfs, packed_df = run_pipeline_stages(spark, docs_df, tmp_path).values()
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    rows_with_letters = {
        row for row in make_edge_case_rows() if any(map(str.isalpha, row[1] or ""))
    }
    assert (
        packed_df.filter("piece = 0").count()
        == filtered_dfs[-1].count()
        == len(rows_with_letters)
    )


def test_empty_input_passes_through_every_stage(spark, tmp_path):
    assert all(
        df.isEmpty()
        for df in run_pipeline_stages(
            spark, make_documents_df(spark, []), tmp_path
        ).values()
    )


def test_run_leaves_only_final_output_in_checkpoint_dir(spark, tmp_path):
    make_documents_df(
        spark, [(n, generate_text(n % 10, 80)) for n in range(30)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(row.doc_id for row in result_df.collect()) == list(range(10))
    assert (
        len(
            {
                file.parent
                for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files
            }
        )
        == 1
    )


def test_resume_reruns_only_stages_that_failed_or_have_new_input(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name, condition):
        def apply_filter(spark, docs_df, sf_dir):
            started_stages.append(name)
            return docs_df.filter(condition)

        return name, apply_filter

    def resume_pipeline(last_condition):
        started_stages.clear()
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [make_stage("first", "doc_id > 0"), make_stage("last", last_condition)],
        )
        return sorted(
            row.doc_id
            for row in corpus_pipeline.resume(
                spark, str(tmp_path), f"{tmp_path}/kept"
            ).collect()
        )

    make_documents_df(spark, enumerate("abcd")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with pytest.raises(Exception, match="made-up failure"):
        resume_pipeline("raise_error('made-up failure') IS NULL")
    assert resume_pipeline("doc_id != 2") == [1, 3] and started_stages == ["last"]
    assert resume_pipeline("doc_id != 2") == [1, 3] and started_stages == []
    make_documents_df(spark, [(9, "e")]).write.parquet(
        f"{tmp_path}/documents.parquet", mode="append"
    )
    assert resume_pipeline("doc_id != 2") == [1, 3, 9] and started_stages == [
        "first",
        "last",
    ]
