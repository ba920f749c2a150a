import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.language_id import (
    LanguageModel,
    TrainingSettings,
    codewords,
    fit_language_model,
    identify_languages,
    filter_identified_documents,
)
from tallyhouse.llm.queries import document_languages, held_out, train_language_model
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Synthetic languages, each sharing half of its alphabet with the next.
ALPHABETS = {
    f"l{n}": "abcdefghijklmnopqrstuvwxyzäöüé"[3 * n : 3 * n + 6] for n in range(9)
}
FAST_TRAINING = TrainingSettings(steps=40, batch_size=128)


def make_labelled_df(spark, languages, seeds=range(20)):
    rows = [
        (seed, generate_text(seed, 40, ALPHABETS[lang]), lang)
        for lang in languages
        for seed in seeds
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_labelled_df(spark, ["l0", "l2", "l4"]), FAST_TRAINING
    )


def test_identifies_languages_of_held_out_sample_documents(
    spark, sample, sample_documents
):
    rows = document_languages(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_documents)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == sample_documents[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        >= 0.98
    )
    assert np.mean([row.ambiguous for row in rows]) < 0.01


def test_training_ignores_held_out_rows_and_row_order(spark):
    docs_df = make_labelled_df(spark, ["l0", "l2"])
    corrupted_df = docs_df.withColumns(
        {
            name: F.when(held_out(), "zzz").otherwise(F.col(name))
            for name in ("text", "lang")
        }
    )
    baseline_model = train_language_model(docs_df)
    retrained_model = train_language_model(corrupted_df.repartition(5))
    assert baseline_model.languages == retrained_model.languages and np.array_equal(
        baseline_model.weights, retrained_model.weights
    )


def test_random_output_code_classifies_nine_languages(spark):
    nine_language_model = fit_language_model(
        make_labelled_df(spark, ALPHABETS), FAST_TRAINING
    )
    assert (
        identify_languages(
            make_labelled_df(spark, ALPHABETS, range(50, 55)), nine_language_model
        )
        .filter("lang <> lang_pred")
        .isEmpty()
    )


@pytest.mark.parametrize("classes", [2, 3, 4, 6, 7, 40])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(classes):
    code_matrix = codewords(classes, np.random.default_rng(0))
    distances = (code_matrix[:, None] != code_matrix).sum(axis=2)[
        np.triu_indices(classes, 1)
    ]
    assert (
        distances.min() >= 0.3 * code_matrix.shape[1]
        and (np.abs(code_matrix.sum(axis=0)) < classes).all()
    )


def test_decoding_corrects_single_bit_error_and_downweights_unreliable_bit():
    code_matrix = codewords(4, np.random.default_rng(0))
    uniform_model = LanguageModel(
        list("abcd"), code_matrix, np.zeros(0), np.full(code_matrix.shape, 1 / 7)
    )
    single_error_margins = 3 * code_matrix[2] * (1 - 2 * np.eye(7))
    assert (uniform_model.losses(single_error_margins).argmin(axis=1) == 2).all()

    large_error_margins = code_matrix[2] * np.array([[-20, 1, 1, 1, 1, 1, 1]])
    weighted_model = LanguageModel(
        list("abcd"), code_matrix, np.zeros(0), np.tile([0, *[1 / 6] * 6], (4, 1))
    )
    assert (
        uniform_model.losses(large_error_margins).argmin() != 2
        and weighted_model.losses(large_error_margins).argmin() == 2
    )


def test_batch_predictions_match_individual_predictions(model):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [generate_text(1, 30_000), "abc"]
    batch_predictions = model.predict(pa.array(texts), 0.1).to_pylist()
    assert batch_predictions == [
        pytest.approx(model.predict(pa.array([text]), 0.1)[0].as_py()) for text in texts
    ]


def test_prediction_uses_full_text_and_rejects_unknown_script(spark, model):
    mixed_language_text = f"{generate_text(1, 2000, ALPHABETS['l0'])} {generate_text(2, 9000, ALPHABETS['l4'])}"
    docs_df = make_documents_df(
        spark, enumerate([mixed_language_text, "漢字", "12 34", None])
    )
    assert collect_sorted_tuples(
        identify_languages(docs_df, model), "doc_id", "lang_pred"
    )[0] == (0, "l4")
    assert collect_sorted_tuples(
        filter_identified_documents(docs_df, model)
    ) == collect_sorted_tuples(docs_df.filter("doc_id = 0"))


def test_edge_case_rows_keep_columns_and_only_texts_without_letters_are_undetermined(
    spark, model
):
    rows = identify_languages(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())), model
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == make_edge_case_rows()
    for row in rows:
        assert (
            (row.lang_pred == "und")
            == (not any(map(str.isalpha, row.text or "")))
            == (row.score == 0)
        )
        assert (row.row, row.found) == ("row", "found")


@pytest.mark.parametrize(
    "lang, expected", [(None, ("und", 0.0, True)), ("en", ("en", 1.0, False))]
)
def test_handles_training_data_with_zero_or_one_language(spark, lang, expected):
    docs_df = make_documents_df(spark, [(1, "some text")], lang)
    fitted_model = fit_language_model(docs_df)
    assert collect_sorted_tuples(
        identify_languages(docs_df, fitted_model), "lang_pred", "score", "ambiguous"
    ) == [expected]
    assert identify_languages(docs_df.limit(0), fitted_model).collect() == []
