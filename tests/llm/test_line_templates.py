import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.line_templates import (
    TemplateTreeSettings,
    drop_recurring_lines,
    find_recurring_templates,
)
from tallyhouse.llm.queries import documents_without_boilerplate
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def remove_boilerplate_brute_force(documents, settings=TemplateTreeSettings()):
    def tokenize(line):
        words = line.replace("\t", " ").replace("\r", " ").split(" ")
        masked = [
            "<*>" if set(word) & set("0123456789@/") else word for word in words if word
        ]
        return (
            masked
            if len(masked) - masked.count("<*>") >= 2
            else [word for word in words if word]
        )

    def get_slots(line):
        tokens = tokenize(line)
        leaf_key = len(tokens), *tokens[: settings.leading_tokens]
        return [
            (leaf_key, position, token)
            for position, token in enumerate(tokens)
            if token != "<*>"
        ]

    def get_template(line):
        slots = get_slots(line)
        required_constants = min(
            len(slots),
            max(
                math.ceil(round(settings.similarity * len(slots), 9)),
                settings.min_constants,
            ),
        )
        min_support = (
            sorted((support[slot] for slot in slots), reverse=True)[
                required_constants - 1
            ]
            if slots
            else 0
        )
        return tuple(slot for slot in slots if support[slot] >= min_support)

    def get_min_documents(line):
        return 2 if len(tokenize(line)) > 50 else settings.min_documents

    lines = [(text, line) for _, text in documents for line in text.split("\n")]
    support = Counter(slot for _, line in lines for slot in get_slots(line))
    texts_by_template = defaultdict(set)
    for text, line in lines:
        texts_by_template[get_template(line)].add(text)
    texts_by_template[()] = set()
    for doc_id, text in documents:
        retained_lines = [
            line
            for line in text.split("\n")
            if len(texts_by_template[get_template(line)]) < get_min_documents(line)
        ]
        yield doc_id, "\n".join(retained_lines), text.count("\n") + 1 - len(
            retained_lines
        )


def make_pages_with_bylines(count):
    return [
        (
            n,
            f"Posted by {generate_text(n, 1)} on 2024-03-{n:02} in the garden forum\n{generate_text(n, 9)}",
        )
        for n in range(count)
    ]


def test_masks_variable_fields_and_drops_matching_lines(either_spark):
    docs_df = make_documents_df(either_spark, make_pages_with_bylines(5))
    assert collect_sorted_tuples(find_recurring_templates(docs_df)) == [
        ("Posted by <*> on <*> in the garden forum", 5)
    ]
    assert collect_sorted_tuples(drop_recurring_lines(docs_df), "doc_id", "text") == [
        (n, generate_text(n, 9)) for n in range(5)
    ]


def test_masks_emails_and_urls_in_leading_tokens(spark):
    footer = "\nContact {0}@example.com for reprints\nhttps://example.com/{0} was retrieved today"
    docs_df = make_documents_df(
        spark,
        [
            (n, generate_text(n, 9) + footer.format(generate_text(n, 1)))
            for n in range(5)
        ],
    )
    assert collect_sorted_tuples(find_recurring_templates(docs_df)) == [
        ("<*> was retrieved today", 5),
        ("Contact <*> for reprints", 5),
    ]


def test_infrequent_lines_and_exact_duplicates_do_not_form_templates(spark):
    documents = [
        *make_pages_with_bylines(4),
        *((n, "the very same text\n" * 6) for n in range(10, 30)),
    ]
    assert (
        collect_sorted_tuples(
            drop_recurring_lines(make_documents_df(spark, documents)), "doc_id", "text"
        )
        == documents
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_drops_long_lines_shared_by_two_distinct_texts(either_spark, keep_first):
    passage = generate_text(100, 51)
    signed_passage = generate_text(101, 60)
    short_passage = generate_text(102, 50)
    duplicated_passage = generate_text(103, 70)
    shared_lines = [
        passage,
        passage,
        f"{signed_passage} by Ann in 2023",
        f"{signed_passage} by Bob in 2024",
    ]
    documents = [
        (n, f"{generate_text(n, 20)}\n{line}")
        for n, line in enumerate([*shared_lines, *[short_passage] * 4])
    ]
    documents += [(n, f"{duplicated_passage}\n{duplicated_passage}") for n in (8, 9)]
    trimmed_ids = (1, 3) if keep_first else (0, 1, 2, 3)
    result_df = drop_recurring_lines(
        make_documents_df(either_spark, documents), keep_first=keep_first
    )
    assert collect_sorted_tuples(result_df, "doc_id", "text") == [
        (n, generate_text(n, 20) if n in trimmed_ids else text) for n, text in documents
    ]


def test_keep_first_preserves_first_document_and_its_duplicates(spark):
    documents = make_pages_with_bylines(6)
    docs_df = make_documents_df(spark, [*documents, (9, documents[0][1])])
    result_df = drop_recurring_lines(docs_df, keep_first=True, count_as="dropped")
    assert collect_sorted_tuples(result_df.filter("dropped = 0"), "doc_id") == [
        (0,),
        (9,),
    ]


def test_preserves_edge_case_rows_and_other_columns(either_spark):
    footer_rows = [
        (None, f"\n{generate_text(n, 5)}\n\nAll  rights\treserved.\r\n{n} {n}")
        for n in range(5)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            either_spark,
            [*make_edge_case_rows(), *footer_rows, (99, "All rights reserved.")],
        )
    )
    result_df = drop_recurring_lines(docs_df)
    cleaned_rows = [(None, f"\n{generate_text(n, 5)}\n\n{n} {n}") for n in range(5)]
    assert_same_rows(
        result_df.select("doc_id", "text").collect(),
        [*make_edge_case_rows(), *cleaned_rows, (99, "")],
    )
    assert result_df.columns == docs_df.columns and collect_sorted_tuples(
        result_df.drop("text")
    ) == collect_sorted_tuples(docs_df.drop("text"))


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(make_documents_df(spark, [])).collect() == []


def test_dense_leaves_match_brute_force_after_repartitioning(large_spark):
    rng = random.Random(0)
    words = ["a"] * 12 + [*"bcdefghijklmnopqrstuvwxyz", "7", "x9"]
    lines = [" ".join(rng.choices(words, k=rng.randint(0, 8))) for _ in range(1500)]
    documents = [(n, "\n".join(lines[n::300])) for n in range(300)]
    docs_df = (
        make_documents_df(large_spark, documents)
        .repartition(7, F.xxhash64("text"))
        .select("doc_id", "text")
    )
    assert_same_rows(
        drop_recurring_lines(docs_df, count_as="dropped").collect(),
        remove_boilerplate_brute_force(documents),
    )


def test_query_matches_brute_force(spark, sample, sample_documents):
    rows = documents_without_boilerplate(spark, sample).collect()
    assert_same_rows(
        rows,
        remove_boilerplate_brute_force(
            [(doc_id, row["text"]) for doc_id, row in sample_documents.items()]
        ),
    )
    assert any(row.n_dropped_lines for row in rows)
