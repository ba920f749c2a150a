import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm.queries import near_duplicates
from tallyhouse.llm.simhash import (
    SimHashSettings,
    find_near_duplicate_edges,
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    bits = [
        format(xxh64_intdigest(" ".join(shingle).encode(), seed=42), "064b")
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(members) for node, members in components.items()}


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius_at_every_depth(radius):
    parent_mask = 0
    while (
        len(unset_bits := [bit for bit in range(64) if not parent_mask >> bit & 1])
        > radius
    ):
        masks = build_covering_masks(radius, parent_mask)
        assert len(masks) < 2 << radius and parent_mask not in masks
        for flipped_bits in combinations(unset_bits, radius):
            assert any(
                not mask & sum(1 << bit for bit in flipped_bits) for mask in masks
            )
        parent_mask = masks[-1]


@pytest.mark.parametrize("radius, bucket_limit", [(1, 1), (2, 1024), (2, 8), (3, 64)])
def test_connected_components_match_brute_force_for_any_bucket_limit(
    large_spark, radius, bucket_limit
):
    rng = random.Random(radius)
    dense_cluster = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(500)
    ]
    chain = [rng.getrandbits(64)]
    for _ in range(100):
        chain.append(
            chain[-1]
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([radius, radius + 1]))
            )
        )
    fingerprints = (
        np.array(list({*dense_cluster, *chain}), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = large_spark.createDataFrame(zip(fingerprints), "fingerprint long")
    edges = collect_sorted_tuples(
        find_near_duplicate_edges(
            fingerprints_df, SimHashSettings(radius=radius, bucket_limit=bucket_limit)
        )
    )
    brute_force_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, brute_force_edges
    )


def cluster_brute_force(texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    component_ids = find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
        ],
    )
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]


def test_near_duplicates_matches_brute_force(spark, sample, sample_documents):
    expected = cluster_brute_force(
        (doc_id, row["text"]) for doc_id, row in sample_documents.items()
    )
    assert_same_rows(near_duplicates(spark, sample).collect(), expected)


def test_near_duplicates_are_grouped_transitively(either_spark):
    words = generate_text(0, 900).split()
    texts = [
        (37 * shift % 101, " ".join(words[shift : shift + 800])) for shift in range(100)
    ]
    expected = cluster_brute_force(texts)
    fingerprints = {
        doc_id: int(hex_fingerprint, 16) for doc_id, hex_fingerprint, _ in expected
    }
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[component_id]) > 2
        for doc_id, _, component_id in expected
    )
    groups_df = find_near_duplicate_groups(make_documents_df(either_spark, texts))
    assert collect_sorted_tuples(groups_df, "doc_id", "component_id") == sorted(
        row[::2] for row in expected
    )


def test_edge_case_fingerprints_match_reference_and_blank_texts_form_one_group(
    either_spark,
):
    texts = [*make_edge_case_rows(), (70, generate_text(0, 70_000))]
    rows = find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(either_spark, texts))
    ).collect()
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in texts]
    expected = [
        (doc_id, fingerprint, doc_id if fingerprint else 0)
        for doc_id, fingerprint in fingerprints
    ]
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows],
        expected,
    )


def test_deduplication_keeps_one_unchanged_row_per_group(either_spark):
    long_text = generate_text(0, 5000)
    expected_rows = [
        (1, long_text),
        (2, "twice over"),
        (2, "same id, other text"),
        (3, None),
        (None, "no id"),
    ]
    duplicate_rows = [
        (9, f"{long_text.upper()} more"),
        (None, long_text),
        (2, "twice over"),
        (4, " "),
        (None, "no id"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            make_documents_df(either_spark, duplicate_rows + expected_rows)
        )
    )
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        with_conflicting_columns(make_documents_df(either_spark, expected_rows))
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
