import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import rows
from tripmart.llm import simhash

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_reference_fingerprint(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_corpus_rows():
    words = generate_text("original", 400).split()
    edited = [
        " ".join(words[: 9 * n] + ["edit"] + words[9 * n + n % 7 :]) for n in range(40)
    ]
    texts = (
        edited
        + [generate_text("copied", 30)] * 30
        + [generate_text(n, n) for n in range(1, 30)]
    )
    return [
        *enumerate([*texts, "A b", "a B"]),
        *EDGE_CASE_ROWS,
        (None, generate_text("copied", 30)),
    ]


@pytest.mark.usefixtures("at_scale")
def test_groups_match_brute_force(spark):
    doc_fingerprints = [
        (row[0], compute_reference_fingerprint(row[1])) for row in make_corpus_rows()
    ]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = compute_reference_components(
        fingerprints, find_near_pairs(fingerprints, 4)
    )

    def get_min_doc_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, fp in doc_fingerprints
                if fp in components[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    result = simhash.find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, make_corpus_rows()))
    )
    actual = Counter(
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in result.collect()
    )
    assert actual == Counter(
        (doc_id, fp, get_min_doc_id(fp)) for doc_id, fp in doc_fingerprints
    )
    assert max(map(len, components.values())) > 10


def test_keeps_one_unmodified_row_per_group(spark):
    text = generate_text("original", 2000)
    input_rows = [
        (7, text),
        (3, f"{text} more"),
        (None, text),
        (5, generate_text("other", 60)),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(create_documents_df(spark, input_rows))
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    actual = rows(deduplicated)
    assert actual <= rows(docs)
    assert Counter(row[0] for row in actual.elements()) == Counter(
        [3, 5, 1001, None, 1004, 1005, -1006]
    )


@pytest.mark.parametrize(("distance", "tile_size"), [(4, 1024), (4, 16), (2, 5)])
def test_grid_join_preserves_connected_components_with_skewed_cells(
    spark, distance, tile_size
):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(3)]
    bit_flips = [rng.sample(range(64), rng.randint(1, 6)) for _ in range(600)]
    fingerprints = {
        (rng.choice(centres) ^ sum(1 << bit for bit in bits)) - 2**63
        for bits in bit_flips
    }
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, distance, tile_size
    ).collect()
    assert compute_reference_components(
        fingerprints, edges
    ) == compute_reference_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_at_least_one_grid_mask_excludes_all_changed_segments(distance):
    masks = simhash.build_grid_masks(distance)
    for segments in combinations(range(0, 64, 2), distance):
        changed_bits = sum(3 << shift for shift in segments)
        assert any(not mask & changed_bits for mask in masks)


def test_embedding_hamming_distance_equals_manhattan_distance_of_bit_counts():
    left, right = np.random.default_rng(0).integers(
        2**64, size=(2, 500), dtype=np.uint64
    )
    counts = [
        [np.bitwise_count(side >> shift & 3) for shift in range(0, 64, 2)]
        for side in (left, right)
    ]
    manhattan = np.abs(np.subtract(*counts, dtype=int)).sum(axis=0)
    assert (
        np.bitwise_count(
            simhash.embed_fingerprints(left) ^ simhash.embed_fingerprints(right)
        )
        == manhattan
    ).all()
    assert (manhattan <= np.bitwise_count(left ^ right)).all()


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.find_near_duplicate_groups(create_documents_df(spark, [])).collect()
        == []
    )
