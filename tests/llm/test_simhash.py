"""Tests for SimHash fingerprints and clusters against naive bit counting and all-pairs comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from inkledger.llm import queries, simhash
from inkledger.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    preserves_conflicting_columns,
    read_sample_rows,
    table,
    with_clashing_columns,
    random_words,
)
from tests.support import sorted_rows

ALL_BITS = (1 << 64) - 1


def counted_fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = [
        tokens[start : start + 3] for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(fingerprints: dict, radius: int) -> dict:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= radius
    ]
    return connected_components(fingerprints, edges)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_edges_yield_same_components_as_brute_force(spark, radius):
    rng, fingerprints = random.Random(radius), set()
    for base in [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(200))]:
        fingerprints |= {
            base,
            base
            ^ sum(
                1 << bit for bit in rng.sample(range(64), radius + (rng.random() < 0.3))
            ),
        }
    fingerprints = {
        to_signed_int64(value) for value in fingerprints | {7 << 61, ALL_BITS ^ 7 << 61}
    }
    edges = sorted_rows(
        find_near_duplicate_edges(
            table(
                spark, "fingerprint long", zip([*fingerprints, None, 0], strict=True)
            ),
            radius,
        )
    )
    assert connected_components(fingerprints, edges) == brute_force_clusters(
        {value: value for value in fingerprints}, radius
    )


def test_dense_cluster_is_connected_with_linear_edge_count(spark):
    fingerprints = [0, *(1 << bit for bit in range(60))]
    edges = sorted_rows(
        find_near_duplicate_edges(
            table(spark, "fingerprint long", zip(fingerprints, strict=True)), 1
        )
    )
    assert len(edges) == 60 and set(
        connected_components(fingerprints, edges).values()
    ) == {0}


def test_handles_edge_cases_long_texts_and_tied_bits(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Four words tie bits",
        "four\tWORDS  tie bits ",
        "ab cd ef " * 25_000,
    ]
    fingerprints = dict(enumerate(map(counted_fingerprint, texts)))
    clusters = brute_force_clusters(fingerprints, 3)
    actual = sorted_rows(
        group_near_duplicates(with_clashing_columns(make_corpus(spark, texts)))
    )
    assert actual == [
        (doc_id, to_signed_int64(value), clusters[doc_id])
        for doc_id, value in fingerprints.items()
    ]


def test_sample_with_injected_near_duplicates_matches_brute_force(spark, tmp_path):
    texts = [row["text"] for row in read_sample_rows("documents")]
    texts += [text + " added" * count for text in texts[:40] for count in (1, 2, 3)]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = dict(enumerate(map(counted_fingerprint, texts)))
    clusters = brute_force_clusters(fingerprints, 3)
    assert len(set(clusters.values())) < len(set(fingerprints.values()))
    expected = sorted(
        (doc_id, f"{value:016x}", clusters[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert sorted_rows(queries.simhash_groups(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_deduplication_keeps_one_row_per_cluster(
    spark, shuffled_plans, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(simhash, "_MOST_BROADCAST_ROWS", broadcast_rows)
    first, second, third = (
        " ".join(random_words(random.Random(seed), 3000)) for seed in range(3)
    )
    rows = [
        (5, first),
        (2, first + " more"),
        (2, first + " more"),
        (None, first),
        (5, second),
        (None, third),
    ]
    docs = table(spark, "doc_id long, text string", [*rows, (8, None), (9, " ")])
    deduplicated_rows = (
        drop_near_duplicates(with_clashing_columns(docs)).orderBy("doc_id").collect()
    )
    assert [row[:2] for row in deduplicated_rows] == [
        (None, third),
        (2, first + " more"),
        (5, second),
        (8, None),
    ]
    assert preserves_conflicting_columns(deduplicated_rows)


def test_empty_input_returns_no_clusters(spark):
    assert group_near_duplicates(make_corpus(spark, [])).collect() == []
