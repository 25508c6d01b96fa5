"""Test SimHash, the pigeonring join and connected components against brute-force references."""

import random
from itertools import combinations

import pytest
import xxhash

from holdfast.llm.components import find_connected_components
from holdfast.llm.pigeonring import build_chains, find_spanning_edges
from holdfast.llm.queries import simhash_groups
from holdfast.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from holdfast.sources.tables import load
from tests.llm.corpus import (
    WORD_PATTERN,
    collect_by_id,
    documents,
    preserves_extra_columns,
    make_edge_case_documents,
    generate_text,
)


def reference_fingerprint(text):
    words = WORD_PATTERN.findall(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t",
        "One",
        "one TWO",
        "É\xa0É a\x0bb\x1cc d",
        "a b " * 40_000,
        generate_text(1, 500),
    ],
    ids=range(7),
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("fixed", [0, 2**26 - 1, -(2**9)])
def test_every_close_pair_meets_all_chain_thresholds_for_some_start(fixed):
    rings = [build_chains(fixed, start, 2) for start in range(5)]
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    for diff_bits in [*free_bits, *map(sum, combinations(free_bits, 2))]:
        assert any(
            all(
                (diff_bits & int(mask)).bit_count() <= threshold
                for mask, threshold in ring
            )
            for ring in rings
        )


@pytest.mark.parametrize("max_distance, max_bucket", [(1, 2048), (2, 64), (3, 2048)])
def test_spanning_edges_match_all_pairs_components_with_skewed_buckets(
    spark, max_distance, max_bucket
):
    rng = random.Random(max_distance)
    fingerprints = set()
    for size in (700, 30, 30, 5, 2, 1):
        centre, variable_bits = rng.getrandbits(64), rng.sample(range(64), 30)
        for _ in range(size):
            flipped = centre ^ sum(
                1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 6))
            )
            fingerprints.add(flipped - 2**63)
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = find_spanning_edges(df, max_distance, max_bucket).collect()
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, close_pairs)


def test_connected_components_handle_path_star_and_duplicate_edges(spark):
    path = random.Random(2).sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, node) for node in range(200, 600)),
        (-5, -7),
        (-7, -5),
    ]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_grouping_preserves_edge_case_rows_and_groups_blank_documents(spark):
    rows = group_near_duplicates(make_edge_case_documents(spark)).collect()
    assert len(rows) == 11
    assert [row.component_id for row in rows if row.fingerprint == 0] == [2] * 4
    assert {row.component_id for row in rows if row.doc_id is None} == {2, None}


def test_deduplication_keeps_one_row_per_group(spark):
    rows = drop_near_duplicates(make_edge_case_documents(spark)).collect()
    assert sorted((row.doc_id for row in rows), key=str) == [1, 1, 2, 5, 6, 7, None]
    assert preserves_extra_columns(rows)


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_all_pairs(spark, medium):
    texts = collect_by_id(load(spark, medium, "documents"), "text")
    hashes = {doc_id: fingerprint(text) % 2**64 for doc_id, text in texts.items()}
    close_pairs = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if distance(hashes[a], hashes[b]) <= 2
    ]
    components = reference_connected_components(hashes, close_pairs)
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(hashes)
    ]
    assert sorted(simhash_groups(spark, medium).collect()) == expected
