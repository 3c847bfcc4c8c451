"""Tests checking SimHash clusters against a brute-force pairwise comparison of fingerprints."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from fleetgauge.llm import queries, simhash
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    random_text,
    stored,
    collect_retained_docs,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def near_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = connected_components(fingerprints, near_pairs(fingerprints, 2))
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other in doc_fingerprints
            if other in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_similarity_edges_yield_same_components_as_brute_force(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for fingerprint in (
        0,
        2**63,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(150)),
    ):
        for _ in range(5):
            fingerprints.add(fingerprint - 2**64 * (fingerprint >= 2**63))
            for bit in rng.choices([0, 0, 63, 63, *range(64)], k=rng.randint(1, 4)):
                fingerprint ^= 1 << bit
    fingerprints |= set(range(64))
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = simhash.build_similarity_edges(fingerprints_df, distance).collect()
    assert all(parent < node for node, parent in edges)
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, near_pairs(fingerprints, distance)
    )


def test_clusters_match_brute_force_on_edge_cases(spark):
    result = simhash.find_near_duplicate_groups(
        documents(spark, EDGE_CASE_DOCS, clashing=True)
    ).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in result
    ) == Counter(brute_force_clusters(EDGE_CASE_DOCS))


def test_deduplication_keeps_one_row_per_cluster(spark):
    near_duplicates = [(100 + i, f"{random_text(7, 3000)} own{i}") for i in range(30)]
    rows = EDGE_CASE_DOCS + near_duplicates
    expected = {
        row
        for row, (doc_id, _, cluster_id) in zip(rows, brute_force_clusters(rows))
        if doc_id == cluster_id
    }
    assert len(expected & set(near_duplicates)) < 5
    assert collect_retained_docs(
        simhash.drop_near_duplicates(documents(spark, rows, clashing=True))
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_archive(spark, sample_archive):
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in brute_force_clusters(
            stored(sample_archive)
        )
    )
    assert to_multiset(queries.near_duplicates(spark, sample_archive)) == expected
