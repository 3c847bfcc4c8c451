"""Test chaining of shared shingles against a brute-force comparison of all spans of two texts."""

from itertools import combinations

import numpy as np

from fleetgauge.llm.passage_chains import dense_runs, find_similar_chains
from fleetgauge.llm.words import hash_ngrams, mix64


def hash_shingles(words):
    return hash_ngrams(mix64(np.array(words, np.uint64)), 5)


def find_chain_positions(target, source):
    return {
        pos
        for run_start, run_end in dense_runs(
            np.flatnonzero(np.isin(target, source)), 46, 0.8
        ).T
        for start, end in find_similar_chains(
            target[run_start:run_end], source, 46, 0.8
        )
        for pos in range(run_start + start, run_start + end)
    }


def brute_force_positions(target, source):
    positions = set()
    for (first, source_first), (last, source_last) in combinations(
        np.argwhere(target[:, None] == source).tolist(), 2
    ):
        if last - first >= 45 and not positions.issuperset(range(first, last + 1)):
            left = set(target[first : last + 1].tolist())
            right = set(source[source_first : source_last + 1].tolist())
            if 5 * len(left & right) >= 4 * len(left | right):
                positions.update(range(first, last + 1))
    return positions


def test_chain_positions_match_brute_force():
    rng = np.random.default_rng(1)
    cases_with_matches = 0
    for size in rng.integers(50, 160, 150):
        words = list(range(size))
        for pos, n_removed, n_added in rng.integers(
            [size, 5, 5], size=(rng.integers(1, 5), 3)
        ):
            words[pos : pos + n_removed] = rng.integers(1000, 10**9, n_added)
        target = hash_shingles(words)
        source = hash_shingles(range(size))
        expected = brute_force_positions(target, source)
        assert find_chain_positions(target, source) == expected
        cases_with_matches += bool(expected)
    assert 50 < cases_with_matches < 150


def test_matches_passage_with_swapped_halves():
    target = hash_shingles([*range(40, 80), *range(40)])
    assert find_chain_positions(target, hash_shingles(range(80))) == set(
        range(len(target))
    )


def test_aligns_prefix_and_suffix_repeated_elsewhere_in_source():
    target = hash_shingles([*range(44), 500, 501, *range(46, 90)])
    source = hash_shingles([*range(80, 90), *range(10), *range(1000, 1200), *range(90)])
    assert find_chain_positions(target, source) == set(range(len(target)))
