"""Test distributed counts of repeated hashes against an in-memory count."""

from collections import Counter

import numpy as np
import pytest

from fleetgauge.llm.hash_counts import count_repeated_hashes


def repeats(spark, path, hash_groups, block_size):
    """Write each group of hashes to Parquet as text and return the sorted counts of repeated hashes."""

    def parse_hashes(texts):
        return np.array(
            [int(word) for text in texts.to_pylist() for word in text.split()], np.int64
        )

    spark.createDataFrame(
        [(" ".join(map(str, group)),) for group in hash_groups], "text string"
    ).write.parquet(path)
    return sorted(
        map(
            tuple,
            count_repeated_hashes(
                spark.read.parquet(path), parse_hashes, 500, block_size
            ).collect(),
        )
    )


@pytest.mark.parametrize("block_size", [7, 2**20])
def test_counts_are_exact_across_block_boundaries(spark, tmp_path, block_size):
    rng = np.random.default_rng(1)
    pool = rng.integers(-(2**63), 2**63, 3000)
    boundary_values = [-(2**63), -1, 0, 2**63 - 1]
    groups = [
        boundary_values,
        [],
        *([*rng.choice(pool, 10), *[pool[0]] * 5] for _ in range(300)),
        boundary_values,
    ]
    counts = Counter(int(value) for group in groups for value in group)
    expected = sorted(entry for entry in counts.items() if entry[1] > 1)
    assert repeats(spark, str(tmp_path / "texts"), groups, block_size) == expected


@pytest.mark.parametrize("groups", [[], [[]], [[1], [2, 3]]])
def test_returns_no_rows_without_repeated_hashes(spark, tmp_path, groups):
    assert repeats(spark, str(tmp_path / "texts"), groups, 2) == []
