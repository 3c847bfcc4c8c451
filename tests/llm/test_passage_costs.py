"""Test that passage search optimisations skip redundant work without changing the results."""

import gc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import (
    compact_windows,
    corpus,
    passage_blocks,
    passage_probes,
    spans,
)
from fleetgauge.llm.batches import map_partitions
from fleetgauge.llm.buckets import DOC_FIELDS, Buckets
from fleetgauge.llm.passage_chains import find_first_indices
from fleetgauge.llm.passage_checks import PassageMatchConfig
from tests.llm.corpora import documents, random_text


def make_candidate_texts(spark, rows):
    """Build a DataFrame that marks each full text as both a candidate copy and a candidate source."""
    full_text_spans = F.array(spans.span(F.lit(0), F.length("text")))
    return corpus.texts(documents(spark, rows)).withColumns(
        {"suspect": full_text_spans, "shared": full_text_spans}
    )


def probed(spark, rows):
    """Probe with no known copies and return (doc ID, source ID, start, end) for each match."""
    known_copies_df = spark.createDataFrame(
        [], f"ref {corpus.REF_TYPE}, source {corpus.REF_TYPE}, start int, end int"
    )
    with corpus.Workspace(spark) as workspace:
        copies_df = passage_probes.probe_for_copies(
            workspace,
            workspace.save(make_candidate_texts(spark, rows)),
            known_copies_df,
            PassageMatchConfig(),
        )
        return set(
            map(
                tuple,
                copies_df.select(
                    "ref.doc_id", "source.doc_id", "start", "end"
                ).collect(),
            )
        )


def test_documents_sharing_only_one_line_are_not_reread(spark, monkeypatch):
    fetched_counts = []
    original_map_texts = passage_probes.map_texts

    def spy_map_texts(df, *args):
        fetched_counts.append(df.count())
        return original_map_texts(df, *args)

    monkeypatch.setattr(passage_probes, "map_texts", spy_map_texts)
    assert (
        probed(
            spark,
            [
                (doc_id, f"{random_text(doc_id + 2, 90)} {random_text(1, 20)}")
                for doc_id in range(20)
            ],
        )
        == set()
    )
    assert fetched_counts == [0]


def test_finds_source_of_passage_with_few_distinct_shingles(spark):
    repetitive_texts = [
        " ".join([random_text(seed, 6)] * n_repeats)
        for seed, n_repeats in ((1, 10), (2, 44))
    ]
    rows = list(
        enumerate(
            repetitive_texts
            + [
                f"{text} {random_text(3 + i, 30)}"
                for i, text in enumerate(repetitive_texts)
            ]
        )
    )
    assert probed(spark, rows) == {
        (2 + i, i, 0, len(text.encode())) for i, text in enumerate(repetitive_texts)
    }


def test_block_prefilter_reduces_work_without_changing_matches(monkeypatch):
    rng = np.random.default_rng(4)
    words = random_text(1, 200).split()

    def make_version(doc_id):
        edited_words = list(words)
        for pos, n_removed, n_added in rng.integers([200, 3, 3], size=(8, 3)):
            edited_words[pos : pos + n_removed] = [f"EDIT{doc_id}"] * n_added
        if doc_id % 7 == 0:
            edited_words[150:150] = edited_words[20:30]
        text = " ".join(
            edited_words[100:] + edited_words[:100]
            if doc_id % 11 == 0
            else edited_words
        ).encode()
        return {
            "ref": {"doc": {"doc_id": doc_id, "digest": 0}},
            "text": text,
            "copied": None,
        }

    ref_type = pa.struct(
        {"doc": pa.struct({"doc_id": pa.int64(), "digest": pa.int64()})}
    )
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    excerpt_type = pa.struct(
        {"ref": ref_type, "text": pa.binary(), "copied": spans_type}
    )
    sources, targets = (
        [make_version(first_id + i) for i in range(60)] for first_id in (0, 100)
    )
    for target in targets[10:]:
        target["copied"] = [{"start": 0, "end": len(target["text"])}]
        target[
            "text"
        ] += f" {random_text(2, rng.integers(5, 40))} {' '.join(words[-6:])}".encode()
    shared_counts = []
    original_dense_runs = passage_blocks.dense_runs

    def spy_dense_runs(shared_positions, *args):
        shared_counts.append(len(shared_positions))
        return original_dense_runs(shared_positions, *args)

    def run_search():
        shared_counts.clear()
        block_index = passage_blocks._BlockIndex(
            pa.array(sources, excerpt_type), PassageMatchConfig()
        )
        return list(block_index.search(pa.array(targets, excerpt_type))), sum(
            shared_counts
        )

    monkeypatch.setattr(passage_blocks, "dense_runs", spy_dense_runs)
    actual, filtered_cost = run_search()
    monkeypatch.setattr(passage_blocks, "_MOST_CELLS", 0, raising=False)
    expected, unfiltered_cost = run_search()
    assert actual == expected != []
    assert filtered_cost < unfiltered_cost / 2


def test_worker_excludes_loaded_modules_from_garbage_collection(spark):
    def check_gc_scans_numpy(batches):
        for _ in batches:
            yield [[any(obj is np for obj in gc.get_objects())]]

    assert map_partitions(
        spark.range(1), check_gc_scans_numpy, "is_walked boolean"
    ).collect() == [(False,)]


@pytest.mark.parametrize("width", [1, 2, 5, 46])
@pytest.mark.parametrize("values", [3, 2**32])
def test_wide_nodes_match_full_cartesian_tree(width, values):
    hashes = np.random.default_rng(width).integers(values, size=900, dtype=np.uint32)
    bounds = [(0, 46), (50, 46), (50, 95), (99, 600), (600, 900)]

    def build_nodes(origin, left, right):
        if right - left < width:
            return []
        root = min(
            range(left, right),
            key=lambda pos: (hashes[pos], (pos - origin) * 0x9E3779B9 % 2**32),
        )
        return [
            [left, root, right],
            *build_nodes(origin, left, root),
            *build_nodes(origin, root + 1, right),
        ]

    expected = [
        node for left, right in bounds for node in build_nodes(left, left, right)
    ]
    assert sorted(
        compact_windows._find_wide_nodes(hashes, np.array(bounds), width).T.tolist()
    ) == sorted(expected)


@pytest.mark.parametrize("size", [1, 100, 50_000])
def test_first_indices_match_dict_lookup(size):
    rng = np.random.default_rng(size)
    values, reference = rng.choice(rng.integers(-(2**63), 2**63, size), (2, size))
    first_indices = {
        value: index for index, value in reversed(list(enumerate(reference.tolist())))
    }
    for lookup_values in (values, reference):
        assert find_first_indices(lookup_values, reference).tolist() == [
            first_indices.get(value, -1) for value in lookup_values.tolist()
        ]


def test_totals_are_correct_when_skewed_key_is_split_across_buckets(spark):
    dtype = np.dtype([("key", "<i8"), *DOC_FIELDS, ("count", "<i8")])
    keys = [-7] * 300 + np.random.default_rng(1).integers(400, size=600).tolist()

    def to_records(batch):
        records = np.ones(len(batch), dtype)
        records["key"], records["doc_id"] = batch["key"], batch["doc_id"]
        yield records

    def sum_counts(records, offsets):
        totals = records.take(offsets[:-1])
        totals["count"] = np.add.reduceat(records["count"], offsets[:-1])
        return totals

    def attach_totals(records, totals):
        records["count"] = totals["count"]
        return [records]

    buckets = Buckets(5, np.array([-7]), np.array([4]))
    keys_df = spark.createDataFrame(list(enumerate(keys)), "doc_id bigint, key bigint")
    packed_rows = buckets.with_totals(
        keys_df, to_records, dtype, sum_counts, attach_totals
    ).collect()
    actual = np.frombuffer(b"".join(row.records for row in packed_rows), dtype)[
        ["doc_id", "count"]
    ]
    counts = Counter(keys)
    assert sorted(actual.tolist()) == [
        (doc_id, counts[key]) for doc_id, key in enumerate(keys) if counts[key] > 1
    ]
