"""Test near-duplicate passage detection: compact windows against sliding minima, and results against brute force."""

import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from fleetgauge.llm import (
    corpus,
    passage_checks,
    passage_probes,
    passages,
    queries,
    spans,
)
from fleetgauge.llm.compact_windows import build_compact_windows
from fleetgauge.llm.passage_checks import PassageMatchConfig, verify_candidates
from fleetgauge.operators import ordered
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    random_text,
    stored,
    collect_retained_docs,
)


def find_similar_runs(target, source):
    """Yield the first and last shingle index of variable-length ``target`` runs similar to the aligned ``source`` span."""
    first_positions = {
        shingle: pos for pos, shingle in reversed(list(enumerate(source)))
    }
    matches = {
        (pos, first_positions[shingle])
        for pos, shingle in enumerate(target)
        if shingle in first_positions
    }
    starts, ends = (
        [
            (pos, source_pos)
            for pos, source_pos in matches
            if (pos + step, source_pos + step) not in matches
        ]
        for step in (-1, 1)
    )
    for (first, source_first), (last, source_last) in product(starts, ends):
        if last - first >= 45:
            left = set(target[first : last + 1])
            right = set(source[source_first : source_last + 1])
            if 5 * len(left & right) >= 4 * len(left | right):
                yield first, last


def brute_force_duplicate_words(rows):
    """Return (doc ID, byte offset) for each word in a run of passages that are similar to passages in earlier documents."""
    postings = defaultdict(list)
    shingles_by_doc = {}
    duplicate_words = set()
    for doc_id, text in sorted(rows):
        words = list(re.finditer(rb"\S+", text.encode().lower()))
        shingles = [
            hash(tuple(word[0] for word in words[pos : pos + 5]))
            for pos in range(len(words) - 4)
        ]
        shingles_by_doc[doc_id] = shingles
        is_known = [shingle in postings for shingle in shingles]
        is_duplicate = np.zeros(len(words), bool)
        for start in (
            start
            for start in range(len(shingles) - 45)
            if sum(is_known[start : start + 46]) >= 37
        ):
            passage = set(shingles[start : start + 46])
            alignments = {
                (source_id, pos - shift)
                for shift in range(10)
                for source_id, pos in postings.get(shingles[start + shift], ())
            }
            for source_id, pos in alignments:
                pos = max(min(pos, len(shingles_by_doc[source_id]) - 46), 0)
                source_passage = set(shingles_by_doc[source_id][pos : pos + 46])
                if len(shingles_by_doc[source_id]) >= 46 and len(
                    passage & source_passage
                ) >= 0.8 * len(passage | source_passage):
                    shared_positions = [
                        i
                        for i in range(start, start + 46)
                        if shingles[i] in source_passage
                    ]
                    is_duplicate[shared_positions[0] : shared_positions[-1] + 5] = True
        for source_id, count in Counter(
            source_id
            for shingle in shingles
            for source_id, _ in postings.get(shingle, ())
        ).items():
            for first, last in (
                find_similar_runs(shingles, shingles_by_doc[source_id])
                if count >= 37
                else ()
            ):
                is_duplicate[first : last + 5] = True
        for first, stop in np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).reshape(-1, 2):
            duplicate_words |= {
                (doc_id, word.start())
                for word in words[first:stop]
                if stop - first >= 50
            }
        for shingle, pos in {
            shingle: pos for pos, shingle in reversed(list(enumerate(shingles)))
        }.items():
            postings[shingle].append((doc_id, pos))
    return duplicate_words


def replace_every_nth_word(text, n, replacement="EDIT"):
    return " ".join(
        replacement if pos % n == n // 2 else word
        for pos, word in enumerate(text.split())
    )


def collect_removed_spans(spark, rows):
    """Map the ID of each document with removed spans to its span texts and source IDs."""
    texts = dict(rows)
    report = passages.build_passage_report(documents(spark, rows)).collect()
    assert len(report) == len(rows)
    return {
        row.doc_id: (
            [
                texts[row.doc_id].encode()[start:end].decode()
                for start, end in row.spans
            ],
            row.source_ids,
        )
        for row in report
        if row.spans
    }


def test_compact_windows_cover_each_passage_once_per_hash_function(spark):
    config = PassageMatchConfig()
    rows = [
        (1, " ".join(f"w{i:04d}" for i in range(2000))),
        (2, "again " * 2000),
        (3, "short " * 49),
    ]
    windows = build_compact_windows(
        corpus.texts(documents(spark, rows)), config
    ).collect()
    coverage = Counter(
        (row.ref.doc_id, start)
        for row in windows
        for start in range(row.first, row.last + 1, 6)
    )
    assert coverage == {
        (doc_id, 6 * start): config.hashes for doc_id in (1, 2) for start in range(1951)
    }
    assert all(row.end == row.last + 50 * 6 - 1 for row in windows)
    assert len(windows) < 2 * config.hashes * 2000 * 3 / 47


def test_removes_exact_and_near_duplicate_passages_and_preserves_surrounding_text(
    spark,
):
    def pad_with_random_text(seed, passage):
        return f"{random_text(seed, 80)} {passage}\n{random_text(seed + 1, 80)}"

    originals = [
        random_text(seed, size) for seed, size in enumerate((50, 49, 300, 300, 200))
    ]
    shortest, too_short, long, to_rewrite, before_insertion = originals
    after_insertion = " ".join(
        [*before_insertion.split()[:100], "EXTRA", *before_insertion.split()[100:]]
    )
    reformatted = shortest.replace("a", "A").replace(" ", "\t ")
    copies = [
        reformatted,
        too_short,
        replace_every_nth_word(long, 60),
        replace_every_nth_word(to_rewrite, 12),
        after_insertion,
    ]
    rows = [
        (doc_id, pad_with_random_text(100 + 2 * doc_id, text))
        for doc_id, text in enumerate(originals + copies)
    ]
    assert collect_removed_spans(spark, rows) == {
        5: ([copies[0]], [0]),
        7: ([copies[2]], [2]),
        9: ([copies[4]], [4]),
    }


def replace_middle_words(text, n_removed, n_added):
    """Replace ``n_removed`` words in the middle of the text with ``n_added`` new words."""
    words = text.split()
    middle = (len(words) - n_removed) // 2
    return " ".join(
        [
            *words[:middle],
            *(f"EDIT{i}" for i in range(n_added)),
            *words[middle + n_removed :],
        ]
    )


def test_similarity_covers_full_passage_across_multi_word_edit(spark):
    similar_cases = [
        (90, 2, 2),
        (60, 2, 2),
        (75, 0, 2),
        (100, 3, 0),
        (400, 30, 30),
        (900, 0, 150),
    ]
    rows, expected = [], {}
    for source_id, (size, n_removed, n_added) in enumerate(
        [*similar_cases, (56, 2, 2), (90, 8, 8)]
    ):
        passage = random_text(source_id, size)
        copy = replace_middle_words(passage, n_removed, n_added)
        for doc_id, text in ((source_id, passage), (100 + source_id, copy)):
            rows.append(
                (
                    doc_id,
                    f"{random_text(200 + doc_id, 80)} {text} {random_text(400 + doc_id, 80)}",
                )
            )
        if source_id < len(similar_cases):
            expected[100 + source_id] = ([copy], [source_id])
    assert collect_removed_spans(spark, rows) == expected


def test_detects_minimum_length_passages_when_edit_changes_most_min_hashes(spark):
    # With these seeds, the edit leaves only two of the six min-hashes unchanged.
    originals = {seed: random_text(seed, 50) for seed in (77, 78, 114)}
    copies = {
        1000 + seed: replace_every_nth_word(text, 50)
        for seed, text in originals.items()
    }
    expected = {doc_id: ([text], [doc_id - 1000]) for doc_id, text in copies.items()}
    assert collect_removed_spans(spark, list((originals | copies).items())) == expected


def test_two_word_edit_matches_source_whose_shingles_all_occur_in_earlier_documents(
    spark,
):
    passage = random_text(1, 90)
    words = passage.split()
    copy = replace_middle_words(passage, 2, 2)
    fragment_rows = [
        (
            pos,
            f"{random_text(pos + 2, 60)} {' '.join(words[pos : pos + 12])} {random_text(pos + 200, 60)}",
        )
        for pos in range(86)
    ]
    assert collect_removed_spans(
        spark, [*fragment_rows, (100, passage), (101, copy)]
    ) == {101: ([copy], [100])}


def test_source_contains_probe_witness_pair_for_any_passage_length():
    rng = np.random.default_rng(2)
    config = PassageMatchConfig()
    for size in rng.integers(46, 200, 500):
        missing_positions = rng.integers(1, size - size // 5) + np.arange(size // 5)
        doc_freqs = rng.choice([1, 2, 50, 9000], size)
        doc_freqs[missing_positions] = rng.choice([0, 1, 10**6], len(missing_positions))
        pairs = passage_probes._select_rarest_probes(
            rng.permutation(size), doc_freqs, np.zeros(size, bool), config
        )
        assert (~np.isin(pairs, missing_positions)).all(axis=0).any()


def test_detects_copies_among_many_documents_sharing_all_their_shingles(
    spark, monkeypatch
):
    monkeypatch.setattr(ordered, "SMALL_SLICE_ROWS", 10)
    passage = random_text(1, 70)
    words = passage.split()

    def make_fragmented_text(doc_id):
        fragments = (
            [*words[pos : pos + 12], random_text(100 * doc_id + pos + 9, 40)]
            for pos in range(0, 70, 8)
        )
        return " ".join(map(" ".join, fragments))

    texts = {doc_id: make_fragmented_text(doc_id) for doc_id in range(60)}
    texts |= {
        20: passage,
        30: f"{passage} {random_text(2, 9)}",
        40: replace_every_nth_word(passage, 70),
    }
    actual = {
        doc_id: (removed, sources[0])
        for doc_id, (removed, sources) in collect_removed_spans(
            spark, list(texts.items())
        ).items()
    }
    assert actual == {30: ([passage], 20), 40: ([texts[40]], 20)}


def test_batched_candidates_are_compared_only_with_their_own_source(spark):
    first = random_text(1, 70)
    second = random_text(2, 70)
    texts = dict(enumerate([first, second, replace_every_nth_word(first, 70), second]))
    refs = {doc_id: (doc_id, 0) for doc_id in texts}
    full_spans = {doc_id: [(0, len(text.encode()))] for doc_id, text in texts.items()}
    ref_type = corpus.REF_TYPE
    spans_type = spans.SPANS_TYPE
    pairs = [
        (refs[target_id], refs[source_id], full_spans[target_id], full_spans[source_id])
        for target_id in (2, 3)
        for source_id in (0, 1)
    ] * 20
    candidates_df = spark.createDataFrame(
        pairs,
        f"ref {ref_type}, source {ref_type}, own {spans_type}, other {spans_type}",
    )
    texts_df = spark.createDataFrame(
        [(refs[doc_id], text.encode()) for doc_id, text in texts.items()],
        f"ref {ref_type}, text binary",
    )
    copies_df = verify_candidates(candidates_df, texts_df, PassageMatchConfig()).select(
        "ref.doc_id", "source.doc_id", "start", "end"
    )
    assert Counter(map(tuple, copies_df.collect())) == {
        (2, 0, *full_spans[2][0]): 20,
        (3, 1, *full_spans[3][0]): 20,
    }


def test_source_missing_few_shingles_contains_probe_witness_pair():
    rng = np.random.default_rng(1)
    config = PassageMatchConfig()
    for _ in range(2000):
        missing_positions = rng.choice(np.arange(1, 45), rng.integers(6), replace=False)
        doc_freqs = rng.choice([1, 2, 50, 9000], 46, p=rng.dirichlet(np.ones(4) / 3))
        doc_freqs[missing_positions] = rng.choice([0, 1, 10**6], len(missing_positions))
        pairs = passage_probes._select_rarest_probes(
            rng.permutation(46), doc_freqs, np.zeros(46, bool), config
        )
        assert (~np.isin(pairs, missing_positions)).all(axis=0).any()


def test_each_version_in_edit_chain_matches_previous_version(spark):
    versions = [random_text(1, 240).split()]
    for step in range(1, 7):
        versions.append(
            [
                f"EDIT{step}" if pos % 60 == 7 * step else word
                for pos, word in enumerate(versions[-1])
            ]
        )
    rows = [(step, " ".join(words)) for step, words in enumerate(versions)]
    actual = collect_removed_spans(spark, rows)
    assert {step: removed for step, (removed, _) in actual.items()} == {
        step: [text] for step, text in rows[1:]
    }
    assert all(step - 1 in sources for step, (_, sources) in actual.items())


def test_frequent_passage_is_retained_only_in_first_document(spark):
    passage = random_text(1, 51)
    actual = collect_removed_spans(
        spark, [(doc_id, f"own{doc_id} {passage}") for doc_id in range(400)]
    )
    assert actual == {doc_id: ([passage], [0]) for doc_id in range(1, 400)}


@pytest.fixture
def compared(monkeypatch):
    """Record the bytes of text fetched to compare each document with its candidates."""
    bytes_by_doc = Counter()
    original_map_partitions = passage_checks.map_partitions

    def spy_map_partitions(df, function, schema):
        for ref, size in df.select("ref", "size").collect():
            bytes_by_doc[getattr(ref, "doc", ref).doc_id] += size
        return original_map_partitions(df, function, schema)

    monkeypatch.setattr(passage_checks, "map_partitions", spy_map_partitions)
    return bytes_by_doc


def test_skips_fetching_long_documents_with_only_passage_fragments(spark, compared):
    passage = random_text(1, 70)
    lines = [" ".join(passage.split()[pos : pos + 12]) for pos in range(0, 70, 8)]
    rows = [
        (
            doc_id,
            " ".join(
                f"{line} {random_text(100 * doc_id + i + 9, 20)}"
                for i, line in enumerate(lines)
            ),
        )
        for doc_id in range(60)
    ]
    rows = [
        (doc_id, f"{text} {random_text(9000 + doc_id, 2000)}") for doc_id, text in rows
    ]
    assert collect_removed_spans(
        spark, [*rows, (100, passage), (101, f"{passage} end")]
    ) == {101: ([passage], [100])}
    assert 0 < compared[100] + compared[101] < sum(len(text) for _, text in rows) / 4


def test_probes_use_only_edits_shared_with_few_other_versions():
    doc_freqs = 5000 + np.arange(100)
    doc_freqs[np.r_[10:15, 40:45, 70:75]], doc_freqs[np.r_[25:30, 55:60, 85:90]] = 0, 3
    for n_copied in (0, 50):
        probes, _ = passage_probes._select_rarest_probes(
            np.arange(100), doc_freqs, np.arange(100) < n_copied, PassageMatchConfig()
        )
        assert set(doc_freqs[probes]) == {3}


def test_removed_words_match_brute_force_for_many_versions(spark, monkeypatch):
    monkeypatch.setattr("fleetgauge.llm.passage_blocks.BLOCK_BYTES", 2**14)
    monkeypatch.setattr("fleetgauge.llm.passage_blocks.WAVE_BYTES", 2**18)
    rng = np.random.default_rng(3)
    words = random_text(1, 120).split()
    rows = [
        (doc_id, " ".join(np.where(rng.random(120) < 0.03, "EDIT", words)))
        for doc_id in range(150)
    ]
    actual = {
        (row.doc_id, start + word.start())
        for row in passages.build_passage_report(documents(spark, rows)).collect()
        for start, end in row.spans
        for word in re.finditer(rb"\S+", rows[row.doc_id][1].encode()[start:end])
    }
    expected = brute_force_duplicate_words(rows)
    assert len(actual & expected) >= 0.999 * max(len(actual), len(expected)) > 0


def test_edge_case_rows_keep_columns_and_only_later_copies_are_emptied(spark):
    deduplicated_df = passages.remove_copied_passages(
        documents(spark, EDGE_CASE_DOCS, clashing=True)
    )
    copies = {(2**62, random_text(1, 120)), (11, random_text(3, 90))}
    assert collect_retained_docs(deduplicated_df) == Counter(
        (row[0], "") if row in copies else row for row in EDGE_CASE_DOCS
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_removed_spans(spark, []) == {}


def test_rejects_invalid_config():
    for settings in ({"min_words": 4}, {"min_agreeing": 7}, {"similarity": 0}):
        with pytest.raises(ValueError):
            PassageMatchConfig(**settings)


def test_report_matches_brute_force_on_sample(spark, sample_archive):
    rows = stored(sample_archive)
    texts = dict(rows)
    actual = {
        (row.doc_id, start + word.start())
        for row in queries.copied_passages(spark, sample_archive).collect()
        for start, end in row.spans
        for word in re.finditer(rb"\S+", texts[row.doc_id].encode()[start:end])
    }
    expected = brute_force_duplicate_words(rows)
    assert len(actual & expected) >= 0.99 * max(len(actual), len(expected)) > 0
    assert {doc_id for doc_id, _ in actual} <= {doc_id for doc_id, _ in expected}
