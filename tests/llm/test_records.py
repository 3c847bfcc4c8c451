"""Tests for token records: checksums, framing, ordering, indexing and parity with the tokenizers library."""

import struct
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from fleetgauge.llm import queries
from fleetgauge.llm.crc32c import crc32c
from fleetgauge.llm.records import (
    CorruptRecord,
    TokenRecordStore,
    frame_records,
    unframe_records,
)
from fleetgauge.llm.vocabularies import JsonTokenizer, resolve_tokenizer_path
from fleetgauge.llm.words import WordCache
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    random_text,
    stored,
)

WORD_LEVEL = resolve_tokenizer_path(queries.WORD_TOKENIZER)
LIBRARY = Tokenizer.from_file(WORD_LEVEL)
OWN = JsonTokenizer(WORD_LEVEL)


def reference_token_ids(text, tokenizer=LIBRARY):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def bitwise_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_crc32c_matches_published_test_vectors():
    assert crc32c([b"123456789", bytes(32), b"\xff" * 32, b""]).tolist() == [
        0xE3069283,
        0x8A9136AA,
        0x62A8AB43,
        0,
    ]


@given(
    st.lists(
        st.tuples(st.binary(max_size=70), st.integers(1, 40)), min_size=1, max_size=5
    )
)
@settings(deadline=None, max_examples=50)
def test_blockwise_crc32c_matches_bitwise_reference(chunk_counts):
    payloads = [chunk * count for chunk, count in chunk_counts]
    assert crc32c(payloads).tolist() == [
        bitwise_crc32c(payload) for payload in payloads
    ]


def test_record_uses_tfrecord_framing():
    def masked_crc(data):
        checksum = bitwise_crc32c(data)
        return struct.pack(
            "<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32
        )

    length = struct.pack("<Q", 3)
    assert frame_records([b"abc"]) == [
        length + masked_crc(length) + b"abc" + masked_crc(b"abc")
    ]


def test_detects_bit_flips_and_truncation():
    (record,) = frame_records([b"payload"])
    assert unframe_records([record]) == [b"payload"]
    for offset in range(len(record)):
        for corrupted in (
            record[:offset] + bytes([record[offset] ^ 4]) + record[offset + 1 :],
            record[:offset],
        ):
            with pytest.raises(CorruptRecord):
                unframe_records([corrupted])


@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from("01 \n'sΣ́ ")),
        max_size=4,
    )
)
@settings(deadline=None)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert OWN.encode(pa.array(texts, pa.binary())).to_pylist() == [
        reference_token_ids(text) for text in texts
    ]


def test_word_cache_returns_correct_values_after_eviction():
    cache = WordCache(pa.int64(), max_bytes=300)
    for seed in (1, 2, 1, 3, 3, 2):
        words = random_text(seed, 12).encode().split() * 2
        values, indices = cache.look_up(
            pa.array(words, pa.large_binary()), pc.binary_length
        )
        assert values.take(indices).to_pylist() == [len(word) for word in words]


@pytest.mark.parametrize(
    ("name", "end_id"), [(queries.WORD_TOKENIZER, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_cases_round_trip_in_order_across_shards(spark, tmp_path, name, end_id):
    store = TokenRecordStore(spark, str(tmp_path / "with space"))
    store.write(
        documents(spark, EDGE_CASE_DOCS, clashing=True),
        resolve_tokenizer_path(name),
        end_id,
        shard_bytes=1000,
    )
    assert len(list((tmp_path / "with space" / "shards").iterdir())) > 2

    rows = sorted(store.read().collect(), key=lambda row: row.start)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = Counter(
        (doc_id, (*reference_token_ids(text, tokenizer), end_id))
        for doc_id, text in EDGE_CASE_DOCS
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in rows) == expected
    assert [row.start for row in rows] == list(
        accumulate((len(row.ids) for row in rows[:-1]), initial=0)
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_DOCS if doc_id is not None),
    ]
    assert to_multiset(store.read_shuffled(seed=1)) == expected


def test_seeded_shuffle_is_deterministic_and_orphan_shards_are_ignored(spark, tmp_path):
    store = TokenRecordStore(spark, str(tmp_path))
    store.write(
        documents(spark, [(doc_id, random_text(doc_id, 5)) for doc_id in range(40)]),
        WORD_LEVEL,
        2,
    )
    (tmp_path / "shards" / "000000-0000-lost-attempt.records").write_bytes(
        b"half a record"
    )
    order, same_seed_order, other_seed_order = (
        [row.doc_id for row in store.read_shuffled(seed).collect()]
        for seed in (1, 1, 2)
    )
    assert order == same_seed_order != other_seed_order
    assert sorted(order) == list(range(40)) != order
    assert store.read().count() == 40


def test_read_raises_on_truncated_shard(spark, tmp_path):
    store = TokenRecordStore(spark, str(tmp_path))
    store.write(documents(spark, [(1, random_text(1, 50))]), WORD_LEVEL, 2)
    (shard,) = (tmp_path / "shards").iterdir()
    shard.write_bytes(shard.read_bytes()[:-3])
    with pytest.raises(PythonException, match="CorruptRecord"):
        store.read().collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    store = TokenRecordStore(spark, str(tmp_path))
    store.write(documents(spark, []), WORD_LEVEL, 2)
    assert store.read().collect() == store.read_shuffled(1).collect() == []


def test_report_matches_reference_tokenizer_on_sample_archive(spark, sample_archive):
    expected, start = Counter(), 0
    for doc_id, text in sorted(stored(sample_archive)):
        token_ids = [*reference_token_ids(text), 2]
        expected[
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        ] += 1
        start += len(token_ids)
    assert to_multiset(queries.token_records(spark, sample_archive)) == expected
