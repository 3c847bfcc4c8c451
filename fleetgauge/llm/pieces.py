"""SentencePiece BPE encoding using dynamic programming over prefixes, and decoding.

BPE repeatedly merges the highest-scoring adjacent pair. Its output can be computed without running the merges: a
token sequence is the encoding of its text if and only if every adjacent pair is *compatible*, meaning that
running BPE on the pair's text alone yields those two tokens. Each prefix therefore has exactly one possible last
token: among the pieces an Aho-Corasick automaton finds ending there, the one compatible with the last token of
the preceding prefix. A single pass fills this table, and backtracking recovers the token IDs in linear time.

The IDs match those of the ``sentencepiece`` library, which provides the vocabulary, normalisation and
decoding. No BOS or EOS token is added. Null and empty texts produce no IDs. No shuffle is required.
"""

import math
from collections.abc import Callable
from functools import cache, cached_property, lru_cache, partial
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetgauge.llm import corpus
from fleetgauge.llm.batches import (
    Columns,
    to_binary_array,
    flatten_bytes,
    map_texts,
    distribute_library,
)
from fleetgauge.llm.vocabularies import IDS_TYPE, SPACE_MARKER, get_text_piece_ids
from fleetgauge.llm.words import WordCache

_NO_MERGE = -math.inf

# One entry per state while merging a piece's text: (next merge score, first symbol, last symbol).
MergeHistory = list[tuple[float, str, str]]


class PieceCodec:
    """Encoder and decoder for a SentencePiece BPE model."""

    def __init__(self, model: bytes) -> None:
        self._model = model
        self._processor = SentencePieceProcessor(model_proto=model)
        self._ids = get_text_piece_ids(self._processor)
        self._scores = {
            piece: self._processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._byte_ids = [
            self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        history_of = cache(partial(_compute_merge_history, self._scores))
        self._compatible = lru_cache(2**18)(
            partial(_is_stable_boundary, self._scores, history_of)
        )
        self._memo = WordCache(IDS_TYPE)

    def __reduce__(self) -> tuple[type, tuple[bytes]]:
        return PieceCodec, (self._model,)

    @classmethod
    def load(cls, path: str) -> "PieceCodec":
        """Load a model file. Raise ``ValueError`` for model types that ``sentencepiece`` would encode differently."""
        codec = cls(Path(path).read_bytes())
        if not all(map(codec._processor.is_byte, codec._byte_ids)):
            raise ValueError("the model has no byte fallback")
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in codec._ids):
            raise ValueError("the model has pieces that span words")
        sample_text = "".join(list(codec._ids)[::4])
        if codec.encode(pa.array([sample_text.encode()])).to_pylist() != [
            codec._processor.encode(sample_text)
        ]:
            raise ValueError("the model does not encode by plain BPE merges")
        return codec

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode UTF-8 byte strings as token IDs. Pieces never span words, so each distinct word is encoded once."""
        normalized = pa.array(
            [self._processor.normalize(text) for text in texts.to_pylist()],
            pa.large_binary(),
        )
        data, offsets = flatten_bytes(normalized)
        first_byte, second_byte, third_byte = SPACE_MARKER.encode()
        marker_offsets = np.flatnonzero(
            (data[:-2] == first_byte)
            & (data[1:-1] == second_byte)
            & (data[2:] == third_byte)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]] = (
            is_boundary[offsets]
        ) = True
        word_offsets = np.flatnonzero(is_boundary)
        return self._memo.joined(
            to_binary_array(data, word_offsets),
            np.searchsorted(word_offsets, offsets),
            self._encode_words,
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token IDs to text. Null lists are treated as empty."""
        flat_ids = ids.values.to_numpy()
        return [
            self._processor.decode(flat_ids[start:end].tolist())
            for start, end in pairwise(ids.offsets.to_pylist())
        ]

    def last_tokens(self, text: str) -> list[str]:
        """Return the last token of each prefix of normalised text, or "" for an out-of-vocabulary character."""
        table = [""] * (len(text) + 1)
        is_compatible = self._compatible
        for end_index, piece in self._automaton.iter(text):
            if not table[end_index + 1]:
                prev_token = table[end_index + 1 - len(piece)]
                if not prev_token or is_compatible(prev_token, piece):
                    table[end_index + 1] = piece
        return table

    def _encode_word(self, word: str) -> list[int]:
        table, end, reversed_ids = self.last_tokens(word), len(word), []
        while end:
            if piece := table[end]:
                reversed_ids.append(self._ids[piece])
                end -= len(piece)
            else:
                end -= 1
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
        return reversed_ids[::-1]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._encode_word(word.decode()) for word in words.to_pylist()], IDS_TYPE
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self._ids:
            # Skip unreachable pieces: BPE can only emit a piece if its own text merges into it.
            if _compute_merge_history(self._scores, piece)[-1][1] == piece:
                automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton


def _compute_merge_history(scores: dict[str, float], piece: str) -> MergeHistory:
    symbols, history = list(piece), []
    while True:
        merge_scores = [
            scores.get(left + right, _NO_MERGE) for left, right in pairwise(symbols)
        ]
        best_score = max(merge_scores, default=_NO_MERGE)
        history.append((best_score, symbols[0], symbols[-1]))
        if best_score == _NO_MERGE:
            return history
        merge_index = merge_scores.index(best_score)
        symbols[merge_index : merge_index + 2] = [
            symbols[merge_index] + symbols[merge_index + 1]
        ]


def _is_stable_boundary(
    scores: dict[str, float],
    history_of: Callable[[str], MergeHistory],
    left: str,
    right: str,
) -> bool:
    """Replay the merges of two adjacent tokens and check that none crosses their boundary. Leftmost merges win ties."""
    left_history = iter(history_of(left))
    right_history = iter(history_of(right))
    (left_score, _, left_symbol), (right_score, right_symbol, _) = next(
        left_history
    ), next(right_history)
    while True:
        boundary_score = scores.get(left_symbol + right_symbol, _NO_MERGE)
        if left_score < boundary_score >= right_score:
            return False
        if left_score == right_score == _NO_MERGE:
            return True
        if left_score >= right_score:
            left_score, _, left_symbol = next(left_history)
        else:
            right_score, right_symbol, _ = next(right_history)


def encode(docs: DataFrame, model_path: str, with_decoded: bool = False) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, plus the round-trip ``decoded`` text if requested."""
    codec = docs.sparkSession.sparkContext.broadcast(PieceCodec.load(model_path))

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = codec.value.encode(batch["text"])
        return (
            (batch["doc_id"], ids, codec.value.decode(ids))
            if with_decoded
            else (batch["doc_id"], ids)
        )

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_texts(
        corpus.texts(docs).select("ref.doc_id", "text"), encode_batch, schema, 4 * 2**20
    )


def make_decoder(
    spark: SparkSession, model_path: str
) -> Callable[[Column | str], Column]:
    """Create a UDF that decodes arrays of token IDs to text. A null array decodes to an empty string."""
    distribute_library(spark)
    codec = spark.sparkContext.broadcast(PieceCodec(Path(model_path).read_bytes()))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(codec.value.decode(ids), pa.string())

    return decode
