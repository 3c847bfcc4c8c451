"""Public tokenizers. Their files are read where the job is started, and travel to the tasks by broadcast."""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetgauge.llm.words import WHITESPACE, WordCache, Words

IDS_TYPE = pa.list_(pa.int32())
# How SentencePiece writes a space.
SPACE_MARKER = "▁"

# The split pattern of word-level BPE vocabularies. No match of it holds or depends on white space.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_SEPARATOR = b"0"
# Normalisers that treat a word alike whatever stands beyond the white space around it.
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def get_text_piece_ids(processor: SentencePieceProcessor) -> dict[str, int]:
    """The ids of the pieces that stand for text, as opposed to bytes and control symbols."""
    special = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    ordinary = (
        id_
        for id_ in range(processor.piece_size())
        if not any(test(id_) for test in special)
    )
    return {processor.id_to_piece(id_): id_ for id_ in ordinary}


class JsonTokenizer:
    """A tokenizer of the ``tokenizers`` library. It adds no special tokens, and neither pads nor truncates.

    If the tokenizer is known to drop white space and to look no further, each distinct word is encoded once.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._memo = WordCache(IDS_TYPE)
        settings = json.loads(self._definition)
        normalisers = settings["normalizer"] or {}
        added = settings["added_tokens"]
        splitters = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
        self._by_word = (
            all(
                step in _LOCAL_NORMALISERS
                for step in normalisers.get("normalizers", [normalisers])
            )
            and splitters[:1] == [_WORD_PRE_TOKENIZER]
            and all(step["type"] == "ByteLevel" for step in splitters[1:])
            and not any(
                re.search(r"[\s\d]", token["content"]) or token["single_word"]
                for token in added
            )
        )

    def id_count(self) -> int:
        """One more than the greatest id."""
        return max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, given as UTF-8 bytes. Broken sequences count as U+FFFD."""
        if not self._by_word:
            return self._encode_whole(texts)
        words = Words.split(texts, WHITESPACE, lower=False)
        return self._memo.joined(words.strings(), words.firsts, self._encode_words)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], IDS_TYPE)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """A call costs the library more than a short word does, so words go in as one text with a digit between.

        The split pattern takes every digit by itself, so the digit's id marks the ends of the words.
        """
        is_plain = ~pc.match_substring(words, _SEPARATOR).to_numpy(zero_copy_only=False)
        joined = b"".join(
            word + _SEPARATOR for word in words.filter(is_plain).to_pylist()
        )
        divider, ids = (
            one.values.to_numpy()
            for one in self._encode_whole(pa.array([_SEPARATOR, joined]))
        )
        ends = np.flatnonzero(np.isin(ids, divider))
        if len(divider) != 1 or len(ends) != is_plain.sum():
            return self._encode_whole(words)
        plain = pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )
        encoded = pa.concat_arrays([self._encode_whole(words.filter(~is_plain)), plain])
        return encoded.take(np.argsort(np.argsort(is_plain, kind="stable")))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer
