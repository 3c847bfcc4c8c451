"""Language identification with unigram models that sum over all segmentations.

All languages share one public vocabulary of subword pieces, extended with the 256 single bytes so that any
text can be encoded. Each language is a probability distribution over pieces. A word's probability is the sum over
all its segmentations, computed in one pass by the forward algorithm, and a text's is the product over
its words. The probabilities are fitted by expectation maximisation on the counts of all training words.

Words are runs of ASCII letters and non-ASCII characters, with A to Z lowercased. Texts without letters, and all
texts if the model has no languages, are labelled ``und`` with score 0. Ties go to the first language by name.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetgauge.llm import corpus
from fleetgauge.llm.batches import (
    Columns,
    byte_lengths,
    chunk_by_size,
    map_partitions,
    map_texts,
    lengths_to_offsets,
)
from fleetgauge.llm.vocabularies import SPACE_MARKER, get_text_piece_ids
from fleetgauge.llm.words import NOT_ALPHABETIC, WordCache, Words

UNDETERMINED = "und"
ITERATIONS = 3
# Caps the size of the broadcast model: 128 MB for a vocabulary of 32,000 pieces.
MAX_LANGUAGES = 1000
# Fraction of probability mass spread uniformly, so that an unseen piece cannot rule out a language.
SMOOTHING = 1e-3


class Lattice:
    """Segmentation lattice over space-prefixed words, where each piece occurrence is an edge between positions.

    A *span* lies between two consecutive positions that no edge crosses. Spans are independent, so the forward
    algorithm is vectorised across all of them.
    """

    def __init__(
        self,
        words: pa.Array,
        automaton: ahocorasick.Automaton,
        piece_lengths: np.ndarray,
    ) -> None:
        self.word_offsets = lengths_to_offsets(byte_lengths(words) + 1)
        text = b" ".join([b"", *words.to_pylist()]).decode("latin-1")
        last_positions, self.pieces = (
            np.fromiter(chain.from_iterable(automaton.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        self.ends = last_positions + 1
        self.starts = self.ends - piece_lengths[self.pieces]

        size = len(text) + 1
        crossings = np.cumsum(
            np.bincount(self.starts + 1, minlength=size)
            - np.bincount(self.ends, minlength=size)
        )
        self.borders = np.flatnonzero(crossings == 0)
        self._stretches = np.cumsum(crossings == 0)[self.starts] - 1

    def word_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log probability for each column of ``log_probabilities``, which has one row per piece."""
        _, span_totals = self._forward(log_probabilities, self.pieces)
        return np.add.reduceat(
            span_totals, np.searchsorted(self.borders, self.word_offsets[:-1])
        )

    def edge_posteriors(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is in its word's segmentation, given per-edge log weights."""
        edges = np.arange(len(log_weights))
        weights = log_weights[:, None]
        forward, span_totals = self._forward(weights, edges)
        backward = self._sweep(
            self.ends,
            self.starts,
            self.borders[self._stretches + 1] - self.starts,
            weights,
            edges,
        )
        backward[self.borders] = 0
        return np.exp(
            forward[self.starts]
            + weights
            + backward[self.ends]
            - span_totals[self._stretches]
        ).ravel()

    def _forward(
        self, weights: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log weight of all paths from the span start to each position, and the total for each span."""
        log_sums = self._sweep(
            self.starts,
            self.ends,
            self.ends - self.borders[self._stretches],
            weights,
            rows,
        )
        span_totals = log_sums[self.borders[1:]]
        log_sums[self.borders] = 0
        return log_sums, span_totals

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        weights: np.ndarray,
        rows: np.ndarray,
    ) -> np.ndarray:
        """Accumulate path weights in log space, processing edges in order of their target's depth within its span."""
        log_sums = np.zeros((self.word_offsets[-1] + 2, weights.shape[1]))
        # A boundary also ends the adjacent span, so paths start from a sentinel last row instead.
        sources = np.where(depths == self.ends - self.starts, -1, sources)
        order = np.argsort(depths << 32 | targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        rows = rows[order]
        group_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        level_offsets = np.flatnonzero(
            np.diff(depths[order][group_offsets[:-1]], prepend=-1, append=-1)
        )
        for start, stop in pairwise(level_offsets.tolist()):
            group_starts = group_offsets[start:stop]
            edges = slice(group_offsets[start], group_offsets[stop])
            path_weights = log_sums[sources[edges]] + weights[rows[edges]]
            log_sums[targets[group_starts]] = np.logaddexp.reduceat(
                path_weights, group_starts - edges.start
            )
        return log_sums


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has one row per piece and one column per language."""

    languages: list[str]
    pieces: list[bytes]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, vocabulary_path: str, iterations: int = ITERATIONS
    ) -> "LanguageModel":
        """Train on all rows with a non-null ``lang``, using the vocabulary of a SentencePiece model file."""
        pieces = _load_vocabulary(vocabulary_path)
        labelled_docs = docs.filter(F.col("lang").isNotNull())
        with corpus.Workspace(docs.sparkSession) as workspace:
            word_counts = workspace.save(_word_counts(labelled_docs))
            languages = sorted(
                row.lang
                for row in word_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
            )
            if len(languages) > MAX_LANGUAGES:
                raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
            model = cls(
                languages,
                pieces,
                _smoothed_log_probs(np.ones((len(pieces), len(languages)))),
            )
            for _ in range(iterations if languages else 0):
                model = cls(
                    languages,
                    pieces,
                    _smoothed_log_probs(model._expected_counts(word_counts)),
                )
        return model

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score``, the prediction's posterior under a uniform prior."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def classify(batch: pa.RecordBatch) -> Columns:
            model = broadcast_model.value
            if not model.languages:
                return (
                    batch["doc_id"],
                    [UNDETERMINED] * len(batch),
                    np.zeros(len(batch)),
                )
            log_likelihoods = model.text_likelihoods(batch["text"])
            scores = 1 / np.exp(
                log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
            ).sum(axis=1)
            has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
            language_ids = np.where(
                has_letter, log_likelihoods.argmax(axis=1), len(model.languages)
            )
            return (
                batch["doc_id"],
                pa.array([*model.languages, UNDETERMINED]).take(language_ids),
                scores * has_letter,
            )

        text = corpus.text_or_empty()
        input_df = docs.select(
            "doc_id",
            text.cast("binary").alias("text"),
            text.rlike(r"\p{L}").alias("has_letter"),
        )
        return map_texts(
            input_df,
            classify,
            "doc_id bigint, lang_pred string, score double",
            self._chunk_bytes(2**22),
        )

    def text_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log probability of each text in each language."""
        words = Words.split(texts, NOT_ALPHABETIC)
        word_scores, score_indices = self._memo.look_up(
            words.strings(), self._word_likelihoods
        )
        text_indices = np.repeat(np.arange(len(texts)), np.diff(words.firsts))
        columns = word_scores.flatten().to_numpy().reshape(-1, len(self.languages)).T
        return np.column_stack(
            [
                np.bincount(text_indices, column[score_indices], len(texts))
                for column in columns
            ]
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the model as a Parquet table with one row per piece."""
        by_language = [
            list(zip(self.languages, row)) for row in self.log_probabilities.tolist()
        ]
        columns = {
            "piece": self.pieces,
            "log_probability": pa.array(
                by_language, pa.map_(pa.string(), pa.float32())
            ),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        pieces, by_language = (
            spark.read.parquet(location)
            .toArrow()
            .sort_by("piece")
            .combine_chunks()
            .columns
        )
        languages = [language for language, _ in by_language[0].as_py()]
        matrix = (
            by_language.chunk(0).items.to_numpy().reshape(len(pieces), len(languages))
        )
        return cls(languages, pieces.to_pylist(), matrix)

    def __reduce__(self) -> tuple[type, tuple]:
        return LanguageModel, (self.languages, self.pieces, self.log_probabilities)

    def _chunk_bytes(self, max_bytes: int) -> int:
        """Scale down the chunk size for many languages, since intermediate arrays have one column per language."""
        return max_bytes // max(len(self.languages) // 16, 1)

    def _word_likelihoods(self, words: pa.Array) -> pa.Array:
        chunks = chunk_by_size(byte_lengths(words), self._chunk_bytes(2**16))
        scores = [
            Lattice(words[chunk], *self._matcher).word_likelihoods(
                self.log_probabilities
            )
            for chunk in chunks
        ]
        flat_scores = np.concatenate(scores, axis=None, dtype=np.float32)
        return pa.FixedSizeListArray.from_arrays(flat_scores, len(self.languages))

    def _expected_counts(self, word_counts: DataFrame) -> np.ndarray:
        """Compute expected piece counts per language over all word segmentations (the E-step)."""
        broadcast_model = word_counts.sparkSession.sparkContext.broadcast(self)

        def accumulate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            model = broadcast_model.value
            expected = np.zeros(model.log_probabilities.size)
            for batch in (
                b[chunk]
                for b in batches
                for chunk in chunk_by_size(byte_lengths(b["word"]), 2**16)
            ):
                lattice = Lattice(batch["word"], *model._matcher)
                word_indices = np.repeat(
                    np.arange(len(batch)), np.diff(lattice.word_offsets)
                )[lattice.starts]
                language_ids = pc.index_in(
                    batch["lang"], value_set=pa.array(model.languages)
                ).to_numpy()
                cells = (
                    lattice.pieces * len(model.languages) + language_ids[word_indices]
                )
                posteriors = lattice.edge_posteriors(
                    model.log_probabilities.ravel()[cells]
                )
                np.add.at(
                    expected,
                    cells,
                    posteriors * batch["count"].to_numpy()[word_indices],
                )
            yield np.flatnonzero(expected), expected[expected != 0]

        partial_counts = map_partitions(
            word_counts, accumulate_counts, "cell bigint, expected double"
        )
        cells, sums = partial_counts.groupBy("cell").sum("expected").toArrow().columns
        shape = self.log_probabilities.shape
        return np.bincount(
            cells.to_numpy(), sums.to_numpy(), self.log_probabilities.size
        ).reshape(shape)

    @cached_property
    def _matcher(self) -> tuple[ahocorasick.Automaton, np.ndarray]:
        automaton = ahocorasick.Automaton()
        for piece_id, piece in enumerate(self.pieces):
            automaton.add_word(piece.decode("latin-1"), piece_id)
        automaton.make_automaton()
        return automaton, np.array([len(piece) for piece in self.pieces])

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(pa.list_(pa.float32(), len(self.languages)))


def _load_vocabulary(path: str) -> list[bytes]:
    """Return the UTF-8 encoded pieces that can occur in a word, plus all single bytes."""
    pieces = (
        piece.replace(SPACE_MARKER, " ").encode()
        for piece in get_text_piece_ids(SentencePieceProcessor(model_file=path))
    )
    return sorted(
        {piece for piece in pieces if b" " not in piece[1:]}
        | {bytes([byte]) for byte in range(256)}
    )


def _word_counts(docs: DataFrame) -> DataFrame:
    """Return word frequencies as ``lang``, ``word`` and ``count``, pre-aggregating each batch before the shuffle."""

    def count_words(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"], NOT_ALPHABETIC)
        labels = batch["lang"].dictionary_encode()
        encoded_words = words.strings().dictionary_encode()
        language_ids = np.repeat(
            labels.indices.to_numpy().astype(np.int64), np.diff(words.firsts)
        )
        pair_keys, counts = np.unique(
            language_ids << 32 | encoded_words.indices.to_numpy(), return_counts=True
        )
        return (
            labels.dictionary.take(pair_keys >> 32),
            encoded_words.dictionary.take(pair_keys & 0xFFFFFFFF),
            counts,
        )

    input_df = docs.select(
        F.col("lang").cast("string"),
        corpus.text_or_empty().cast("binary").alias("text"),
    )
    partial_counts = map_texts(
        input_df, count_words, "lang string, word binary, count bigint", 2**22
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    return np.log(
        (1 - SMOOTHING) * counts / counts.sum(axis=0) + SMOOTHING / len(counts)
    ).astype(np.float32)
