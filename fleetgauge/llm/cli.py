"""Command-line interface for the text operators. Each command reads Parquet and writes to a new ``--output`` folder."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import SparkSession

from fleetgauge import cli
from fleetgauge.llm import (
    decontamination,
    exact_dedup,
    passages,
    pieces,
    quality,
    repeats,
    simhash,
    tool_calls,
)
from fleetgauge.llm.languages import LanguageModel
from fleetgauge.llm.passage_checks import PassageMatchConfig
from fleetgauge.llm.records import SHARD_BYTES, TokenRecordStore


def filter_quality(
    spark: SparkSession,
    documents: str,
    *,
    labels: str,
    output: str,
    threshold: float = quality.QUALITY_THRESHOLD,
) -> None:
    """Fit quality rules to the labels, print them, and keep the documents that pass the threshold."""
    docs = spark.read.parquet(documents)
    model = quality.RuleEnsemble.fit(docs, spark.read.parquet(labels))
    print(model.describe())
    model.keep_good(docs, threshold).write.parquet(output)


def identify_languages(
    spark: SparkSession, documents: str, *, labelled: str, vocabulary: str, output: str
) -> None:
    """Train on the labelled documents' text and lang columns, and write each document's predicted language."""
    model = LanguageModel.fit(spark.read.parquet(labelled), vocabulary)
    model.predict(spark.read.parquet(documents)).write.parquet(output)


def drop_exact(spark: SparkSession, documents: str, *, output: str) -> None:
    """Deduplicate documents that are identical after whitespace normalisation."""
    exact_dedup.drop_exact_duplicates(spark.read.parquet(documents)).write.parquet(
        output
    )


def drop_near(
    spark: SparkSession,
    documents: str,
    *,
    output: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> None:
    """Remove near-duplicates, keeping one document per SimHash cluster."""
    simhash.drop_near_duplicates(
        spark.read.parquet(documents), shingle_words, max_distance
    ).write.parquet(output)


def cut_repeats(
    spark: SparkSession,
    documents: str,
    *,
    output: str,
    min_bytes: int = repeats.MIN_BYTES,
) -> None:
    """Remove every occurrence of each long substring that appears more than once."""
    repeats.remove_repeats(spark.read.parquet(documents), min_bytes).write.parquet(
        output
    )


def cut_passages(
    spark: SparkSession,
    documents: str,
    *,
    output: str,
    min_words: int = PassageMatchConfig.min_words,
    similarity: float = PassageMatchConfig.similarity,
) -> None:
    """Remove passages that are near-duplicates of text in an earlier document."""
    config = PassageMatchConfig(min_words=min_words, similarity=similarity)
    passages.remove_copied_passages(
        spark.read.parquet(documents), config
    ).write.parquet(output)


def decontaminate(
    spark: SparkSession,
    documents: str,
    *,
    benchmark: str,
    output: str,
    remove: Literal["documents", "spans"] = "documents",
    window_words: int = decontamination.WINDOW_WORDS,
) -> None:
    """Remove documents that contain benchmark text, or only the matching spans."""
    search = decontamination.ContaminationSearch(
        spark.read.parquet(documents), spark.read.parquet(benchmark), window_words
    )
    (
        search.drop_documents() if remove == "documents" else search.remove_spans()
    ).write.parquet(output)


def encode(spark: SparkSession, documents: str, *, model: str, output: str) -> None:
    """Encode each document as SentencePiece ids."""
    pieces.encode(spark.read.parquet(documents), model).write.parquet(output)


def decode(spark: SparkSession, sequences: str, *, model: str, output: str) -> None:
    """Decode each sequence of SentencePiece ids to text."""
    text = pieces.make_decoder(spark, model)("ids").alias("text")
    spark.read.parquet(sequences).select("doc_id", text).write.parquet(output)


def write_records(
    spark: SparkSession,
    documents: str,
    *,
    tokenizer: str,
    end_id: int,
    output: str,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Write the token ids of all documents as checksummed binary records, with an index."""
    TokenRecordStore(spark, output).write(
        spark.read.parquet(documents), tokenizer, end_id, shard_bytes
    )


def format_chats(
    spark: SparkSession, messages: str, *, tools: str, output: str
) -> None:
    """Link, order and validate the tool calls in conversations, and write each message as canonical JSON."""
    tool_calls.format_messages(
        spark.read.parquet(messages), spark.read.parquet(tools)
    ).write.parquet(output)


COMMANDS = (
    filter_quality,
    identify_languages,
    drop_exact,
    drop_near,
    cut_repeats,
    cut_passages,
    decontaminate,
    encode,
    decode,
    write_records,
    format_chats,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run the selected command."""
    return cli.main(
        argv,
        cli.build_parser(
            "fleetgauge.llm", "Prepare text for training language models.", COMMANDS
        ),
    )
