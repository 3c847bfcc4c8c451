"""Reports over a corpus folder containing ``documents``, ``labels`` and ``benchmark`` as ``<name>.parquet``.

Each report applies one operator to all documents and returns one narrow row per document. Large outputs, such
as token ids and retained text, are hashed so that two runs or two corpora are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import (
    exact_dedup,
    passages,
    pieces,
    quality,
    repeats,
    simhash,
    spans,
)
from fleetgauge.llm.corpus import read_table
from fleetgauge.llm.decontamination import ContaminationSearch
from fleetgauge.llm.languages import LanguageModel
from fleetgauge.llm.records import TokenRecordStore
from fleetgauge.llm.vocabularies import resolve_tokenizer_path
from fleetgauge.session import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2


def held_out() -> Column:
    """Return a predicate for the 25% holdout set excluded from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all documents through token records and report each one's token offset, token count and checksum."""
    store = TokenRecordStore(spark, new_scratch_path(spark, "records"))
    store.write(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    n_tokens = (F.length("ids") / 4).cast("bigint").alias("n_tokens")
    return store.read(packed=True).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip each text through SentencePiece and report the token count and hashes of the ids and decoded text."""
    encoded = pieces.encode(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_path(PIECE_MODEL),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _hash_string_array(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the per-document effect of removing every 400-byte substring that occurs more than once."""
    return _summarise_removals(
        repeats.build_repeat_report(read_table(spark, folder, "documents"))
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    docs = read_table(spark, folder, "documents")
    model = LanguageModel.fit(
        docs.filter(~held_out()), resolve_tokenizer_path(PIECE_MODEL)
    )
    return model.predict(docs).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_model(docs: DataFrame, folder: str) -> quality.RuleEnsemble:
    """Train a rule ensemble on the folder's labels, excluding the holdout set."""
    return quality.RuleEnsemble.fit(
        docs, read_table(docs.sparkSession, folder, "labels").filter(~held_out())
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality score and whether it meets the quality threshold."""
    docs = read_table(spark, folder, "documents")
    predicted = (
        (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    return (
        quality_model(docs, folder)
        .score(docs)
        .select("doc_id", held_out().alias("held_out"), "score", predicted)
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report the size of each document's exact-duplicate group and which document is retained."""
    return exact_dedup.find_duplicate_groups(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def copied_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the per-document effect of removing passages of 50+ words that are near duplicates of earlier ones."""
    report = passages.build_passage_report(read_table(spark, folder, "documents"))
    return _summarise_removals(
        report, (F.size("spans") > 0).alias("has_copy"), "source_ids", "spans"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and which benchmark items match."""
    search = ContaminationSearch(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return search.report().select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _hash_string_array(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _hash_string_array(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)


def _summarise_removals(report: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return report.select(
        "doc_id",
        "n_bytes",
        spans.total_span_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        *extra_columns,
    )
