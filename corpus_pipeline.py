"""Pipeline from raw documents to token ids: quality filtering, exact and near dedup, decontamination and encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing ``labels`` and
``benchmark``. All stages but the last are filters that return rows unchanged, with all their columns. Every stage
accepts an empty DataFrame, null text is treated as empty, and deduplication keeps one of any identical rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import exact_dedup, pieces, simhash
from fleetgauge.llm.corpus import Workspace, read_table
from fleetgauge.llm.decontamination import ContaminationSearch
from fleetgauge.llm.queries import PIECE_MODEL, quality_model
from fleetgauge.llm.vocabularies import resolve_tokenizer_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels. Keeps all if there are no bad examples."""
    return quality_model(docs, sf_dir).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the lowest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each SimHash cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return ContaminationSearch(
        docs, read_table(spark, sf_dir, "benchmark")
    ).drop_documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise with SentencePiece and return ``doc_id``, ``ids``, ``n_tokens`` and a hash of the decoded text."""
    encoded = pieces.encode(
        docs, resolve_tokenizer_path(PIECE_MODEL), with_decoded=True
    )
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encoded.select(
        "doc_id", "ids", n_tokens, F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output stays in shared storage until the next one is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_workspace = None
    for _, stage in STAGES:
        workspace = Workspace(spark)
        docs = workspace.save(stage(spark, docs, sf_dir))
        if previous_workspace:
            previous_workspace.discard()
        previous_workspace = workspace
    return docs
