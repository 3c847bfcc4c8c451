"""Shared Spark helpers for identifying documents and looking up their text efficiently.

Operators work on narrow rows, such as hashes and offsets, and their results usually affect few documents.
These helpers join the results back to the corpus without shuffling the unaffected texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.rows import join_skewed, keep_first
from fleetgauge.session import overridden, prepare
from fleetgauge.sources.archive import table_path
from fleetgauge.storage.folders import Scratch

REF_TYPE = "struct<doc_id: bigint, digest: bigint>"

# Number of bits in the membership bitmap. At 64 bits per row, it never exceeds about a million rows.
SIEVE_SLOTS = 2**26

# Input bytes per output file. Compaction applies only when there are more than this many shuffle partitions per file.
_BYTES_PER_FILE = 8 * 2**20
_PARTITIONS_PER_FILE = 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus folder."""
    return prepare(spark).read.parquet(table_path(folder, name))


class Workspace(Scratch):
    """A scratch folder that cleans up each step's shuffle files as soon as its table is written.

    The shuffle partition count is sized for the corpus, but many steps read little data. Those run as usual,
    and their output is repartitioned into a few files to avoid writing one tiny file per partition.
    """

    def save(self, rows: DataFrame) -> DataFrame:
        num_files = estimate_input_bytes(rows) // _BYTES_PER_FILE + 1
        if num_files * _PARTITIONS_PER_FILE < int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        ):
            rows = rows.repartition(num_files)
        with overridden(
            prepare(self.spark),
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            return super().save(rows)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the stored size of the source tables of ``rows``. Spark reports unknown sizes as very large."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def as_nullable(column: Column) -> Column:
    """Mark a column as nullable to match the schema of a saved table, without changing its values.

    Otherwise a struct join key containing this column is cast to match the saved one, and rows that are
    already partitioned by the key are shuffled again.
    """
    return F.when(F.lit(False), None).otherwise(column)


def _build_doc_ref() -> Column:
    """Build ``ref`` from the document id and a hash of its text. It is never null and disambiguates duplicate ids."""
    doc_id = as_nullable(F.col("doc_id").cast("bigint"))
    digest = as_nullable(F.xxhash64(text_or_empty()))
    return F.struct(doc_id.alias("doc_id"), digest.alias("digest")).alias("ref")


def texts(docs: DataFrame) -> DataFrame:
    """Select ``ref`` and ``text``, with the text as UTF-8 bytes."""
    return docs.select(_build_doc_ref(), text_or_empty().cast("binary").alias("text"))


def packed(docs: DataFrame) -> DataFrame:
    """Select ``ref`` and nest all columns in a ``row`` struct, so they cannot collide with an operator's columns."""
    return docs.select(_build_doc_ref(), F.struct("*").alias("row"))


def split_by_membership(
    rows: DataFrame, key: str, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``lookup_keys`` and those whose key definitely is not.

    Membership is tested against a broadcast bitmap of bounded size, so neither part is shuffled. False positives
    increase with the number of keys, so an exact check must follow. ``lookup_keys`` must have a single column
    of the same type as ``key``.
    """

    def get_bitmap_position(name: str) -> tuple[Column, Column]:
        slot = F.pmod(F.xxhash64(name), F.lit(SIEVE_SLOTS))
        return F.shiftright(slot, 6), F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (slot % 64).cast("int")
        )

    word_index, bit_mask = get_bitmap_position(lookup_keys.columns[0])
    bitmap = lookup_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    word_index, bit_mask = get_bitmap_position(key)
    is_set = (F.col("_word") == word_index) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(F.broadcast(bitmap), is_set, "left_semi"), rows.join(
        F.broadcast(bitmap), is_set, "left_anti"
    )


def with_text(rows: DataFrame, all_texts: DataFrame) -> DataFrame:
    """Join ``text`` onto rows that are unique by ``ref``. Only candidate texts are shuffled, and only once."""
    candidates, _ = split_by_membership(
        all_texts.select("ref", "text"), "ref", rows.select("ref")
    )
    return keep_first(candidates, ["ref"], [F.lit(0)]).join(rows, "ref")


def exclude_refs(docs: DataFrame, refs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``ref`` is not in ``refs``."""
    candidates, unaffected = split_by_membership(
        packed(docs), "ref.doc_id", refs.select("ref.doc_id")
    )
    return (
        candidates.join(refs, "ref", "left_anti")
        .unionByName(unaffected)
        .select("row.*")
    )


def filter_duplicate_keys(rows: DataFrame, *key: str) -> DataFrame:
    """Keep rows whose key occurs more than once. Hot keys are counted before the shuffle and split in the join."""
    duplicate_keys = rows.groupBy(*key).count().filter(F.col("count") > 1).select(*key)
    return join_skewed(rows, duplicate_keys, key, "left_semi")


def deduplicate_by_group(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` per group. ``members`` has ``ref`` and ``group`` for every row."""
    duplicates = Workspace(docs.sparkSession).save(
        filter_duplicate_keys(members.select("ref", "group"), "group")
    )
    representatives = keep_first(
        duplicates, ["group"], [F.col("ref.doc_id").asc_nulls_last(), "ref.digest"]
    )
    refs_to_drop = (
        duplicates.select("ref").distinct().join(representatives, "ref", "left_anti")
    )
    candidates, unaffected = split_by_membership(
        packed(docs), "ref.doc_id", duplicates.select("ref.doc_id")
    )
    distinct_candidates = keep_first(
        candidates, ["ref"], [F.xxhash64(F.col("row").cast("string"))]
    )
    return (
        distinct_candidates.join(refs_to_drop, "ref", "left_anti")
        .unionByName(unaffected)
        .select("row.*")
    )
