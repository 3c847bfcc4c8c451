"""Exact deduplication by progressive refinement, in built-in functions only.

Texts are equal if they are identical once every run of ASCII white space is one space. Documents are
grouped by the length of that form, those that share a length by a hash of its beginning, and only
those that share both are hashed in full. Lengths and hashes are shuffled; texts stay where they are.

Null and empty texts are equal. Of equal texts exactly one row stays, also if rows are repeated: the one
with the least ``doc_id``, and one with a null id only if there is no other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import (
    Workspace,
    filter_duplicate_keys,
    split_by_membership,
    text_or_empty,
)
from fleetgauge.operators.rows import join_skewed, keep_first

PREFIX_CHARACTERS = 128


def normalise_whitespace(text: Column) -> Column:
    """Every run of ASCII white space as one space. A lone space is not matched, which saves most replacements."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def hash_normalised_text(text: Column) -> Column:
    """The SHA-256 of the normalised text, in hexadecimal."""
    return F.sha2(normalise_whitespace(text), 256)


def find_duplicate_groups(
    docs: DataFrame, prefix: int = PREFIX_CHARACTERS
) -> DataFrame:
    """Per row ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    A text that is known to be unique is read again and hashed only if that last column is used.
    """
    suspects, unique = _split_duplicate_candidates(
        docs.select("doc_id", text_or_empty().alias("text")), prefix
    )
    digest = hash_normalised_text(F.col("text")).alias("text_sha256")

    # Saving fixes the serial numbers, which tell repeated rows apart.
    rank = F.struct(
        F.isnull("doc_id").alias("last"),
        "doc_id",
        F.monotonically_increasing_id().alias("serial"),
    )
    hashed = Workspace(docs.sparkSession).save(
        suspects.select("doc_id", digest, rank.alias("rank"))
    )
    groups = hashed.groupBy("text_sha256").agg(
        F.min("rank").alias("best"), F.count("*").alias("group_size")
    )
    stays = F.col("rank") == F.col("best")
    grouped = join_skewed(hashed, groups, ["text_sha256"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        stays.alias("kept"),
        "text_sha256",
    )
    return grouped.union(
        unique.select(
            "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1), F.lit(True), digest
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix: int = PREFIX_CHARACTERS
) -> DataFrame:
    """The rows that stay. Of a group of any size, each task sends only one row through the shuffle."""
    suspects, unique = _split_duplicate_candidates(
        docs.select(
            "doc_id", text_or_empty().alias("text"), F.struct("*").alias("row")
        ),
        prefix,
    )
    hashed = suspects.select(hash_normalised_text(F.col("text")).alias("hash"), "row")
    order = [
        F.col("row.doc_id").asc_nulls_last(),
        F.xxhash64(F.col("row").cast("string")),
    ]
    return (
        keep_first(hashed, ["hash"], order)
        .select("row")
        .union(unique.select("row"))
        .select("row.*")
    )


def _split_duplicate_candidates(
    rows: DataFrame, prefix: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that need a full hash and those that their length or beginning shows to be unique."""
    forms = rows.select("doc_id", normalise_whitespace(F.col("text")).alias("form"))
    outlines = forms.select(
        "doc_id",
        F.octet_length("form").alias("length"),
        F.xxhash64(F.left("form", F.lit(prefix))).alias("beginning"),
    )
    with Workspace(rows.sparkSession) as work:
        same_length = work.save(filter_duplicate_keys(work.save(outlines), "length"))
        survivors = Workspace(rows.sparkSession).save(
            filter_duplicate_keys(same_length, "length", "beginning").select("doc_id")
        )
    return split_by_membership(rows, "doc_id", survivors)
