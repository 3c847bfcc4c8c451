"""Near-duplicate detection with SimHash, using the anchor points of a covering code as join keys.

Anchors are the 64-bit words whose upper 63 bits form a Hamming codeword. The code is perfect with covering
radius 1, so every fingerprint is at most one known bit flip from an anchor, its *home* anchor. A fingerprint
within Hamming distance ``max_distance`` of another is thus within ``1 + max_distance`` of the other's home.
Each distinct fingerprint is replicated to the anchors within that radius and compared with the at most 64
fingerprints assigned to each. A pair only needs comparing once, so anchors below a fingerprint's home are skipped.

No anchor can become a hot key on any corpus: duplicates share one fingerprint, and the code bounds the bucket size.
See Afrati et al., "Fuzzy Joins Using MapReduce" (2012).

Texts with no words, including nulls, have fingerprint zero and form one group. Repeated rows count as duplicates.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetgauge.llm import corpus
from fleetgauge.llm.batches import Columns, map_texts
from fleetgauge.operators.components import find_component_roots
from fleetgauge.operators.rows import join_skewed

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
COVERING_RADIUS = 1

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash as a signed integer, setting each bit that is set in over half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words`` is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start : start + _SHINGLE_BATCH_SIZE]
                for start in range(offset, offset + width)
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``ref`` and ``fingerprint`` for each row."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        return batch["ref"], [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]

    return map_texts(
        corpus.texts(docs),
        fingerprint_batch,
        f"ref {corpus.REF_TYPE}, fingerprint bigint",
    )


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Build ``(node, parent)`` edges that connect all ``fingerprint`` values within ``max_distance`` bits.

    Expects distinct fingerprints. Each is replicated to about 340 anchors at distance 2, and 5,300 at the maximum of 3.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be between 0 and 3")
    fp_col = F.col("fingerprint")
    correction_mask = F.call_function(
        "shiftleft", (F.col("syndrome") > 0).cast("bigint"), F.col("syndrome")
    )
    anchored = fingerprints.withColumn("syndrome", _syndrome(fp_col)).withColumn(
        "home", fp_col.bitwiseXOR(correction_mask)
    )
    buckets = anchored.groupBy(F.col("home").alias("anchor")).agg(
        F.collect_list(fp_col).alias("residents")
    )

    step_table = _build_anchor_step_table(
        fingerprints.sparkSession, COVERING_RADIUS + max_distance
    )
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probes = (
        anchored.repartition(num_partitions, "home")
        .join(F.broadcast(step_table), "syndrome")
        .select(fp_col, "home", F.explode("steps").alias("step"))
        .withColumn("anchor", fp_col.bitwiseXOR(F.col("step")))
        .filter(F.col("anchor") >= F.col("home"))
    )

    neighbours = F.filter(
        "residents",
        lambda other: F.bit_count(other.bitwiseXOR(fp_col)).between(1, max_distance),
    )
    if max_distance >= 2 * COVERING_RADIUS:
        # Fingerprints in a bucket are all within max_distance of each other, so one edge connects a probe to them all.
        neighbours = F.slice(F.sort_array(neighbours), 1, 1)
    pairs = probes.join(buckets.hint("shuffle_hash"), "anchor").select(
        fp_col, F.explode(neighbours).alias("other")
    )
    return pairs.select(
        F.greatest(fp_col, "other").alias("node"),
        F.least(fp_col, "other").alias("parent"),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its component's minimum non-null id, if any)."""
    members = _assign_groups(docs, shingle_words, max_distance)
    component_ids = members.groupBy("group").agg(
        F.min("ref.doc_id").alias("component_id")
    )
    return join_skewed(members, component_ids, ["group"]).select(
        "ref.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest ``doc_id`` in each near-duplicate group."""
    return corpus.deduplicate_by_group(
        docs, _assign_groups(docs, shingle_words, max_distance)
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``ref``, ``fingerprint`` and ``group`` (the minimum fingerprint in its connected component)."""
    with corpus.Workspace(docs.sparkSession) as workspace:
        fingerprints = workspace.save(compute_fingerprints(docs, shingle_words))
        edges = build_similarity_edges(
            fingerprints.select("fingerprint").distinct(), max_distance
        )
        roots = find_component_roots(edges, workspace.save).withColumnRenamed(
            "node", "fingerprint"
        )
        members = fingerprints.join(roots, "fingerprint", "left")
        group = F.coalesce("parent", "fingerprint").alias("group")
        return corpus.Workspace(docs.sparkSession).save(
            members.select("ref", "fingerprint", group)
        )


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the set bit positions. It is zero if and only if the word is an anchor."""
    syndrome = F.lit(0)
    for bit in range(6):
        mask = np.uint64(
            sum(1 << position for position in range(64) if position >> bit & 1)
        )
        syndrome += F.shiftleft(
            F.bit_count(word.bitwiseAND(int(mask.view(np.int64)))) % 2, bit
        )
    return syndrome


def _build_anchor_step_table(spark: SparkSession, radius: int) -> DataFrame:
    """Build a lookup from ``syndrome`` to the XOR masks (``steps``) of up to ``radius`` bits that map a word to an anchor.

    The table depends only on ``radius``: it has 43,745 masks for 3 bits and 679,121 for 4.
    """
    flips = [
        np.array(list(combinations(range(64), n_bits)), np.int64)
        for n_bits in range(radius + 1)
    ]
    syndromes = np.concatenate(
        [np.bitwise_xor.reduce(positions, axis=1) for positions in flips]
    )
    masks = np.concatenate(
        [np.bitwise_or.reduce(1 << positions, axis=1) for positions in flips]
    )
    masks_by_syndrome = [masks[syndromes == syndrome] for syndrome in range(64)]
    return spark.createDataFrame(
        pa.table(
            {"syndrome": pa.array(range(64), pa.int32()), "steps": masks_by_syndrome}
        )
    )
