"""Test that each corpus pipeline stage processes the output of the previous stage."""

import re
import shutil
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from fleetgauge.llm import simhash
from fleetgauge.llm.corpus import Workspace, read_table
from fleetgauge.llm.decontamination import ContaminationSearch
from fleetgauge.llm.queries import PIECE_MODEL
from fleetgauge.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_DOCS, to_multiset, documents, stored


def collect_stage_outputs(spark, docs_df, data_dir):
    """Return the input DataFrame followed by the output of each stage."""
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(Workspace(spark).save(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return results


def test_each_stage_drops_only_expected_rows(spark, sample_archive, tmp_path):
    docs_df = read_table(spark, sample_archive, "documents")
    near_duplicate_cols = {
        "doc_id": -F.col("doc_id") - 1,
        "text": F.concat("text", F.lit(" more")),
    }
    docs_df.union(
        docs_df.filter("n_chars > 15000").withColumns(near_duplicate_cols)
    ).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sample_archive}/{name}.parquet", tmp_path)

    results = collect_stage_outputs(
        spark, read_table(spark, str(tmp_path), "documents"), str(tmp_path)
    )
    rows_by_stage = [to_multiset(result) for result in results[:-1]]
    assert all(
        after < before for before, after in zip(rows_by_stage, rows_by_stage[1:])
    )
    _, quality_filtered, exact_deduped, near_deduped, decontaminated = (
        {row[0]: row[1] for row in stage_rows} for stage_rows in rows_by_stage
    )

    labels = stored(sample_archive, "labels", ("doc_id", "quality"))
    assert sum(
        (doc_id in quality_filtered) == quality for doc_id, quality in labels
    ) >= 0.98 * len(labels)
    min_id_by_text = {
        re.sub(r"[\x20\x09-\x0D]+", " ", quality_filtered[doc_id]): doc_id
        for doc_id in sorted(quality_filtered, reverse=True)
    }
    assert set(exact_deduped) == set(min_id_by_text.values())
    assert set(near_deduped) == {
        row.component_id
        for row in simhash.find_near_duplicate_groups(results[2]).collect()
    }
    overlap_df = ContaminationSearch(
        results[3], read_table(spark, sample_archive, "benchmark")
    ).report()
    assert set(decontaminated) == {
        row.doc_id for row in overlap_df.collect() if not row.n_hit
    }

    encoded = to_multiset(results[-1])
    assert sorted(doc_id for doc_id, _, _, _ in encoded.elements()) == sorted(
        decontaminated
    )
    assert to_multiset(corpus_pipeline.run(spark, str(tmp_path))) == encoded


def test_unlabelled_edge_case_rows_yield_one_row_per_duplicate_group(
    spark, sample_archive
):
    rows = [(doc_id and doc_id - 1000, text) for doc_id, text in EDGE_CASE_DOCS]
    encoded_df = collect_stage_outputs(
        spark, documents(spark, rows, clashing=True), sample_archive
    )[-1]
    doc_id_counts = Counter(
        doc_id and doc_id + 1000 for doc_id, _, _, _ in encoded_df.collect()
    )
    assert doc_id_counts == Counter(
        [1, 4, 5, 7, 8, -9, 10, 11, 11, None, 12, 13, 14, 15]
    )


def test_encode_stage_returns_token_ids_and_decoded_text_digest(spark, sample_archive):
    texts = {
        1: "Plain words.",
        2: " two  spaces\nand a line",
        3: "naïve ▁ 数",
        4: "",
        5: None,
    }
    tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    expected = Counter()
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text or "")
        expected[
            doc_id,
            tuple(token_ids),
            len(token_ids),
            sha256(tokenizer.decode(token_ids).encode()).hexdigest(),
        ] += 1
    rows = corpus_pipeline.encode(
        spark, documents(spark, list(texts.items())), sample_archive
    ).collect()
    assert (
        Counter(
            (row.doc_id, tuple(row.ids), row.n_tokens, row.decoded_sha256)
            for row in rows
        )
        == expected
    )


def test_all_stages_handle_empty_input(spark, sample_archive):
    assert (
        collect_stage_outputs(spark, documents(spark, []), sample_archive)[-1].collect()
        == []
    )
