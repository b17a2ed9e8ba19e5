import shutil
from collections import Counter

import corpus_pipeline
from outskirts.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    collect_sorted,
    make_documents_with_conflicts,
)
from tests.llm.test_packing import count_valid_sequences, expected_pieces


def test_each_stage_applies_its_transformation(spark, data_dir):
    # The insults and the email address are synthetic test data.
    extra_rows = [
        (30, "you stupid idiot " * 5, "a"),
        (31, generate_text(70, 2).upper(), "b"),
        (32, "ask ann@example.org", "z"),
    ]
    docs = make_documents_with_conflicts(spark, EDGE_CASE_ROWS + extra_rows)
    results = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        results[name] = docs = materialize(stage(spark, docs, data_dir))

    assert collect_sorted(results["toxicity"], "doc_id") == sort_rows(
        row[:1] for row in EDGE_CASE_ROWS + extra_rows[1:]
    )
    assert collect_sorted(results["near_duplicates"], "doc_id") == sort_rows(
        zip([1, 4, 5, 6, 8, 8, None, -9, 10, 32])
    )
    redacted_rows = set(
        collect_sorted(results["personal_data"], "doc_id", "text", "n_chars")
    )
    assert redacted_rows - set(
        collect_sorted(results["near_duplicates"], "doc_id", "text", "n_chars")
    ) == {(32, "ask [EMAIL]", 11)}
    mixed_rows = collect_sorted(results["mixing"], "doc_id", "text")
    assert Counter(mixed_rows)[32, "ask [EMAIL]"] == 3 and (1, None) not in mixed_rows
    pieces = sort_rows(piece[:4] for piece in expected_pieces(mixed_rows, 4096))
    assert (
        collect_sorted(results["packing"], "doc_id", "piece", "start", "length")
        == pieces
    )


def test_pipeline_filters_toxicity_deduplicates_and_packs_corpus(
    spark, data_dir, stored
):
    layout = corpus_pipeline.run(spark, data_dir).collect()
    assert (
        count_valid_sequences(layout, 4096)
        <= 1 + 1.01 * sum(row.length for row in layout) / 4096
    )
    retained_ids = {row.doc_id for row in layout}
    toxic_ids = {label["doc_id"] for label in stored("labels") if label["toxic"]}
    assert len(retained_ids & toxic_ids) <= 0.05 * len(toxic_ids)
    assert len(
        {doc["text"] for doc in stored("documents") if doc["doc_id"] in retained_ids}
    ) == len(retained_ids)


def test_training_sequences_contain_cleaned_text_tokens(spark, tmp_path):
    make_documents(
        spark, [(1, "write to ann@example.org"), (2, "Write to ann@example.org")]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    spark.sql("SELECT 1L AS doc_id, 0 AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    ((*_, ids),) = expected_pieces([(1, "write to [EMAIL]")], 4096)
    assert collect_sorted(
        corpus_pipeline.training_sequences(spark, str(tmp_path)), "doc_ids", "ids"
    ) == [([1], ids)]


def test_empty_input_returns_no_sequences(spark, data_dir, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    shutil.copy(f"{data_dir}/labels.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
