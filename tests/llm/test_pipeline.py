"""End-to-end tests of the pipeline stages on a corpus with injected defects and edge cases."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_prose,
    make_document_rows,
)


def test_stages_handle_injected_defects_and_preserve_clean_rows(
    spark, documents, scratch
):
    rng = random.Random(0)
    clean_rows = make_document_rows(
        [generate_prose(rng, rng.randint(200, 400)) for _ in range(120)]
    )
    base_text = clean_rows[1][1]
    # This is a fake password.
    secret_text = f"{generate_prose(rng, 300)} password=9f3b7c1d5e8a2046bd"
    secret_row = (200, secret_text, "en", "b", len(secret_text))
    duplicate_rows = [
        (201, base_text, "en", "b"),
        (202, apply_random_edits(rng, base_text, 2), "en", "b"),
        clean_rows[2],
    ]
    low_quality_rows = [
        (300 + n, text, "en", "b")
        for n, text in enumerate([*EDGE_CASE_TEXTS[:7], "spam " * 99])
    ]
    null_id_row = (None, generate_prose(rng, 300), "en", None)
    docs_df = input_df = documents(
        [*clean_rows, secret_row, *duplicate_rows, *low_quality_rows, null_id_row]
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = scratch.keep(stage(spark, docs_df, "unused"))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, masked, mixed, _ = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )

    assert filtered == Counter(
        row[0] for row in [*clean_rows, secret_row, *duplicate_rows, null_id_row]
    )
    assert (
        deduplicated
        == masked
        == Counter(row[0] for row in [*clean_rows, secret_row, null_id_row])
    )
    expected_texts = {row[0]: row[1] for row in [*clean_rows, null_id_row]} | {
        200: secret_row[1][:-18] + "<SECRET>"
    }
    assert {(r.doc_id, r.text, r.n_chars) for r in stage_outputs[2]} == {
        (doc_id, text, None if doc_id is None else len(text))
        for doc_id, text in expected_texts.items()
    }
    assert mixed.keys() <= masked.keys() and max(mixed.values()) == 2
    assert 1.4 < mixed.total() / masked.total() < 1.6
    assert Counter(row.doc_id for row in stage_outputs[4] if row.piece == 0) == mixed


def test_empty_corpus_returns_no_sequences(spark, write_table):
    packed_df = corpus_pipeline.run(spark, write_table([]))
    assert packed_df.count() == 0 and {"doc_id", "ids", "sequence_id"} <= set(
        packed_df.columns
    )
