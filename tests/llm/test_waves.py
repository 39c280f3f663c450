"""Test that running large counts and joins in waves reduces disk usage without changing results."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest

from launchyard.llm import blocks
from launchyard.llm.kneser_ney import fit_kneser_ney
from launchyard.llm.quality import drop_low_quality, evaluate_quality
from launchyard.llm.suffix_tree import fit_suffix_tree, score_texts
from launchyard.sources import folders
from tests.llm.corpora import generate_prose


@pytest.fixture(scope="module")
def docs(documents):
    rng = random.Random(5)
    return documents((n, generate_prose(rng, 200), "en") for n in range(90))


def run_in_waves(monkeypatch, run):
    """Force `run` to use multiple waves; return its rows and the occurrence count per shuffle."""
    original_store, wave_counts = blocks.store, []

    def store_spy(df, scratch):
        stored_df = original_store(df, scratch)
        if "suffix" in stored_df.columns:
            count_expr = "count * pairs" if "pairs" in stored_df.columns else "count"
            wave_counts.append(stored_df.selectExpr(f"sum({count_expr})").first()[0])
        return stored_df

    monkeypatch.setattr(blocks, "store", store_spy)
    monkeypatch.setattr(blocks, "_LEAST_WAVE_TOKENS", 1_000)
    return run(), wave_counts


def test_suffix_tree_scores_in_waves_match_single_pass(docs, monkeypatch):
    def collect_scores():
        return sorted(
            score_texts(docs, fit_suffix_tree(docs, max_depth=1, min_count=1)).collect()
        )

    expected = collect_scores()
    actual, wave_counts = run_in_waves(monkeypatch, collect_scores)
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row)) for row in expected
    ]
    assert sum(wave_counts) == sum(row.n_tokens - 1 for row in actual)
    assert max(wave_counts) < sum(wave_counts) / 2


def test_quality_results_in_waves_match_single_pass(docs, monkeypatch):
    def collect_results():
        return sorted(evaluate_quality(docs).collect())

    expected = collect_results()
    actual, (symbol_count, *higher_order_counts) = run_in_waves(
        monkeypatch, collect_results
    )
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row)) for row in expected
    ]
    assert sum(higher_order_counts) == 2 * symbol_count
    assert max(higher_order_counts) < symbol_count / 2


def test_quality_filter_cleans_up_temporary_model_files(docs, monkeypatch, tmp_path):
    monkeypatch.setattr(folders, "shared_folder", lambda _: str(tmp_path))
    assert drop_low_quality(docs).count() == docs.count()
    schemas = [set(pq.read_schema(path).names) for path in tmp_path.rglob("*.parquet")]
    assert schemas and not any(
        columns & {"count", "weight", "backoff"} for columns in schemas
    )


def test_quality_avoids_storing_corpus_twice_and_matches_prefitted_model(
    docs, monkeypatch, tmp_path
):
    expected = sorted(evaluate_quality(docs, fit_kneser_ney(docs)).collect())
    tokens_on_disk = []

    def store_spy(original_store, *args, **kwargs):
        stored = original_store(*args, **kwargs)
        tables = [pq.read_table(path) for path in tmp_path.rglob("*.parquet")]
        sizes = [
            table["tokens"].to_pylist()
            for table in tables
            if "tokens" in table.column_names
        ]
        tokens_on_disk.append(sum(map(sum, sizes)))
        return stored

    monkeypatch.setattr(folders, "shared_folder", lambda _: str(tmp_path))
    for writer in ("store", "_store_in_buckets"):
        monkeypatch.setattr(blocks, writer, partial(store_spy, getattr(blocks, writer)))
    monkeypatch.setattr(blocks, "_LEAST_WAVE_TOKENS", 5_000)
    actual = sorted(evaluate_quality(docs).collect())
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row)) for row in expected
    ]
    assert 1 <= max(tokens_on_disk) / sum(row.n_words for row in actual) < 1.75
