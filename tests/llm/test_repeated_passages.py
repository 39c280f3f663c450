"""Test repeated passage removal against a reference implementation that tracks every window."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from launchyard.llm import jobs
from launchyard.llm.repeated_passages import remove_repeated_passages, window_lengths
from launchyard.session import overriding
from tests.llm.corpora import words
from tests.support.compare import assert_rows, to_multiset


def reference_retained_words(texts, window):
    """Yield each text's words after deduplication. Texts must be in ascending ID order."""
    seen = set()
    for text in texts:
        tokens = words(text)
        ngrams = [
            tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)
        ]
        removed = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        seen.update(ngrams)
        yield [word for i, word in enumerate(tokens) if i not in removed]


def test_removed_words_match_reference(spark, corpus):
    data_dir, rows = corpus
    expected = []
    for row, retained in zip(
        rows, reference_retained_words((row["text"] for row in rows), 13)
    ):
        count = len(words(row["text"]))
        digest = hashlib.sha256(" ".join(retained).encode())
        expected.append(
            (row["doc_id"], count, count - len(retained), digest.hexdigest())
        )
    assert_rows(jobs.repeated_passages(spark, data_dir), expected)


@pytest.mark.parametrize("window, first_window", [(1, 4), (8, 1), (11, 3)])
def test_small_blocks_and_batches_match_reference(
    spark, documents, window, first_window
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(60)]
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        deduped = remove_repeated_passages(
            documents(enumerate(texts)),
            window=window,
            first_window=first_window,
            block_bytes=50,
        ).collect()
    actual = {row.doc_id: words(row.text) for row in deduped}
    assert actual == dict(enumerate(reference_retained_words(texts, window)))


def test_removed_spans_and_whitespace_with_duplicate_and_null_ids(documents):
    first = (1, "a b c a b c")
    docs = documents(
        [first, first, (2, " x\na b\tc y\n\na b c"), (None, "a b c z"), (3,)]
    )
    deduped = remove_repeated_passages(docs, window=3, first_window=1).collect()
    assert to_multiset(
        (row.doc_id, row.text, tuple(map(tuple, row.removed))) for row in deduped
    ) == to_multiset(
        [
            *[(1, "a b c a b c", ())] * 2,
            (2, " x\ny\n\n", ((1, 3), (5, 3))),
            (None, "z", ((0, 3),)),
            (3, "", ()),
        ]
    )


def test_heavily_duplicated_row_is_spread_across_partitions(documents, as_if_large):
    docs = documents([(1, "a b c d")] * 600 + [(0, "b c d")])
    deduped_df = remove_repeated_passages(docs, window=3, block_bytes=100)
    actual = deduped_df.select(
        "doc_id", "text", spark_partition_id().alias("task")
    ).collect()
    assert Counter(row[:2] for row in actual) == {(1, "a "): 600, (0, "b c d"): 1}
    assert max(Counter(row.task for row in actual).values()) < 200


def test_window_lengths_double_up_to_target():
    assert window_lengths(4, 50) == [4, 8, 16, 32, 50]


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_passages(documents([])).count() == 0
