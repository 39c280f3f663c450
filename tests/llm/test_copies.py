"""Tests that rows with duplicate IDs are numbered consistently regardless of partitioning."""

import pytest

from launchyard.llm.copies import number_duplicates
from launchyard.session import overriding
from tests.support.awkward import LARGE_DATA_CONF
from tests.support.compare import assert_rows


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_numbers_rows_per_id_from_zero_in_sort_order(spark, documents, settings):
    expected = [(1, "a", 0), (2, "a", 0), (2, "b", 1), (None, None, 0), (None, "a", 1)]
    expected += [(7, "hot", index) for index in range(200)]
    df = documents(row[:2] for row in reversed(expected)).select("doc_id", "text")
    with overriding(spark, settings):
        assert_rows(number_duplicates(df, "text"), expected)
