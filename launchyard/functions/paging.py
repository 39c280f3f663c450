"""Conversions between page numbers, record ordinals and page file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    format_string,
    lit,
    pmod,
    regexp_extract,
)

from launchyard.model import PAGE_SIZE

# A page's file is named after its first and last ordinal: page 2 is 'ids_101-200.json'.
FILE_NAME_FORMAT = "ids_%d-%d.json"
FILE_NAME_GLOB = "ids_*.json"
_FILE_NAME_PATTERN = r"^ids_(-?\d+)--?\d+\.json$"


def first_ordinal() -> Column:
    """Return the ordinal of the first record expected on page `page_no`."""
    return expr(f"(page_no - 1) * {PAGE_SIZE} + 1")


def last_ordinal() -> Column:
    """Return the ordinal of the last record expected on page `page_no`."""
    return expr(f"page_no * {PAGE_SIZE}")


def page_for_ordinal(ordinal: Column) -> Column:
    """Return the page number for a record ordinal."""
    last_on_page = ordinal + pmod(-ordinal, lit(PAGE_SIZE))
    return call_function("div", last_on_page, lit(PAGE_SIZE))


def page_file_name() -> Column:
    """Return the file name for page `page_no`."""
    return format_string(FILE_NAME_FORMAT, first_ordinal(), last_ordinal())


def parse_page_number(file_name: Column) -> Column:
    """Parse the page number from a file name; null if the name does not match the pattern."""
    return page_for_ordinal(
        regexp_extract(file_name, _FILE_NAME_PATTERN, 1).try_cast("bigint")
    )
