"""Parse landed pages from `(page_no, fetched_at, body)` rows.

A page is *readable* if its body is a single complete JSON object whose `results` is an array. All
functions here process each page independently, so they need no shuffle and support streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from launchyard.functions.conversions import validation_errors
from launchyard.functions.strict_json import (
    entries_of,
    leaf_fields,
    leaves_of,
    parse_object,
    parse_usual,
    spellings,
    string_only,
)
from launchyard.model import LEAF_FIELDS, PAGE_SIZE, RECORD

RECORD_TYPE = f"struct<{RECORD.schema}>"


def _evaluate_once(expr: str, alias: str) -> str:
    """Alias an expensive expression through a generator so it is evaluated only once per row.

    Spark inlines projections into downstream filters, but never inlines generators.
    """
    return f"explode(array({expr})) AS {alias}"


def _parse_records_expr() -> str:
    """Build SQL that parses `body` into records with raw string leaves, or null if unreadable.

    Nearly all pages match the record schema and are parsed in one pass. The rest fall back to
    per-entry parsing, so a non-object value where an object is expected nulls only that value.
    """
    paths = [leaf.path for leaf in LEAF_FIELDS]
    keys = (path.rpartition(".")[2] for path in paths)
    fast_path_expr = parse_usual(
        "body", f"results array<struct<{leaf_fields(paths)}>>", keys
    )
    entries_expr = entries_of(spellings("body"), "results")
    return f"coalesce({fast_path_expr}.results, transform({entries_expr}, one -> {leaves_of('one', paths)}))"


def read_envelopes(pages_df: DataFrame) -> DataFrame:
    """Extract each page's envelope metadata without inspecting its records.

    `state` is 'ok' for a readable page, 'no_results' for any other JSON object, such as an error
    response, and 'malformed' for anything else. `feed_count`, `next_url`, `has_next` and `records`
    are null unless the page is readable.
    """

    def build_envelope(count: str, next_url: str, has_next: str, results: str) -> str:
        fields = f"""{count} AS feed_count, {string_only(next_url)} AS next_url,
                     {has_next} AS has_next, array_size({results}) AS records"""
        return f"IF({results} IS NULL, NULL, struct({fields}))"

    def parse_field(name: str, json_type: str) -> str:
        return f"{parse_object('body', f'{name} {json_type}')}.{name}"

    # The fast path parses a page once, skipping its records. The fallback parses field by field.
    page_expr = parse_object(
        "body", "count bigint, next variant, results array<struct<_none int>>"
    )
    fast_path_expr = build_envelope(
        "p.count", "p.next", "string(p.next) IS NOT NULL", "p.results"
    )
    fallback_expr = build_envelope(
        parse_field("count", "bigint"),
        parse_field("next", "variant"),
        f"{parse_field('next', 'string')} IS NOT NULL",
        parse_field("results", "array<string>"),
    )
    envelope_expr = f"coalesce(transform(array({page_expr}), p -> {fast_path_expr})[0], {fallback_expr})"
    return pages_df.selectExpr(
        "page_no", "body", _evaluate_once(envelope_expr, "envelope")
    ).selectExpr(
        "page_no",
        f"""CASE WHEN envelope IS NOT NULL THEN 'ok'
                 WHEN {parse_object("body", "results string")} IS NOT NULL THEN 'no_results'
                 ELSE 'malformed' END AS state""",
        "envelope.*",
    )


def flatten(pages_df: DataFrame) -> DataFrame:
    """Explode readable pages to one row per record, with a 1-based `position` and string leaves."""
    records_df = pages_df.selectExpr(
        "page_no", f"posexplode({_parse_records_expr()}) AS (index, record)"
    )
    return records_df.selectExpr(
        "page_no",
        "index + 1 AS position",
        *(f"record.{leaf.path} AS {leaf.name}" for leaf in LEAF_FIELDS),
    )


def validate_pages(pages_df: DataFrame) -> DataFrame:
    """Add each page's parsed `results` and validation outcome.

    `reason` is null for a loadable page. Otherwise it is 'unreadable', 'oversized' (its ordinals
    would overlap the next page's) or 'faulty_record'. `faults` lists the distinct record validation
    errors, and `records`, `faulty_records` and `first_faulty_position` provide supporting detail.
    """
    validated_expr = f"transform({_parse_records_expr()}, e -> struct(e AS record, {validation_errors('e.')} AS reasons))"
    return pages_df.selectExpr(
        "*", _evaluate_once(validated_expr, "checked")
    ).selectExpr(
        *pages_df.columns,
        "checked.record AS results",
        f"""CASE WHEN checked IS NULL THEN 'unreadable'
                 WHEN array_size(checked) > {PAGE_SIZE} THEN 'oversized'
                 WHEN array_max(checked.reasons) <> '' THEN 'faulty_record' END AS reason""",
        "array_size(checked) AS records",
        "array_size(array_remove(checked.reasons, '')) AS faulty_records",
        """int(array_position(checked.reasons, get(array_remove(checked.reasons, ''), 0)))
           AS first_faulty_position""",
        """sort_array(array_except(split(array_join(checked.reasons, ','), ','), array('')))
           AS faults""",
    )
