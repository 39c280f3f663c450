"""Profile and flatten all feed fields, including those not stored in any table.

A *leaf* is any non-object value, and its *path* is its keys joined with dots. Arrays are not
traversed. Spark's JSON functions need the nesting depth and key names up front, so records are
traversed in Python on the executors.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count
from json.scanner import py_make_scanner
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, expr, make_valid_utf8

from launchyard.model import LEAF_FIELDS
from launchyard.sources.page_files import Batches, read_distinct_pages, read_pages
from launchyard.sources.tables import repartition_if_few_splits

_RESERVED_COLUMNS = ("page_no", "position", "other_fields")
_EMPTY_VALUES = (None, "")
_MAX_EXACT_DOUBLE_INT = 2**53


def _reject_json_constant(name: str) -> None:
    raise json.JSONDecodeError("This is not JSON", name, 0)


@contextmanager
def _without_parser_limits() -> Iterator[None]:
    """Temporarily lift Python's recursion and integer string conversion limits."""
    recursion_limit = sys.getrecursionlimit()
    max_digits = sys.get_int_max_str_digits()
    sys.setrecursionlimit(2**31 - 1)
    sys.set_int_max_str_digits(0)
    try:
        yield
    finally:
        sys.setrecursionlimit(recursion_limit)
        sys.set_int_max_str_digits(max_digits)


def _decode_json(body: str) -> Any:
    decoder = json.JSONDecoder(parse_constant=_reject_json_constant)
    try:
        return decoder.decode(body)
    except RecursionError:
        # The C scanner's depth is limited by the native stack, so fall back to pure Python.
        decoder.scan_once = py_make_scanner(decoder)
        return decoder.decode(body)


def _encode_json(value: Any) -> str:
    """Serialize an arbitrarily nested value to JSON."""
    if isinstance(value, list):
        return f"[{', '.join([_encode_json(item) for item in value])}]"
    if isinstance(value, dict):
        return f"{{{', '.join([f'{_encode_json(key)}: {_encode_json(value[key])}' for key in value])}}}"
    return json.dumps(value, ensure_ascii=False)


def _parse_pages(batches: Batches) -> Iterator[tuple[int, list[dict[str, Any]]]]:
    """Yield each readable page's number and its records as path-to-value dicts."""
    with _without_parser_limits():
        for batch in batches:
            for page_no, body in zip(batch["page_no"].to_pylist(), batch["body"]):
                try:
                    page = _decode_json(body.as_py() or "")
                except json.JSONDecodeError:
                    continue
                if isinstance(page, dict) and isinstance(page.get("results"), list):
                    yield page_no, [
                        _flatten_record(record) for record in page["results"]
                    ]


def _flatten_record(record: Any) -> dict[str, Any]:
    leaves = {}
    stack = [("", record)] if isinstance(record, dict) else []
    while stack:
        prefix, node = stack.pop()
        for key, value in node.items():
            path = prefix + key
            if isinstance(value, dict):
                stack.append((f"{path}.", value))
            # Keys containing dots can cause path collisions. Prefer a non-empty value.
            elif leaves.get(path) in _EMPTY_VALUES:
                leaves[path] = value
    return leaves


def _infer_value_type(value: Any) -> str:
    """Return the Python type name or 'missing', classifying large integers as 'long' or 'str'."""
    if value in _EMPTY_VALUES:
        return "missing"
    if type(value) is int and abs(value) > _MAX_EXACT_DOUBLE_INT:
        return "long" if value.bit_length() < 64 else "str"
    return type(value).__name__


def _to_utf8(value: Any) -> bytes | None:
    """Encode a value as UTF-8. Unpaired surrogates, which JSON allows, become '?' as in Spark."""
    if value is None:
        return None
    try:
        text = (
            str(value)
            if type(value) in (str, int)
            else json.dumps(value, ensure_ascii=False)
        )
    except RecursionError:
        text = _encode_json(value)
    return text.encode(errors="replace")


def _count_value_types(batches: Batches) -> Batches:
    for page_no, records in _parse_pages(batches):
        counts = Counter(
            (path, _infer_value_type(v))
            for leaves in records
            for path, v in leaves.items()
        )
        yield pa.record_batch(
            {
                "page_no": pa.repeat(page_no, len(counts)),
                "path": pa.array([_to_utf8(path) for path, _ in counts], pa.string()),
                "kind": pa.array([value_type for _, value_type in counts], pa.string()),
                "records": pa.array(counts.values(), pa.int64()),
            }
        )


def _leaves_to_columns(paths: list[str], batches: Batches) -> Batches:
    for page_no, records in _parse_pages(batches):
        values = [
            [_to_utf8(leaves.pop(path, None)) for path in paths] for leaves in records
        ]
        other_fields = [
            {_to_utf8(path): _to_utf8(v) for path, v in leaves.items()}
            for leaves in records
        ]
        yield pa.record_batch(
            {
                "page_no": pa.repeat(page_no, len(records)),
                "position": pa.array(range(1, len(records) + 1), pa.int32()),
                "leaves": pa.array(values, pa.list_(pa.string())),
                "other_fields": pa.array(
                    other_fields, pa.map_(pa.string(), pa.string())
                ),
            }
        )


def _select_page_bodies(pages_df: DataFrame) -> DataFrame:
    return pages_df.select("page_no", make_valid_utf8("body").alias("body"))


def _count_types_by_page(pages_df: DataFrame) -> DataFrame:
    """Count values by page, path and type, deduplicating afterwards to avoid shuffling bodies."""
    schema = "page_no bigint, path string, kind string, records bigint"
    return (
        _select_page_bodies(repartition_if_few_splits(pages_df))
        .mapInArrow(_count_value_types, schema)
        .distinct()
    )


def _infer_column_type(value_types: list[str]) -> str:
    """Return the Spark SQL type that represents all the given value types losslessly."""
    observed = set(value_types) - {"missing"}
    compatible_types = {
        "boolean": {"bool"},
        "bigint": {"int", "long"},
        "double": {"int", "float"},
    }
    return next(
        (
            sql_type
            for sql_type, allowed in compatible_types.items()
            if observed and observed <= allowed
        ),
        "string",
    )


def feed_field_profile(spark: SparkSession, source: str) -> DataFrame:
    """List every field path, how often it is populated, and whether the warehouse stores it."""
    return (
        _count_types_by_page(read_pages(spark, source))
        .groupBy("path")
        .agg(
            F.sum("records").alias("records_present"),
            expr("sum(IF(kind = 'missing', 0, records)) AS records_filled"),
            F.min("page_no").alias("first_page_no"),
        )
        .withColumn("used", col("path").isin([leaf.path for leaf in LEAF_FIELDS]))
    )


def _unique_column_names(paths: list[str]) -> dict[str, str]:
    """Map each path to a unique column name, appending '~2', '~3' and so on for collisions."""
    # Spark column names are case-insensitive.
    column_names = {}
    used_names = set(_RESERVED_COLUMNS)
    for path in paths:
        candidates = (f"{path}~{suffix}" if suffix > 1 else path for suffix in count(1))
        column_names[path] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(column_names[path].lower())
    return column_names


def flatten_all_fields(
    spark: SparkSession, source: str, max_columns: int | None = None
) -> DataFrame:
    """Flatten all feed fields into one wide table, with a column named after each path.

    A first pass over all pages infers the schema. A column is numeric or boolean if all its values
    are, and otherwise a string, with arrays serialized as JSON. Set `max_columns` for feeds with
    dynamic keys. Paths outside the `max_columns` most frequent, and paths with a name collision,
    then go into the `other_fields` map column.
    """
    ranked_df = (
        _count_types_by_page(read_pages(spark, source))
        .groupBy("path")
        .agg(collect_set("kind").alias("kinds"), F.sum("records").alias("records"))
        .orderBy(desc("records"), "path")
    )
    discovered_fields = (
        ranked_df.collect() if max_columns is None else ranked_df.take(max_columns + 1)
    )
    column_names = _unique_column_names([field.path for field in discovered_fields])
    fields = sorted(discovered_fields[:max_columns])
    if max_columns is not None:
        fields = [field for field in fields if column_names[field.path] == field.path]
    records_df = _select_page_bodies(read_distinct_pages(spark, source)).mapInArrow(
        partial(_leaves_to_columns, [field.path for field in fields]),
        "page_no bigint, position int, leaves array<string>, other_fields map<string, string>",
    )
    columns = [
        expr(f"try_cast(leaves[{index}] AS {_infer_column_type(field.kinds)})").alias(
            column_names[field.path]
        )
        for index, field in enumerate(fields)
    ]
    overflow_cols = ["other_fields"] if len(fields) < len(discovered_fields) else []
    return records_df.select("page_no", "position", *columns, *overflow_cols)
