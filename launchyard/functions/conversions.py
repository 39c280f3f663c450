"""Type conversion and validation for the raw string values of a record's leaf fields.

The rules are SQL expressions, so that the same rule applies to top-level columns and, inside a
lambda, to the entries of a page's array.
"""

from __future__ import annotations

from launchyard.model import LEAF_FIELDS, REQUIRED_FIELDS, Field

# Spark's casts also accept '1f', 'Infinity', '2020' and tabs, so validate the format first.
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)? *\z"
_TIMESTAMP_PATTERN = r"\A *((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)? *\z"

# Common formats that always cast. Anything else, including 29 February, gets full validation.
_FAST_PATH_PATTERNS = {
    "bigint": r"\d{1,18}",
    "int": r"\d{1,9}",
    "float": r"-?\d{1,9}(?:\.\d+)?",
    "timestamp_ntz": (
        r"[12]\d{3}-(?!02-29|02-30|(?:0[2469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
        r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?"
    ),
}


def try_cast_leaf(leaf: Field, raw_expr: str) -> str:
    """Return SQL that casts a raw string to the leaf's type, or null if missing or malformed."""
    if leaf.type == "string":
        return f"IF({raw_expr} = '', NULL, {raw_expr})"
    if leaf.type == "timestamp_ntz":
        local_timestamp = f"regexp_extract({raw_expr}, r'{_TIMESTAMP_PATTERN}')"
        return (
            f"IF({raw_expr} = '', NULL, try_cast({local_timestamp} AS timestamp_ntz))"
        )
    cast_expr = f"try_cast({raw_expr} AS {leaf.type})"
    if leaf.type == "float":
        return f"IF({raw_expr} RLIKE r'{_DECIMAL_PATTERN}' AND abs({cast_expr}) < float('inf'), {cast_expr}, NULL)"
    return f"IF({raw_expr} RLIKE r'{_INTEGER_PATTERN}', {cast_expr}, NULL)"


def _is_present(leaf: Field, raw_expr: str) -> str:
    return (
        f"{raw_expr} NOT IN ('', 'NaN')"
        if leaf.type == "float"
        else f"{raw_expr} <> ''"
    )


def is_too_long(field: Field, text_expr: str) -> str:
    """Check whether a string exceeds the field's limit in code points, ignoring trailing spaces."""
    return f"length(rtrim({text_expr})) > {field.limit}"


def _rejection_conditions(leaf: Field, raw_expr: str) -> dict[str, str]:
    """Map each rejection reason that applies to the leaf to its SQL condition."""
    if leaf.type != "string":
        return {
            "malformed": f"{_is_present(leaf, raw_expr)} AND {try_cast_leaf(leaf, raw_expr)} IS NULL"
        }
    if leaf.limit:
        return {"too_long": is_too_long(leaf, raw_expr)}
    return {}


def _passes_fast_validation(prefix: str = "") -> str:
    """Accept nearly all records with one regex and two length checks, at a quarter of the cost."""
    typed_fields = [leaf for leaf in LEAF_FIELDS if leaf.type in _FAST_PATH_PATTERNS]
    values = ", ',', ".join(prefix + leaf.path for leaf in typed_fields)
    pattern = ",".join(
        f"(?:{_FAST_PATH_PATTERNS[f.type]}){'' if f in REQUIRED_FIELDS else '?'}"
        for f in typed_fields
    )
    conditions = [rf"concat_ws('', {values}) RLIKE r'\A{pattern}\z'"]
    for limit in sorted({leaf.limit for leaf in LEAF_FIELDS if leaf.limit}):
        byte_lengths = (
            f"octet_length({prefix}{leaf.path})"
            for leaf in LEAF_FIELDS
            if leaf.limit == limit
        )
        conditions.append(f"greatest(0, {', '.join(byte_lengths)}) <= {limit}")
    return " AND ".join(conditions)


def converted(leaf: Field) -> str:
    """Return SQL that casts the leaf and aliases it to its column; null if missing or malformed.

    Strings are never trimmed or truncated. Timestamps keep their local time and drop any offset.
    """
    return f"{try_cast_leaf(leaf, leaf.path)} AS {leaf.name}"


def is_missing(leaf: Field, prefix: str = "") -> str:
    """Check whether the leaf is null, an empty string or a 'NaN' coordinate."""
    return f"({_is_present(leaf, prefix + leaf.path)}) IS NOT TRUE"


def validation_errors(prefix: str = "") -> str:
    """List a record's errors as '<column>:<problem>', sorted and comma-separated; '' if valid.

    `prefix` qualifies the field paths, e.g. 'entry.' inside a lambda over `entry`.
    """
    conditions = {
        f"{leaf.name}:missing": is_missing(leaf, prefix) for leaf in REQUIRED_FIELDS
    }
    for leaf in LEAF_FIELDS:
        for problem, condition in _rejection_conditions(
            leaf, prefix + leaf.path
        ).items():
            conditions[f"{leaf.name}:{problem}"] = condition
    labels = ", ".join(
        f"IF({conditions[label]}, '{label}', NULL)" for label in sorted(conditions)
    )
    # The lambda keeps these checks out of the whole-stage codegen method, which would otherwise
    # be too large to JIT-compile.
    errors = f"filter(array({labels}), label -> label IS NOT NULL)"
    return f"IF({_passes_fast_validation(prefix)}, '', array_join({errors}, ','))"


def is_invalid() -> str:
    """Check whether a record has an invalid value or lacks a required id. Never null."""
    return f"({validation_errors()} <> '')"


def invalid_values() -> str:
    """List malformed and over-length values as `(column_name, problem, raw_value)` structs."""
    entries = (
        f"IF({condition}, struct('{leaf.name}' AS column_name, '{problem}' AS problem,"
        f" {leaf.path} AS raw_value), NULL)"
        for leaf in LEAF_FIELDS
        for problem, condition in _rejection_conditions(leaf, leaf.path).items()
    )
    return f"IF({_passes_fast_validation()}, NULL, array_compact(array({', '.join(entries)})))"
