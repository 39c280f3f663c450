"""Python reference implementations of page parsing and field validation to check Spark results."""

import json
import math
import re
from datetime import datetime

import numpy as np

from launchyard.model import REQUIRED_FIELDS

MALFORMED = object()

_BITS = {"int": 32, "bigint": 64}
_TIMESTAMP_PATTERN = r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?"


class JsonNumber(str):
    """A JSON number that preserves its original text."""


def convert(field, raw):
    """Cast a raw value to the field's type. Return None if missing or `MALFORMED` if invalid."""
    if not raw or (field.type, raw) == ("float", "NaN"):
        return None
    if field.type == "string":
        return raw
    text = raw.strip(" ")
    if field.type in _BITS and re.fullmatch("[+-]?[0-9]+", text):
        bound = 2 ** (_BITS[field.type] - 1)
        return int(text) if -bound <= int(text) < bound else MALFORMED
    if field.type == "float" and re.fullmatch(
        r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", text, re.ASCII
    ):
        with np.errstate(over="ignore"):
            value = float(np.float32(text))
        return value if math.isfinite(value) else MALFORMED
    if field.type == "timestamp_ntz" and (
        match := re.fullmatch(_TIMESTAMP_PATTERN, text, re.ASCII)
    ):
        try:
            return datetime.strptime(
                match[1], "%Y-%m-%dT%H:%M:%S" + (".%f" if match[2] else "")
            )
        except ValueError:
            return MALFORMED
    return MALFORMED


def get_validation_error(field, raw):
    value = convert(field, raw)
    if value is MALFORMED:
        return "malformed"
    if value is None:
        return "missing" if field in REQUIRED_FIELDS else None
    return "too_long" if field.limit and len(raw.rstrip(" ")) > field.limit else None


def parse(body):
    """Parse the body into a dict, or return None if it is not a single valid JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            body or "",
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def results(body):
    """Return the page's records, or None if it has no valid `results` array."""
    records = (parse(body) or {}).get("results")
    return records if isinstance(records, list) else None


def scalar_text(entry, field):
    for key in field.path.split("."):
        entry = entry.get(key) if isinstance(entry, dict) else None
    return json.dumps(entry) if isinstance(entry, bool) else entry
