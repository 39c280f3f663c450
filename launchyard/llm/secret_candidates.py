"""Secret candidate detection, and feature extraction for filtering out false positives."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

# Each alternative captures the candidate in a group. The syntax is valid in both Python and Arrow.
CANDIDATE_PATTERN = "|".join(
    (
        # The body of a private key block.
        r"PRIVATE KEY-----\s*([A-Za-z0-9+/=]{16,}(?:\s+[A-Za-z0-9+/=]{16,})*(?:\s+\S+=)?)",
        # A password in a URL.
        r"://[^\s:/@]+:([^\s/@]+)@",
        # A value assigned to a credential-like name.
        r"""(?i:password|passwd|pwd|secret|token|key)["']?[ \t]*[:=][ \t]*["']?([^\s"',;]{6,})""",
        # A JSON Web Token (JWT).
        r"\b(eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,})",
    )
)
# Fallback: any other long run of base64 or base64url characters.
RUN_PATTERN = r"[A-Za-z0-9_+/-]{20,}={0,2}"

# Key prefixes used by well-known services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "eyJ",
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Keywords in a candidate's context or path that make a secret more or less likely.
SECRET_CUES = """
    access api auth authorization bearer credentials key passwd password private pwd secret token"""
HARMLESS_CUES = """
    build checksum commit digest etag hash id integrity md public request revision sha trace uuid"""
SECRET_PATHS = "config credentials deploy env prod secrets settings"
HARMLESS_PATHS = "docs example examples fixtures lock mock readme sample test tests"

# Words common in identifiers and placeholders, plus keyboard sequences.
DICTIONARY = """
    abcd access account admin application array buffer cache change class client config connection
    content context controller count create data default delete demo document dummy element enter
    environ error event example factory fake false field file format function get handler header
    here http index input insert item key length list load local manager message method model name
    none null number object options output password path placeholder process public query qwerty
    read redacted replace request required response result sample secret server service session
    settings source state status string system table test text this token true type undefined
    update user util value version view write your
""".split()

CONTEXT_CHARS = 60
_NEIGHBOURS = 3

_CANDIDATE = re.compile(CANDIDATE_PATTERN, re.ASCII)
_RUN = re.compile(RUN_PATTERN)
_SINGLE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_KNOWN_WORD_PATTERN = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))
_ASSIGNMENT_PATTERN = re.compile(r"""[:=]\s*["']?$""")


class Finding(NamedTuple):
    """A candidate secret, its surrounding context, and the path or source of its document."""

    value: str
    before: str
    after: str
    path: str


def candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the non-overlapping `(start, end)` spans of the candidates in a text, in order."""
    prev_end = 0
    for match in _CANDIDATE.finditer(text):
        start, end = match.span(match.lastindex)
        yield from _find_non_word_runs(text, prev_end, start)
        yield start, end
        prev_end = end
    yield from _find_non_word_runs(text, prev_end, len(text))


def _find_non_word_runs(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    matches = _RUN.finditer(text, start, end)
    return (match.span() for match in matches if not _is_plain_word(match[0]))


def _is_plain_word(value: str) -> bool:
    """Check for a single word with no known key prefix, as a key can be all letters by chance."""
    return bool(_SINGLE_WORD_PATTERN.fullmatch(value)) and not value.startswith(
        KEY_PREFIXES
    )


def extract_finding(text: str, start: int, end: int, path: str) -> Finding:
    before = text[max(0, start - CONTEXT_CHARS) : start]
    return Finding(text[start:end], before, text[end : end + CONTEXT_CHARS], path)


def features(finding: Finding) -> list[float]:
    """Compute length, character statistics, dictionary coverage, context and path features."""
    value, before, after, path = finding
    length = max(len(value), 1)
    char_classes = [(char.islower(), char.isupper(), char.isdigit()) for char in value]
    code_point_deltas = [ord(second) - ord(first) for first, second in pairwise(value)]
    words_before = _words(before)[-_NEIGHBOURS:]
    words_after = _words(after)[:_NEIGHBOURS]
    return [
        len(value),
        value.startswith(KEY_PREFIXES),
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        sum(map(str.isdigit, value)) / length,
        sum(map(str.isupper, value)) / length,
        sum(map(str.isalnum, value)) / length,
        sum(first != second for first, second in pairwise(char_classes)) / length,
        code_point_deltas.count(0) / length,
        code_point_deltas.count(1) / length,
        sum(map(len, _KNOWN_WORD_PATTERN.findall(value.lower()))) / length,
        bool(_ASSIGNMENT_PATTERN.search(before)),
        after.startswith("@"),
        _count_cues(words_before, SECRET_CUES),
        _count_cues(words_before, HARMLESS_CUES),
        _count_cues(words_after, SECRET_CUES),
        _count_cues(_words(path), SECRET_PATHS)
        - _count_cues(_words(path), HARMLESS_PATHS),
    ]


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _count_cues(words: list[str], cues: str) -> int:
    return len(set(words).intersection(cues.split()))
