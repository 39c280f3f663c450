"""Detect license notices, including ones that are reworded or have placeholders filled in.

Texts are streamed through a suffix automaton built from all templates, which finds the longest
match ending at each word. Long matches that occur in order in both the text and a template are
chained, and a chain that covers enough of its template is a finding. The scan needs no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from launchyard.llm.arrays import is_in, find_runs
from launchyard.llm.batching import map_texts, select_texts
from launchyard.llm.license_texts import TEMPLATES, Template
from launchyard.llm.suffix_automaton import SuffixAutomaton
from launchyard.llm.words import LOWERCASE_TABLE, Words

# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in LOWERCASE_TABLE
)

_SCHEMA = (
    "doc_id bigint, n_words bigint, findings array<struct<label string, is_phrase boolean,"
    " first_word bigint, end_word bigint, template_first bigint, template_end bigint,"
    " coverage double>>"
)


class Span(NamedTuple):
    """A match or chain of matches: its ranges in the text and template, and matched word count."""

    first: int
    end: int
    template_first: int
    template_end: int
    covered: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_match: int = 4,
    max_gap: int = 12,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return one `(doc_id, n_words, findings)` row for each `(doc_id, text)` row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Every occurrence of a phrase is a finding. For other templates, matches of at least `min_match`
    words (or the whole template) are chained across gaps of up to `max_gap` words, and must cover
    `min_coverage` of the template. If such findings overlap, the one matching most words is kept.

    A finding contains its template's `label` and `is_phrase`, the word range from `first_word` to
    `end_word` (exclusive), the matched template range, and the fraction of the template covered.
    A null text has no words. Null and duplicate IDs pass through, other columns are ignored, and
    empty input produces empty output.
    """
    scanner = _LicenseScanner(templates, min_match, max_gap, min_coverage)

    def scan_batch(batch: pa.RecordBatch) -> tuple:
        words = Words(batch["text"], _NORMALIZATION_TABLE)
        return batch["doc_id"], words.counts, scanner.findings(words)

    return map_texts(select_texts(docs), scan_batch, _SCHEMA)


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[Template],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        words = Words(
            pa.array([template.text for template in templates], pa.string()),
            _NORMALIZATION_TABLE,
        )
        if not templates or not words.counts.all() or min_match < 2:
            raise ValueError(
                "Give templates that have words, and a min_match of 2 or more."
            )
        self._templates = templates
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._sizes = words.counts.tolist()
        self._needed = [
            size if template.is_phrase else min(size, min_match)
            for template, size in zip(templates, self._sizes)
        ]
        self._vocabulary, tokens = words.vocabulary
        self._automaton = SuffixAutomaton(
            tokens[start:end].tolist() for start, end in pairwise(words.offsets)
        )
        self._pairs = _bigram_keys(tokens)[words.fits(2)]
        self._lone_words = tokens[words.offsets[:-1][words.counts == 1]]

    def findings(self, words: Words) -> list[list[tuple]]:
        """Return each text's findings, sorted by start position."""
        phrases, notices = ([[] for _ in words.counts] for _ in range(2))
        for (text_idx, template_idx), matches in self._maximal_matches(words).items():
            if self._templates[template_idx].is_phrase:
                phrases[text_idx] += [(span, template_idx) for span in matches]
            else:
                min_covered = self._min_coverage * self._sizes[template_idx]
                chains = _chain_matches(matches, self._max_gap)
                notices[text_idx] += [
                    (span, template_idx)
                    for span in chains
                    if span.covered >= min_covered
                ]
        return [
            [
                self._finding(*match)
                for match in sorted(phrase_matches + self._apart(notice_matches))
            ]
            for phrase_matches, notice_matches in zip(phrases, notices)
        ]

    def _finding(self, span: Span, template_idx: int) -> tuple:
        template = self._templates[template_idx]
        return (
            template.label,
            template.is_phrase,
            *span[:4],
            span.covered / self._sizes[template_idx],
        )

    def _stretches(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield `(text index, start position, tokens)` for each run that could contain a match.

        A match cannot span a bigram that appears in no template, so the automaton can restart
        there and skip runs that are too short to contain a match.
        """
        tokens = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        continues_run = words.fits(2) & (tokens >= 0) & (np.roll(tokens, -1) >= 0)
        continues_run[continues_run] = is_in(
            _bigram_keys(tokens)[continues_run], self._pairs
        )
        candidates = np.flatnonzero(
            continues_run
            | np.roll(continues_run, 1)
            | np.isin(tokens, self._lone_words)
        )
        _, run_offsets = find_runs(np.cumsum(~continues_run[candidates - 1]))
        starts = candidates[run_offsets[:-1]]
        sizes = np.diff(run_offsets)
        text_indices = words.texts[starts]
        positions = starts - words.offsets[text_indices]
        for text_idx, position, start, size in np.column_stack(
            [text_indices, positions, starts, sizes]
        ).tolist():
            yield text_idx, position, tokens[start : start + size].tolist()

    def _maximal_matches(self, words: Words) -> dict[tuple[int, int], list[Span]]:
        """Return sufficiently long maximal matches per `(text, template)`, sorted by end."""
        automaton = self._automaton
        min_length = min(self._needed)
        longest_matches = defaultdict(dict)
        for text_idx, start, tokens in self._stretches(words):
            for end, match in enumerate(
                automaton.matching_statistics(tokens), start + 1
            ):
                for (template_idx, template_end), length in automaton.matches(
                    *match, min_length
                ).items():
                    if length >= self._needed[template_idx]:
                        span = Span(
                            end - length,
                            end,
                            template_end - length,
                            template_end,
                            length,
                        )
                        longest_matches[text_idx, template_idx][
                            span.first, span.template_first
                        ] = span
        return {
            key: sorted(spans.values(), key=lambda span: span.end)
            for key, spans in longest_matches.items()
        }

    def _apart(self, candidates: list[tuple[Span, int]]) -> list[tuple[Span, int]]:
        """Drop findings that overlap a better one, which happens with related licenses."""
        covered_positions, selected = set(), []
        for span, template_idx in sorted(
            candidates, key=lambda c: (-c[0].covered, self._sizes[c[1]], c)
        ):
            if covered_positions.isdisjoint(range(span.first, span.end)):
                covered_positions.update(range(span.first, span.end))
                selected.append((span, template_idx))
        return selected


def _bigram_keys(tokens: np.ndarray) -> np.ndarray:
    return tokens.astype(np.int64) << 32 | np.roll(tokens, -1)


def _chain_matches(matches: list[Span], max_gap: int) -> list[Span]:
    """For each match, return the chain ending with it that covers the most words."""
    chains: list[Span] = []
    for match in matches:
        best = match
        for previous in reversed(chains):
            gap = match.first - previous.end
            template_gap = match.template_first - previous.template_end
            if gap > max_gap:
                break
            added = match.covered + min(0, gap, template_gap)
            if (
                added > 0
                and template_gap <= max_gap
                and previous.covered + added > best.covered
            ):
                best = previous._replace(
                    end=match.end,
                    template_end=match.template_end,
                    covered=previous.covered + added,
                )
        chains.append(best)
    return chains
