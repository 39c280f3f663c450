"""Tests for the license scanner and its suffix automaton against a naive search."""

import re

from hypothesis import given
from hypothesis import strategies as st

from launchyard.llm import jobs
from launchyard.llm.license_texts import NOTICES, PHRASES, Template
from launchyard.llm.licenses import scan_licenses
from launchyard.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import lower
from tests.support.compare import assert_rows

TOKENS = st.lists(st.integers(0, 3), max_size=12)


@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_automaton_finds_longest_common_suffixes(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        expected = {
            (seq_index, seq_end): size
            for seq_index, tokens in enumerate(sequences)
            for seq_end in range(len(tokens) + 1)
            for size in range(1, min(end, seq_end) + 1)
            if tokens[seq_end - size : seq_end] == text[end - size : end]
        }
        assert length == max(expected.values(), default=0)
        assert automaton.matches(state, length, 1) == expected


def reference_phrase_matches(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    matches = [
        (pos, phrase.label)
        for phrase in PHRASES
        for pos in range(len(words))
        if words[pos : pos + len(phrase.text.split())] == phrase.text.split()
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    position_range = min(positions, default=None), max(positions, default=None)
    return doc_id, len(words), len(matches), *position_range, labels


def test_finds_phrases_at_any_position(spark, corpus):
    data_dir, rows = corpus
    findings_df = jobs.license_findings(spark, data_dir)
    expected = [reference_phrase_matches(row["doc_id"], row["text"]) for row in rows]
    assert_rows(findings_df.select(findings_df.columns[:6]), expected)
    missing_labels_expr = (
        "array_except(split(base_labels, ','), split(labels || ',', ','))"
    )
    assert findings_df.where(
        f"size({missing_labels_expr}) > 0 OR score NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_finds_phrases_at_boundaries_inside_notices_and_across_punctuation(
    spark, write_table
):
    texts = [
        "cc",
        "by",
        "CC_BY cc cc\nby",
        "all rights",
        "reserved",
        "all rights réserved cc",
    ]
    texts += [template.text for template in NOTICES] + [
        "general public general public LICENSE."
    ]
    findings_df = jobs.license_findings(
        spark, write_table([row for row in enumerate(texts)] * 3)
    )
    expected = [reference_phrase_matches(*row) for row in enumerate(texts)] * 3
    assert_rows(findings_df.select(findings_df.columns[:6]), expected)


def get_notice_findings(scanned_df):
    return scanned_df.selectExpr("doc_id", "inline(findings)").where("NOT is_phrase")


def test_each_notice_matches_only_its_own_label(documents):
    docs_df = documents(
        (n, f"Some words. {t.text} More words.") for n, t in enumerate(NOTICES)
    )
    findings_df = get_notice_findings(scan_licenses(docs_df)).select(
        "doc_id", "label", "first_word", "coverage"
    )
    assert_rows(
        findings_df, [(n, template.label, 2, 1.0) for n, template in enumerate(NOTICES)]
    )


def test_chains_matches_across_edits_but_not_reordering_or_large_gaps(documents):
    parts = [
        " ".join(f"t{n}" for n in range(start, start + 10)) for start in (0, 10, 20)
    ]
    full_text = " ".join(parts)
    rows = [
        (
            1,
            f"x {parts[0]} a name put in {parts[1].replace('t15', 'other')} {parts[2]}",
        ),
        (2, " ".join(reversed(parts))),
        (3, (" filler" * 30 + " ").join(parts)),
        (None, f"{full_text} {full_text} solo"),
    ]
    scanned_df = scan_licenses(
        documents(rows), [Template("mine", full_text), Template("one", "solo")]
    )
    assert_rows(
        get_notice_findings(scanned_df).drop("is_phrase"),
        [
            (1, "mine", 1, 35, 0, 30, 29 / 30),
            (None, "mine", 0, 30, 0, 30, 1.0),
            (None, "mine", 30, 60, 0, 30, 1.0),
            (None, "one", 60, 61, 0, 1, 1.0),
        ],
    )


def test_handles_empty_input_and_null_text(documents):
    assert scan_licenses(documents([])).count() == 0
    assert scan_licenses(documents([(1, None)])).collect() == [(1, 0, [])]
