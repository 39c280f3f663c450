"""Small synthetic test corpora, including deliberate edge cases."""

import random
import re

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "Two words",
    " two \n WORDS\t",
    "ÉCOLE İstanbul ǅ Straße",
    "école i̇stanbul ǆ strasse",
    "no break wide space line end next\u0085line unit\x1fseparator",
    "nul\x00byte 星🚀 ﻿ #*$%&|<> <|endoftext|> it's    we'll\n\n\n  end ",
    "same line\nsame line\n\n \n \nsame line\r\nother\nsame line",
    "a " * 40,
    "x" * 30_000,
]

# Column names that the operators use internally or that need quoting.
CLASHING_NAMES = (
    "carried key size row rank draw count copies label kept version content length shard SLOT"
    " place fraction candidates scanned path _slice _salt a.b"
).split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_prose(rng, num_words, prefix="w"):
    """Generate random sentences with a Zipf-like word frequency distribution."""
    tokens, starts_sentence = [], True
    for _ in range(num_words):
        word = prefix + "".join(
            "abcdefghij"[int(d)] for d in str(int(5000 ** rng.random()))
        )
        ends_sentence = rng.random() < 0.1
        tokens.append((word.title() if starts_sentence else word) + "." * ends_sentence)
        starts_sentence = ends_sentence
    return " ".join(tokens)


def apply_random_edits(rng, text, num_edits):
    tokens = words(text)
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"new{rng.getrandbits(32)}"
    return " ".join(tokens)


def generate_edge_case_corpus(seed=0):
    """Generate texts with exact and near duplicates, shared passages, a long text and edge cases."""
    rng = random.Random(seed)
    originals = [generate_prose(rng, rng.randint(1, 300)) for _ in range(80)]
    base_text = generate_prose(rng, 200)
    passage = generate_prose(rng, 60)
    texts = [
        *originals,
        *originals[:10],
        *[originals[0]] * 15,
        *(apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(30)),
        *(
            f"{generate_prose(rng, rng.randint(0, 20))}\n{passage} {generate_prose(rng, 5)}"
            for _ in range(20)
        ),
        generate_prose(rng, 20_000) + " " + passage,
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


def make_document_rows(texts):
    """Build `DOCUMENT_SCHEMA` rows with IDs from -3, some nulls, and half the rows in one source."""
    sources = ["hot", "b", "hot", "É", "hot", None, "hot", "Z"]
    return [
        (
            n - 3,
            text,
            None if n % 9 == 0 else "en",
            sources[n % 8],
            text and len(text) or None,
        )
        for n, text in enumerate(texts)
    ]
