"""Synthetic labelled findings to train on until a team has reviewed findings of its own.

No value is real: they are random strings in public key formats, and common false positives.
"""

from __future__ import annotations

import string
import uuid
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from launchyard.llm.secret_candidates import (
    DICTIONARY,
    HARMLESS_PATHS,
    KEY_PREFIXES,
    SECRET_PATHS,
    Finding,
    extract_finding,
)

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits

# Variable names for secrets, and for values that look equally random but are harmless.
_SECRET_NAMES = (
    "password pwd DB_PASSWORD secret client_secret token authToken api_key".split()
)
_HARMLESS_NAMES = (
    "commit sha256 md5 checksum etag request_id trace_id public_key revision".split()
)
# Credential names that share the "id" suffix with harmless names.
_KEY_ID_NAMES = "aws_access_key_id AWS_ACCESS_KEY_ID accessKeyId key_id".split()
_ASSIGNMENT_TEMPLATES = ("{}={}", '{} = "{}"', "{}: {}", '"{}": "{}",', "{}='{}'")


def generate_synthetic_findings(
    spark: SparkSession, count: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of `(value, before, after, path, is_secret)`, half of them secrets."""
    generator = _FindingGenerator(seed)
    labels = [i % 2 == 0 for i in range(count)]
    rows = [
        generator.finding(label)._asdict() | {"is_secret": label} for label in labels
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _FindingGenerator:
    def __init__(self, seed: int):
        self._random = Random(seed)
        self._pick = self._random.choice

    def finding(self, is_secret: bool) -> Finding:
        template, value = self._secret() if is_secret else self._look_alike()
        prefix, suffix = template.split("{}")
        before = f"{self._prose()} {prefix}"
        # Keep the path a weak signal, since real secrets also leak into tests.
        use_secret_path = is_secret == (self._random.random() < 0.7)
        directory = self._pick(
            (SECRET_PATHS if use_secret_path else HARMLESS_PATHS).split()
        )
        path = self._pick(
            ["", self._pick(DICTIONARY), f"{directory}/{self._pick(DICTIONARY)}"]
        )
        text = f"{before}{value}{suffix} {self._prose()}"
        return extract_finding(text, len(before), len(before) + len(value), path)

    def _secret(self) -> tuple[str, str]:
        secret_fmt = self._assignment(_SECRET_NAMES)
        key_fmt = self._pick(["{}", "{}", secret_fmt])
        key_id_fmt = self._pick([key_fmt, key_fmt, self._assignment(_KEY_ID_NAMES)])
        pem_fmt = "PRIVATE KEY-----\n{}\n-----END PRIVATE KEY"
        return self._pick(
            [
                (key_fmt, self._pick(KEY_PREFIXES) + self._noise(_BASE62, 20, 60)),
                (
                    key_id_fmt,
                    self._pick(KEY_PREFIXES[:2]) + self._noise(_BASE62[26:], 16, 16),
                ),
                # Oversample letter-only keys, which are otherwise too rare for a model to learn.
                (
                    key_id_fmt,
                    self._pick(KEY_PREFIXES[:2]) + self._noise(_BASE62[26:52], 16, 16),
                ),
                (secret_fmt, self._noise(_HEX, 12, 24)),
                (secret_fmt, self._digest()),
                (secret_fmt, self._noise(_BASE62 + "+/", 16, 64)),
                (secret_fmt, self._noise(_BASE62 + "!#$%&*?", 8, 24)),
                ("Authorization: Bearer {}", self._noise(_BASE62 + "_-", 24, 120)),
                ("db://admin:{}@host/data", self._noise(_BASE62, 8, 24)),
                (pem_fmt, self._noise(_BASE62 + "+/", 64, 400)),
            ]
        )

    def _look_alike(self) -> tuple[str, str]:
        secret_fmt = self._assignment(_SECRET_NAMES)
        field_fmt = self._assignment(_HARMLESS_NAMES)
        harmless_fmt = self._pick(
            ["{}", field_fmt, self._pick(_HARMLESS_NAMES) + " {}"]
        )
        words = self._random.sample(DICTIONARY, self._random.randint(2, 5))
        mixed_words = [self._pick([word, self._word()]) for word in words * 2]
        filler = self._pick("xX*0.") * self._random.randint(8, 32)
        return self._pick(
            [
                (harmless_fmt, self._digest()),
                (harmless_fmt, self._digest()),
                (harmless_fmt, str(uuid.UUID(int=self._random.getrandbits(128)))),
                (
                    self._pick([field_fmt, "data:image/png;base64,{}"]),
                    self._noise(_BASE62, 40, 400),
                ),
                (harmless_fmt, self._pick("_-/").join(mixed_words)),
                (harmless_fmt, "".join(map(str.title, mixed_words))),
                (
                    secret_fmt,
                    self._pick(["%s", "<%s>", "${%s}", "%s()"])
                    % self._identifier(words),
                ),
                (
                    secret_fmt,
                    self._pick([filler, "1234567890", "abcdef123456", *DICTIONARY[:9]]),
                ),
                (self._pick(["{}", secret_fmt]), self._pick(KEY_PREFIXES) + filler),
            ]
        )

    def _assignment(self, names: list[str]) -> str:
        return self._pick(_ASSIGNMENT_TEMPLATES).format(self._pick(names), "{}")

    def _identifier(self, words: list[str]) -> str:
        return self._pick([str.lower, str.upper])(
            self._pick(["_", "-", ".", ""]).join(words)
        )

    def _noise(self, alphabet: str, min_len: int, max_len: int) -> str:
        return "".join(
            self._random.choices(alphabet, k=self._random.randint(min_len, max_len))
        )

    def _digest(self) -> str:
        length = self._pick([32, 40, 64])
        return self._noise(_HEX, length, length)

    def _word(self) -> str:
        return self._noise(string.ascii_lowercase, 2, 9)

    def _prose(self) -> str:
        return " ".join(self._word() for _ in range(self._random.randint(0, 4)))
