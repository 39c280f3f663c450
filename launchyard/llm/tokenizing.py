"""Text tokenization with a per-worker cache of encoded words."""

from __future__ import annotations

import os
import string
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from launchyard.llm.arrays import sizes_to_offsets, pack, unpack
from launchyard.llm.words import is_space

TOKEN_TYPE = np.dtype("<u4")

_DEFAULT_FILE = "byte_bpe_50k.json"
# Word cache capacity, beyond which the least recently used words are evicted.
_REMEMBERED_WORDS = 400_000
_WORDS_PER_CALL = 1_000
# In UTF-8, all non-ASCII whitespace starts with one of these lead bytes.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_LETTERS = tuple(string.ascii_letters.encode())
_CLOSING_MARKS = tuple(b".,;:!?)")


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, by default the byte-level one in `TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)).read_text(
        "utf-8"
    )


class Encoder:
    """A caching encoder that produces the same ids as the tokenizer, with no special tokens added.

    A byte-level tokenizer never merges across the start of a word's leading space, so texts are
    split there and only uncached words are encoded. Texts that contain a special token, and all
    texts under other tokenizers, are encoded without splitting.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # A byte-level token has one character for each byte.
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. A null text has no tokens."""
        texts = texts.fill_null("")
        if not self._by_word:
            return unpack(self._whole(texts), TOKEN_TYPE)
        has_special = pa.repeat(False, len(texts))
        for special_token in self._specials:
            has_special = pc.or_(has_special, pc.match_substring(texts, special_token))
        ids = self._word_by_word(pc.if_else(has_special, "", texts))
        fallback_ids = self._whole(texts.filter(has_special))
        return unpack(pc.replace_with_mask(ids, has_special, fallback_ids), TOKEN_TYPE)

    def _whole(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [np.array(enc.ids, TOKEN_TYPE).tobytes() for enc in encodings], pa.binary()
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = unpack(texts, np.uint8)
        boundaries = _safe_token_boundaries(data, text_offsets)
        words = pack(data, boundaries).dictionary_encode()
        ids, offsets = unpack(
            self._recall(words.dictionary).take(words.indices), TOKEN_TYPE
        )
        return pack(ids, offsets[np.searchsorted(boundaries, text_offsets)])

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of distinct words, encoding cache misses and updating the cache."""
        input_index = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_index = np.full(len(words), -1)
        cache_index[input_index[input_index >= 0]] = np.flatnonzero(input_index >= 0)
        misses = words.filter(cache_index < 0)
        cache_index[cache_index < 0] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, self._encode_words(misses)]).take(
            cache_index
        )
        retained_index = np.flatnonzero(input_index < 0)[
            : max(0, _REMEMBERED_WORDS - len(words))
        ]
        self._words = pa.concat_arrays([words, self._words.take(retained_index)])
        self._ids = pa.concat_arrays([ids, self._ids.take(retained_index)])
        return ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = [
            strings[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.fromiter(
            chain.from_iterable(encode([batch])[0].ids for batch in batches), TOKEN_TYPE
        )
        token_starts = sizes_to_offsets(self._token_bytes[ids])
        return pack(ids, np.searchsorted(token_starts, unpack(words, np.uint8)[1]))


def _safe_token_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where a byte-level tokenizer starts a new token regardless of context.

    These are text boundaries, whitespace after a visible character, a space before a visible
    character, and trailing punctuation after a letter.
    """
    spaces = np.flatnonzero(is_space(data))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    before = data[spaces - 1]
    after = data.take(spaces + 1, mode="clip")
    after_visible = (before > 0x20) & (before < 0x7F)
    before_visible = (
        (after > 0x20) & ~np.isin(after, _WIDE_SPACE_LEADS) & ~is_boundary[spaces + 1]
    )
    is_boundary[spaces[after_visible | (before_visible & (data[spaces] == 0x20))]] = (
        True
    )
    punctuation = spaces[np.isin(before, _CLOSING_MARKS) & (spaces > 1)] - 1
    is_boundary[punctuation[np.isin(data[punctuation - 1], _LETTERS)]] = True
    return np.flatnonzero(is_boundary)
