"""Batch text encoding with a `tokenizers` tokenizer, faster than one call per text.

That library spends most of its time on normalisation and pre-tokenization rather than in the
model. Two fast paths avoid this overhead. Each is enabled only if it reproduces the tokenizer's
own ids on a probe input.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskmatch.llm import arrays
from riskmatch.llm.texts import decode_utf8, split_words
from riskmatch.llm.word_cache import ID_DTYPE, WordCache

_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = ".,!?;:"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]?)")

_WHITE_SPACE_PROBE = " One, two\tthree\n\nfour's  5 six. "
_PLAIN_PROBE = [
    _LETTERS,
    _LETTERS[::-1],
    *(f"aMixedWord{mark}" for mark in _PUNCTUATION),
]


class TextEncoder:
    """Encodes texts to token ids, word by word through a cache if the tokenizer drops whitespace.

    If the tokenizer also normalises Latin letters independently and does not split between them,
    words made of those letters and an optional trailing punctuation mark go directly to the model.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._model = tokenizer.model
        self._forms = {ord(letter): self._form(letter) for letter in _LETTERS}
        self._marks = {mark: self._encode(mark) for mark in ["", *_PUNCTUATION]}

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        use_fast_path = not any(
            set(token) <= set(_LETTERS + _PUNCTUATION) for token in added_tokens
        ) and all(
            self._encode_word(word) == self._encode(word) for word in _PLAIN_PROBE
        )
        encode = self._encode_word if use_fast_path else self._encode
        per_word_ids = b"".join(map(encode, _WHITE_SPACE_PROBE.split()))
        self._cache = None
        if per_word_ids == self._encode(_WHITE_SPACE_PROBE):
            self._cache = WordCache(lambda words: list(map(encode, words)))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""
        if self._cache:
            return self._cache.ids(split_words(texts))
        data, offsets = arrays.buffers(
            pa.array(list(map(self._encode, decode_utf8(texts))))
        )
        return data.view(ID_DTYPE), offsets // ID_DTYPE.itemsize

    def _encode(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _encode_word(self, word: str) -> bytes:
        if not (match := _PLAIN_WORD_PATTERN.fullmatch(word)):
            return self._encode(word)
        tokens = self._model.tokenize(match[1].translate(self._forms))
        return (
            array("I", [token.id for token in tokens]).tobytes() + self._marks[match[2]]
        )

    def _form(self, letter: str) -> str:
        """Return the letter after normalisation and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        parts = (
            pre_tokenizer.pre_tokenize_str(letter)
            if pre_tokenizer
            else [(letter, None)]
        )
        return "".join(part for part, _ in parts)
