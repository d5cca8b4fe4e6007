"""Encode texts as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 48

# Latin-1 letters, which Unicode normalization never combines with what follows, then optional ASCII punctuation.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*]*)")
# Byte-level vocabularies map bytes that are not printable in Latin-1 to code points starting at 256.
_BYTE_ALPHABET = {
    byte: 256 + index for index, byte in enumerate([*range(33), *range(127, 161), 173])
}
_PROBE_TEXT = "The  Élan of it's\tNAÏVE, straße?!\n12 x.\r\n the of  "


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordIdCache(dict):
    """Cache of packed token ids by word, for a byte-level tokenizer that ignores case and whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if not (match := _PLAIN_WORD.fullmatch(text)):
            ids = _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)
        elif (letters := match[1].lower()) != text:
            ids = self[letters.encode()] + self[match[2].encode()]
        else:
            byte_level_text = (
                text
                if text.isascii()
                else word.decode("latin-1").translate(_BYTE_ALPHABET)
            )
            ids = _pack_ids(
                [token.id for token in self._model.tokenize(byte_level_text)]
            )
        if len(self) >= MAX_REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries.
            for _ in range(len(self) // 4):
                self.popitem()
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def of_texts(self, texts: Sequence[str]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = word_lists.values.cast(pa.binary()).dictionary_encode()
        ids = pa.array(
            list(
                map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False))
            ),
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        ).to_pylist()


class TextEncoder:
    """A tokenizer that can be broadcast. Only the driver reads the vocabulary file.

    If a probe shows that the tokenizer ignores case and whitespace, a worker encodes each distinct word once, which
    is several times faster. Otherwise, it falls back to encoding full texts.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> _WordIdCache | None:
        cache = _WordIdCache(self._tokenizer)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        has_added_words = any(
            _PLAIN_WORD.fullmatch(f"a{token.content}") for token in added_tokens
        )
        return (
            cache
            if not has_added_words
            and cache.of_texts([_PROBE_TEXT]) == [self._encode_whole(_PROBE_TEXT)]
            else None
        )

    def _encode_whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        packed = (
            map(self._encode_whole, texts)
            if self._words is None
            else self._words.of_texts(texts)
        )
        return [np.frombuffer(ids, ID_TYPE) for ids in packed]
