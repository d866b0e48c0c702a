"""Encode batches of texts as serialised token ids using the `tokenizers` library."""

from __future__ import annotations

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from tokenizers import Tokenizer

from snapmart.llm.arrays import get_bytes_and_offsets, split_words
from snapmart.llm.word_cache import WordCache

_WORDS_PER_CALL = 2000

# Tokenizer steps that never merge or depend on text across a whitespace boundary.
_LOCAL_NORMALIZERS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents"}
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WHITESPACE_PRE_TOKENIZERS = {"Whitespace", "WhitespaceSplit", "BertPreTokenizer"}
_SPACE_FREE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


class IdEncoder:
    """Encoder whose tokenizer is read on the driver, broadcast and loaded once per worker.

    Ids are serialised as little-endian integers: 16-bit if they all fit, otherwise 32-bit.
    """

    def __init__(self, sc: SparkContext, tokenizer_path: str, end_id: int):
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        max_id = max(end_id, *tokenizer.get_vocab().values())
        self.id_type = "<u2" if max_id < 1 << 16 else "<u4"
        self._end = np.array([end_id], self.id_type).tobytes()
        self._by_word = _supports_per_word_encoding(json.loads(tokenizer.to_str()))
        self._tokenizer = sc.broadcast(tokenizer)
        self._cache = WordCache(sc)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's serialised ids, adding `end_id` but no other special tokens."""
        if not self._by_word:
            return [self._ids(text.as_py())[0].tobytes() + self._end for text in texts]
        words = split_words(texts)
        encoded = self._cache.values(words.distinct, self._encode_words)
        data, offsets = get_bytes_and_offsets(encoded.take(words.codes))
        return [
            data[start:end].tobytes() + self._end
            for start, end in pairwise(offsets[words.bounds])
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoded = []
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[batch_start : batch_start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids, word_ids = self._ids(batch)
            offsets = (
                np.searchsorted(word_ids, np.arange(len(batch) + 1)) * ids.itemsize
            )
            data = ids.tobytes()
            encoded += [data[start:end] for start, end in pairwise(offsets.tolist())]
        return pa.array(encoded, pa.binary())

    def _ids(self, text: str | list[str]) -> tuple[np.ndarray, list[int]]:
        """Return the token ids of a text or word list, and the word index of each token."""
        encoding = self._tokenizer.value.encode(
            text, is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type), encoding.word_ids


def _supports_per_word_encoding(config: dict) -> bool:
    """Check if per-word encoding always matches full-text encoding, so words can be cached."""

    def get_steps(component: dict | None, sequence_key: str) -> list[dict]:
        return component.get(sequence_key, [component]) if component else []

    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(
            step["type"] in _LOCAL_NORMALIZERS
            or step == _COLLAPSE_WHITESPACE_NORMALIZER
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and bool(pre_tokenizers)
        and (
            pre_tokenizers[0]["type"] in _WHITESPACE_PRE_TOKENIZERS
            or pre_tokenizers[0] == _SPACE_FREE_SPLIT
        )
        and all(step["type"] != "Metaspace" for step in pre_tokenizers)
        and not any(
            map(
                str.isspace,
                "".join(token["content"] for token in config["added_tokens"]),
            )
        )
        and not config["model"].get("dropout")
    )
