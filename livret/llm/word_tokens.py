"""Token ids of whole texts, with each distinct word encoded once where that is possible.

A word-level BPE tokenizer drops white space and never merges across it, so a text's ids
are those of its words in a row.  Most words repeat; a worker keeps the ids of the
words it has seen and only sends new ones through the tokenizer.  Texts go whole
through any other tokenizer.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from livret.llm.words import span_codes, word_spans

#: A worker forgets its words beyond this number, which bounds its memory to some 100 MB.
MAX_WORDS = 3_000_000
#: How a tokenizer cuts words that can be encoded one by one; it must ignore case and drop the rest.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def encodes_words(tokenizer_path: str) -> bool:
    """Whether the ids of a text are those of its lower-case words."""
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = json.load(file)
    lowered = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
    cut = ((spec["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[0]
    return lowered and (cut.get("pattern"), cut.get("behavior"), cut.get("invert")) == ({"Regex": WORD_PATTERN}, "Removed", True)


class WordEncoder:
    def __init__(self, tokenizer_path: str, max_words: int = MAX_WORDS):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._by_word = encodes_words(tokenizer_path)
        self.max_words = max_words
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has; a null text has none."""
        texts = pc.fill_null(texts, "")
        if not self._by_word:
            ids = [np.array(self._tokenizer.encode(t, add_special_tokens=False).ids, np.uint32) for t in texts.to_pylist()]
            return np.concatenate([np.zeros(0, np.uint32), *ids]), np.array([len(i) for i in ids], np.int64)
        # Ids ignore case, but the names of special tokens do not.
        if not pc.any(pc.match_substring(texts, "<|"), min_count=0).as_py():
            texts = pc.ascii_lower(texts)
        # A letter and the punctuation after it are separate words to the tokenizer.
        parted = pc.replace_substring_regex(texts, r"([a-zA-Z])([.,;:!?])", r"\1 \2")
        data, begins, ends, counts = word_spans(parted)
        codes = span_codes(data, begins, ends)
        order = np.argsort(codes)
        new = np.diff(codes[order], prepend=~codes[order[:1]]) != 0
        first, at = order[new], np.empty(len(codes), np.int64)
        at[order] = np.cumsum(new) - 1
        at = self._find(codes[first], lambda i: data[begins[first[i]]:ends[first[i]]].tobytes().decode())[at]
        sizes = self._sizes[at]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        take = np.repeat(self._starts[at] - stops[:-1], sizes) + np.arange(stops[-1])
        return self._ids[take], np.diff(stops[np.concatenate([[0], np.cumsum(counts)])])

    def _forget(self) -> None:
        # Words are known by a 64-bit hash, sorted; at this number no two share one.
        self._hashes, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._starts = self._sizes = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _find(self, hashes: np.ndarray, spell: Callable[[int], str]) -> np.ndarray:
        """The number of each distinct word, under which its ids are kept.

        ``hashes`` are sorted; ``spell`` gives the word at a place among them.
        """
        if len(self._hashes) + len(hashes) > self.max_words:
            self._forget()
        at = np.searchsorted(self._hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self._hashes)
        new[inside] = self._hashes[at[inside]] != hashes[inside]
        if new.any():
            missing = np.flatnonzero(new)
            encoding = self._tokenizer.encode([spell(i) for i in missing.tolist()], is_pretokenized=True,
                                              add_special_tokens=False)
            sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(missing))
            numbers = np.arange(len(missing)) + len(self._sizes)
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(sizes) - sizes])
            self._sizes = np.concatenate([self._sizes, sizes])
            self._ids = np.concatenate([self._ids, np.array(encoding.ids, np.uint32)])
            self._hashes = np.insert(self._hashes, at[missing], hashes[missing])
            self._numbers = np.insert(self._numbers, at[missing], numbers)
            at = np.searchsorted(self._hashes, hashes)
        return self._numbers[at]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """The worker's encoder, kept from task to task."""
    return WordEncoder(tokenizer_path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
