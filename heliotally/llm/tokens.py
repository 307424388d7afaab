"""Encode text as token ids using the ``tokenizers`` library."""

import os
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from heliotally.llm.arrays import lengths_to_offsets, concat_ranges, iter_slices

_PROBE = " Two  words,\tit's\n12 3 Größe "
_MAX_KNOWN_WORDS = 1_000_000
_WORDS_PER_CALL = 64
_WORD_END = "\n"
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_STOPS = ".,;:!?"
# Preferred batch size for encoding: each batch costs a full scan of the word cache.
ENCODE_BYTES = 8 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer, shipped to executors, and its end-of-document token id."""

    definition: str
    size: int
    end_id: int
    word_wise: bool

    @classmethod
    def load(
        cls, name: str, end_id: int, word_wise: bool = False, folder: str | None = None
    ) -> Self:
        """Read a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        Set ``word_wise`` if the tokenizer splits on whitespace and discards it. Each distinct word
        is then encoded once per task, which gives the same ids several times faster.
        """
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            "utf-8"
        )
        tokenizer = _tokenizer(definition)
        text_ids, word_ids = (
            _encode(tokenizer, pa.array(x))[0] for x in ([_PROBE], _PROBE.split())
        )
        if word_wise and not np.array_equal(text_ids, word_ids):
            raise ValueError(
                f"{name} encodes white space, so it cannot be applied word by word"
            )
        size = max(end_id, *tokenizer.get_vocab().values()) + 1
        return cls(definition, size, end_id, word_wise)

    @property
    def dtype(self) -> np.dtype:
        """Little-endian uint16 if every token id fits in it, otherwise uint32."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")


def encodable_text() -> Column:
    """Sanitize ``text`` for encoding: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


class Encoder:
    """A per-task tokenizer with a bounded cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._tokenizer = _tokenizer(vocabulary.definition)
        if vocabulary.word_wise:
            self._plain_words = _PlainWordEncoder(self._tokenizer)
            self._tokenizer.add_tokens([AddedToken(_WORD_END, normalized=False)])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text counts."""
        if self._vocabulary.word_wise:
            ids, counts = self._encode_words(texts)
        else:
            ids, counts = _encode(self._tokenizer, texts)
        ids = np.insert(ids, np.cumsum(counts), self._vocabulary.end_id)
        return ids.astype(self._vocabulary.dtype), counts + 1

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        cache_indices = self._look_up(words.dictionary)[words.indices.to_numpy()]
        starts = self._offsets[cache_indices]
        counts = self._offsets[cache_indices + 1] - starts
        counts_per_text = np.diff(
            lengths_to_offsets(counts)[word_lists.offsets.to_numpy()]
        )
        return self._ids[concat_ranges(starts, counts)], counts_per_text

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._words) > _MAX_KNOWN_WORDS:
            self._forget()
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(matches >= 0)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = self._plain_words.accepts(words.take(misses))
        groups = (misses[is_plain], self._plain_words.encode), (
            misses[~is_plain],
            self._encode_joined,
        )
        for indices, encode in groups:
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            ids, ends = encode(words.take(indices).to_numpy(zero_copy_only=False))
            self._words = pa.concat_arrays([self._words, words.take(indices)])
            self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
            self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _encode_joined(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the end offset of each word.

        The library's per-text overhead exceeds its per-word cost, so words are joined into
        batches, each word followed by a separator token that no word can contain.
        """
        groups = batched(words, _WORDS_PER_CALL)
        texts = pa.array(
            (_WORD_END.join(group) + _WORD_END for group in groups), pa.string()
        )
        ids, _ = _encode(self._tokenizer, texts)
        separator_indices = np.flatnonzero(
            ids == self._tokenizer.token_to_id(_WORD_END)
        )
        return np.delete(ids, separator_indices), separator_indices - np.arange(
            len(words)
        )


class _PlainWordEncoder:
    """Fast path for words of Latin letters with at most one trailing punctuation mark.

    Normalization and pre-tokenization cost more than the model's merges. On these words they
    usually act per character, so their output is precomputed and the model is called directly.
    The fast path is disabled if a probe covering all letters disagrees with the full tokenizer,
    or if an added token could occur inside such a word.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        def encode_text(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        def preprocess(text: str) -> str:
            normalizer = tokenizer.normalizer
            pre_tokenizer = tokenizer.pre_tokenizer
            text = text if normalizer is None else normalizer.normalize_str(text)
            return "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))

        self._model = tokenizer.model
        self._letters = {ord(letter): preprocess(letter) for letter in _LETTERS}
        self._stops = {punct: encode_text(punct) for punct in ("", *_STOPS)}
        probes = [
            _LETTERS,
            *(letter + punct for letter in _LETTERS for punct in self._stops),
        ]
        probes += map("".join, batched(_LETTERS, 5))
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._is_exact = self.encode(probes)[0].tolist() == encode_text(
            " ".join(probes)
        ) and not any(
            re.fullmatch(f"[{_LETTERS}{_STOPS}]+", token) for token in added_tokens
        )

    def accepts(self, words: pa.Array) -> np.ndarray:
        is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_STOPS}]?$")
        return is_plain.to_numpy(zero_copy_only=False) & self._is_exact

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the end offset of each word."""
        ids, ends, tokenize = [], [], self._model.tokenize
        for word in words:
            stem = word.rstrip(_STOPS)
            ids += [token.id for token in tokenize(stem.translate(self._letters))]
            ids += self._stops[word[len(stem) :]]
            ends.append(len(ids))
        return np.array(ids, np.uint32), np.array(ends, np.int64)


def _tokenizer(definition: str) -> Tokenizer:
    # Avoid oversubscribing the CPU: Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids, counts = [np.empty(0, np.uint32)], []
    for chunk in iter_slices(texts, 4096):
        encodings = tokenizer.encode_batch_fast(
            texts[chunk].to_pylist(), add_special_tokens=False
        )
        id_lists = [encoding.ids for encoding in encodings]
        ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        counts += map(len, id_lists)
    return np.concatenate(ids), np.array(counts, np.int64)
