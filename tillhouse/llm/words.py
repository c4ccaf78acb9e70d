"""Vectorised word tokenization and per-word caching for batches of texts within a task."""

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    from_byte_buffer,
    run_offsets,
    mix64,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_MARK = 255


class TokenizedTexts:
    """The lowercased words of a batch of texts, stored as ranges into a single array of code points.

    `classify_char` maps each character to an integer class, with 0 for separators. A word is a run of one class, and
    combining marks inherit the class of the preceding character. The texts are concatenated, each followed by a space.
    """

    def __init__(self, texts: pa.Array, classify_char: Callable[[str], int]):
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            " ".join([*strings, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        char_classes = np.zeros(code_points.max() + 1, np.uint8)
        lowercase_map = np.zeros(code_points.max() + 1, np.uint32)
        char_classes[code_points] = 1
        for code_point in np.flatnonzero(char_classes):
            char = chr(code_point)
            char_classes[code_point] = classify_char(
                char
            ) or _MARK * unicodedata.category(char).startswith("M")
            lowercase_map[code_point] = ord(char.lower()[0])
        char_classes = char_classes[code_points]
        if (is_mark := char_classes == _MARK).any():
            char_classes = char_classes[
                np.maximum.accumulate(
                    np.where(is_mark, -1, np.arange(len(char_classes)))
                )
            ]

        runs = run_offsets(char_classes)
        is_word = char_classes[runs[:-1]] > 0
        self.points = lowercase_map[code_points] * (char_classes > 0)
        self.starts = runs[:-1][is_word]
        self.ends = runs[1:][is_word]
        self.kinds = char_classes[self.starts]
        self.text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in strings])
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def hashes(self, *prefix_lengths: int) -> list[np.ndarray]:
        """Return an array of 64-bit word hashes, followed by an array of prefix hashes for each given length."""
        powers = np.full(len(self.points), _HASH_BASE, np.uint64).cumprod()
        prefix_sums = np.zeros(len(self.points) + 1, np.uint64)
        np.cumsum(self.points * powers, out=prefix_sums[1:])
        # A word's polynomial hash is scaled by the power at its start offset; the modular inverse cancels that.
        inverse_powers = powers[::-1][self.starts] * np.uint64(
            pow(_HASH_BASE, -len(powers), 2**64)
        )
        ends = [
            self.ends,
            *(np.minimum(self.ends, self.starts + length) for length in prefix_lengths),
        ]
        start_sums = prefix_sums[self.starts]
        return [mix64((prefix_sums[end] - start_sums) * inverse_powers) for end in ends]


class WordMemo:
    """Memoise an expensive per-word function, so that each distinct word is computed only once per task.

    `compute` maps a list of words to an Arrow array of values. The cache is cleared once its words exceed
    `capacity` bytes.
    """

    _WORDS_PER_CALL = 10_000

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity: int = 16 << 20
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.string())
        self._values = compute([])

    def look_up(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the value of every word in order, and each text's offsets into those values.

        `data` and `offsets` are as returned by `to_byte_buffer`. A word starts at the beginning of each text and at
        each byte flagged in `is_word_start`.
        """
        starts = np.append(is_word_start, True)
        starts[offsets] = True
        starts = np.flatnonzero(starts)
        words = from_byte_buffer(data, starts, pa.string()).dictionary_encode()
        cache_indices = self._learn(words.dictionary)
        return self._values.take(
            cache_indices[words.indices.to_numpy()]
        ), np.searchsorted(starts, offsets)

    def _learn(self, unique_words: pa.Array) -> np.ndarray:
        if self._words.nbytes > self._capacity:
            self._words, self._values = self._words[:0], self._values[:0]
        cache_indices = (
            pc.index_in(unique_words, self._words).fill_null(-1).to_numpy().copy()
        )
        misses = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        pa.default_memory_pool().release_unused()
        batch_starts = range(0, len(misses), self._WORDS_PER_CALL)
        computed = [
            self._compute(misses[start : start + self._WORDS_PER_CALL].to_pylist())
            for start in batch_starts
        ]
        self._words, self._values = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._values, *computed])
        return cache_indices
