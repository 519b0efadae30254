"""Vectorized tokenization and shingling of text batches, without creating a Python object per word."""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa

from probelake.llm.arrays import (
    lengths_to_offsets,
    pack_leading_bytes,
    mix64,
    multipliers,
    concat_ranges,
)

# Word separator sets: ASCII whitespace, or every non-alphanumeric ASCII byte.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class Words:
    """A batch of UTF-8 texts tokenized into words, with A-Z lowercased.

    ``data`` holds the concatenated texts with every separator replaced by a space. Word ``w`` is
    ``data[starts[w]:ends[w]]``. Text ``t`` starts at byte offset ``origins[t]`` and spans word
    indices ``bounds[t]`` to ``bounds[t + 1]``.
    """

    def __init__(self, texts: list[bytes], separators: bytes = WHITE_SPACE):
        source_bytes = ascii_uppercase.encode() + separators
        translation_table = bytes.maketrans(
            source_bytes, ascii_lowercase.encode().ljust(len(source_bytes))
        )
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self.data, np.uint8) != ord(" ")
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges.reshape(-1, 2).T.copy()
        self.origins = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across processes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            pack_leading_bytes(self.data, self.starts, lengths) + mix64(lengths)
        )
        long_idx = np.flatnonzero(lengths > 8)
        tail_blocks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_blocks)
        offset = 8 * concat_ranges(1, tail_blocks)
        tail = pack_leading_bytes(
            self.data, self.starts[word_idx] + offset, lengths[word_idx] - offset
        )
        hashes[long_idx] = mix64(
            hashes[long_idx]
            + np.add.reduceat(
                mix64(tail + mix64(-offset)), lengths_to_offsets(tail_blocks)[:-1]
            )
        )
        return hashes

    def codes(self) -> np.ndarray:
        """Return a 1-based dictionary code per word. Within this batch, codes match exactly when words do."""
        offsets = np.append(self._edges, len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return _dictionary_encode(words_and_gaps)[::2] + 1


class Shingles:
    """Word n-grams of length ``size``. A text with at least one but fewer than ``size`` words yields one shingle.

    Text ``t`` has ``counts[t]`` shingles, at indices ``bounds[t]`` to ``bounds[t + 1]``.
    """

    def __init__(self, words: Words, size: int):
        self.words = words
        self.size = size
        self.counts = np.maximum(words.counts - (size - 1), np.minimum(words.counts, 1))
        self.bounds = lengths_to_offsets(self.counts)

    def hashes(self) -> np.ndarray:
        """Hash each shingle as the sum of its word hashes weighted by `multipliers`."""
        hashes = np.zeros(self.bounds[-1], np.uint64)
        for weight, word_hashes in zip(
            multipliers(self.size), self._by_place(self.words.hashes())
        ):
            hashes += weight * word_hashes
        return hashes

    def codes(self) -> np.ndarray:
        """Return a 0-based dictionary code per shingle. Within this batch, codes match exactly when shingles do."""
        word_codes = self.words.codes()
        codes = np.zeros(self.bounds[-1], np.int64)
        for position_codes in self._by_place(word_codes):
            codes = _dictionary_encode(pa.array(codes << 32 | position_codes))
        return codes

    def _by_place(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per word position with every shingle's value there, zero-padded past the end of a text."""
        padding = self.size - 1
        padded = np.insert(values, np.repeat(self.words.bounds[1:], padding), 0)
        shingle_starts = concat_ranges(
            self.words.bounds[:-1] + padding * np.arange(len(self.counts)), self.counts
        )
        return (padded[position:][shingle_starts] for position in range(self.size))


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
