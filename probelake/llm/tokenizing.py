"""Batch tokenization using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats, so texts are split at boundaries that no token can span, and
each worker stores the token ids of recent fragments in a fixed-size cache. Only cache misses reach
the tokenizer, and plain words among them are passed directly to its underlying model.
"""

import os
import re
from array import array
from collections.abc import Callable, Iterable
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from probelake.llm.arrays import (
    lengths_to_offsets,
    pack_leading_bytes,
    mix64,
    concat_ranges,
)

ID_TYPE = np.dtype("<u4")

# Fragment cache limits: slot count, and max bytes and token ids per slot. Uses 23 MB per Python worker.
_SLOTS, _SLOT_BYTES, _SLOT_IDS = 500_009, 15, 7

_LATIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x180)))
)

# Covers edge cases for every type of fragment boundary.
_VALIDATION_TEXT = (
    "It's  a\n\nb, e.g. I'll go.\nNow\n x \n y,z ...and,\"so\".\n\n  12,345.6 É"
    " e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}a \N{NO-BREAK SPACE}b ΟΔΟΣ.Σ 你好, 世界 !\n'd"
    " Straße ÆON camelCase señor"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer for use in Spark tasks. It does not truncate, pad or add special tokens.

    The file is read once on the driver and broadcast. Fragment splitting is disabled if it
    changes how the tokenizer encodes a validation text.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        validation_text = " ".join(
            [
                _VALIDATION_TEXT,
                *(
                    token.content + " a"
                    for token in tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        fragments = _split_fragments([validation_text.encode()], cut_words=True)[
            0
        ].to_pylist()
        expected_ids = tokenizer.encode(validation_text, add_special_tokens=False).ids
        char_map = _spelling(tokenizer)
        self._cut_words = _encode(tokenizer, {}, fragments)[0].tolist() == expected_ids
        self._spelling = (
            char_map
            if _encode(tokenizer, char_map, fragments)[0].tolist() == expected_ids
            else {}
        )
        # A worker loads a broadcast once, so the cache it appends to this list is reused by its later tasks.
        self._shared = spark.sparkContext.broadcast((tokenizer, []))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, returning the concatenated token ids and per-text offsets."""
        tokenizer, cache_holder = self._shared.value
        if not cache_holder:
            cache_holder.append(_FragmentCache())
        fragments, text_offsets = _split_fragments(texts, self._cut_words)
        ids, offsets = cache_holder[0].encode(
            fragments, lambda uncached: _encode(tokenizer, self._spelling, uncached)
        )
        return ids, offsets[text_offsets]


class _FragmentCache:
    """A direct-mapped cache of token ids for short fragments, keyed by their full bytes. Collisions evict the old entry."""

    def __init__(self) -> None:
        self._keys = np.zeros((_SLOTS, 2), np.uint64)
        self._counts = np.zeros(_SLOTS, np.uint8)
        self._ids = np.zeros((_SLOTS, _SLOT_IDS), ID_TYPE)

    def encode(
        self, fragments: pa.Array, encode_uncached: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-fragment offsets, calling ``encode_uncached`` for cache misses."""
        keys, is_short = self._keys_of(fragments)
        slots = (mix64(mix64(keys[:, 0]) + keys[:, 1]) % np.uint64(_SLOTS)).view(
            np.int64
        )
        key_diffs = self._keys.take(slots, axis=0) ^ keys
        misses = np.flatnonzero(key_diffs[:, 0] | key_diffs[:, 1])
        uncached = fragments.take(misses).dictionary_encode()
        new_ids, new_offsets = encode_uncached(
            uncached.dictionary.to_numpy(zero_copy_only=False)
        )
        dict_indices = uncached.indices.to_numpy()

        counts = self._counts[slots].astype(np.int64)
        counts[misses] = np.diff(new_offsets)[dict_indices]
        offsets = lengths_to_offsets(counts)
        ids = self._ids.take(concat_ranges(slots * _SLOT_IDS, counts), mode="clip")
        ids[concat_ranges(offsets[misses], counts[misses])] = new_ids[
            concat_ranges(new_offsets[dict_indices], counts[misses])
        ]

        cacheable = misses[is_short[misses] & (counts[misses] <= _SLOT_IDS)]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[to_cache],
            counts[to_cache],
        )
        self._ids.put(
            concat_ranges(target_slots * _SLOT_IDS, counts[to_cache]),
            ids[concat_ranges(offsets[to_cache], counts[to_cache])],
        )
        return ids, offsets

    @staticmethod
    def _keys_of(fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return cache keys (leading bytes and length packed into two uint64s) and a mask of fragments that fit in full."""
        _, offsets_buffer, data_buffer = fragments.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)
        padded = data_buffer.to_pybytes() + bytes(16)
        lengths = np.minimum(np.diff(offsets), _SLOT_BYTES + 1)
        head = pack_leading_bytes(padded, offsets[:-1], lengths)
        tail = pack_leading_bytes(padded, offsets[:-1] + 8, np.clip(lengths - 8, 0, 7))
        return (
            np.stack([head, tail << np.uint64(8) | lengths.view(np.uint64)], axis=1),
            lengths <= _SLOT_BYTES,
        )


def _encode(
    tokenizer: Tokenizer, char_map: dict[int, str], texts: Iterable[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated token ids and offsets. Words covered by ``char_map`` skip the normalizer and pre-tokenizer."""
    letters = "".join(map(chr, char_map)).replace(" ", "")
    word_pattern = letters and re.compile(f" ?[{letters}]+")
    model = tokenizer.model
    ids, offsets = array("I"), [0]
    for text in (text.decode(errors="replace") for text in texts):
        if word_pattern and word_pattern.fullmatch(text):
            ids.extend([token.id for token in model.tokenize(text.translate(char_map))])
        else:
            ids.extend(tokenizer.encode(text, add_special_tokens=False).ids)
        offsets.append(len(ids))
    return np.array(ids, ID_TYPE), np.array(offsets)


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space, and each Latin letter that does not split a word, to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    if tokenizer.pre_tokenizer is None:
        return {}
    letter_map = {
        letter: words[0][1:-1]
        for letter in _LATIN_LETTERS
        if len(words := pre_tokenize(f"a{letter}a")) == 1
    }
    return str.maketrans(letter_map | {" ": "".join(pre_tokenize(" a"))[:-1]})


def _split_fragments(
    texts: list[bytes], cut_words: bool
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into fragments, returning the fragment array and per-text offsets into it."""
    data = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    is_boundary = np.zeros(len(data) + 1, bool)
    if cut_words:
        is_boundary[2:-2] = _word_boundary_mask(np.frombuffer(data, np.uint8))
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    fragments = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return fragments, np.searchsorted(offsets, text_offsets)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in ``data[2:-1]`` that start a new fragment."""
    is_graphic = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # Non-ASCII whitespace always has a UTF-8 lead byte of C2, E1, E2 or E3.
    begins_word = is_graphic | ((data > 0xC2) & (data < 0xE1)) | (data > 0xE3)
    current = data[2:-1]
    space_before_word = (current == ord(" ")) & begins_word[3:]
    punct_after_word = ((current == ord(".")) | (current == ord(","))) & is_letter[1:-2]
    word_after_newline = is_graphic[:-3] & (data[1:-2] == ord("\n")) & begins_word[2:-1]
    return space_before_word | punct_after_word | word_after_newline
