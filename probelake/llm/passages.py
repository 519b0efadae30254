"""Split texts into passages and extract language-agnostic numeric features from each passage."""

from string import ascii_lowercase, ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np

from probelake.llm.arrays import lengths_to_offsets, mix64, segment_ids, concat_ranges
from probelake.llm.words import Words

PASSAGE_WORDS = 64

# Order matters: each byte belongs to the first class that contains it.
_BYTE_CLASSES = [
    ascii_lowercase.encode(),
    ascii_uppercase.encode(),
    digits.encode(),
    b" \t",
    b"\r\n",
    b".,",
    b"!?",
    b"'\"()-:;/",
    punctuation.encode(),
    bytes(range(128, 256)),
    bytes(range(128)),
]
_CLASS_BY_BYTE = bytes(
    next(i for i, members in enumerate(_BYTE_CLASSES) if byte in members)
    for byte in range(256)
)
_WORD_LENGTHS = 16
_WORD_BUCKETS = 32
_REPEAT_SIZES = 3

NUM_FEATURES = (
    len(_BYTE_CLASSES) ** 2 + _WORD_LENGTHS + _WORD_BUCKETS + _REPEAT_SIZES + 2
)


class Bags(NamedTuple):
    """A feature matrix with one row per passage, and the passage count of each document."""

    features: np.ndarray
    sizes: np.ndarray


def encode_passages(texts: list[bytes]) -> Bags:
    """Split each text evenly into passages of at most `PASSAGE_WORDS` words and compute their features.

    A text with no words is a single passage. The features are normalized histograms of byte-class
    bigrams, word lengths and hashed words, plus repetition ratios and passage length. A square-root
    transform stabilizes their variance.
    """
    words = Words(texts)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    doc_idx = segment_ids(passage_counts)
    passage_idx = concat_ranges(0, passage_counts)
    word_offsets = (
        words.bounds[doc_idx]
        + passage_idx * words.counts[doc_idx] // passage_counts[doc_idx]
    )
    byte_offsets = np.where(
        passage_idx == 0,
        words.origins[doc_idx],
        np.append(words.starts, 0)[word_offsets],
    )
    word_counts = np.diff(word_offsets, append=words.bounds[-1])
    byte_counts = np.diff(byte_offsets, append=words.origins[-1])

    classes = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(_CLASS_BY_BYTE), np.uint8
    )
    hashes = words.hashes()
    features = [
        _normalized_histograms(
            classes[:-1] * np.uint8(len(_BYTE_CLASSES)) + classes[1:],
            len(_BYTE_CLASSES) ** 2,
            byte_counts,
        ),
        _normalized_histograms(
            np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1,
            _WORD_LENGTHS,
            word_counts,
        ),
        _normalized_histograms(
            hashes.view(np.int64) & (_WORD_BUCKETS - 1), _WORD_BUCKETS, word_counts
        ),
        _repetition_features(hashes, word_counts),
        word_counts[:, None] / PASSAGE_WORDS,
    ]
    return Bags(np.sqrt(np.hstack(features, dtype=np.float32)), passage_counts)


def _normalized_histograms(
    values: np.ndarray, num_bins: int, counts: np.ndarray
) -> np.ndarray:
    """Return a normalized histogram of ``values`` per passage. ``counts`` is the number of values in each passage."""
    bins = np.repeat(np.arange(len(counts)) * num_bins, counts)
    bins += values
    return (
        np.bincount(bins, minlength=len(counts) * num_bins).reshape(-1, num_bins)
        / np.maximum(counts, 1)[:, None]
    )


def _repetition_features(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each passage's fraction of consecutive duplicate words, and of duplicate 1-, 2- and 3-grams."""
    passage_ids = segment_ids(counts)
    same_passage = passage_ids[1:] == passage_ids[:-1]
    repeat_masks = [same_passage & (hashes[1:] == hashes[:-1])]
    ngram_hashes = hashes
    for _ in range(_REPEAT_SIZES):
        keys = np.sort(passage_ids << 32 | (ngram_hashes.view(np.int64) & 0xFFFFFFFF))
        repeat_masks.append(keys[1:] == keys[:-1])
        ngram_hashes = np.concatenate(
            [hashes[:1], hashes[1:] + mix64(ngram_hashes[:-1]) * same_passage]
        )
    repeat_counts = [
        np.bincount(passage_ids[1:][is_repeat], minlength=len(counts))
        for is_repeat in repeat_masks
    ]
    return np.stack(repeat_counts, axis=1) / np.maximum(counts, 1)[:, None]
