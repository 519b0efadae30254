"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def pack_leading_bytes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to 8 leading bytes of each slice of ``data`` into a uint64. Every start needs 8 readable bytes."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def multipliers(count: int) -> np.ndarray:
    """Return deterministic odd weights that make a weighted sum of hashes order-sensitive."""
    return mix64(np.arange(count)) | np.uint64(1)
