"""Content-defined chunking, and splicing of per-chunk encodings into exact whole-text encodings.

Token ids are packed as little-endian unsigned 32-bit integers.
"""

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from avaluo.llm.arrays import (
    as_bytes,
    byte_classes,
    from_bytes,
    sizes_to_offsets,
    records,
    rolling_hashes,
)

ID_BYTES = 4
HASH_WINDOW = 16
# Minimum words from a chunk boundary to the next one or to either end of the text, for patching.
_ROOM = 4
_OTHER, _SPACE, _VISIBLE, _ASCII_LETTER, _STOP = range(5)


def _word_class(character: str) -> int:
    if character in " \n":
        return _SPACE
    if character in ",.":
        return _STOP
    if character.isascii() and character.isalpha():
        return _ASCII_LETTER
    return _VISIBLE if character.isprintable() else _OTHER


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text and word boundaries, which no word-based token crosses.

    A word ends before whitespace, or between an ASCII letter and a comma or full stop.
    """
    classes = byte_classes(data, _word_class)
    before, after = classes[:-1], classes[1:]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (before >= _VISIBLE) & (after == _SPACE)
    is_boundary[1:-1] |= (before == _ASCII_LETTER) & (after == _STOP)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, word_offsets: np.ndarray, mean_bytes: int
) -> np.ndarray:
    """Find chunk boundaries, where the rolling hash of the preceding bytes is below a threshold.

    They may fall mid-word and depend only on local content, so repeated passages split identically.
    """
    below_threshold = rolling_hashes(data[:-1], HASH_WINDOW) < 2**32 // mean_bytes
    candidates = np.flatnonzero(below_threshold) + HASH_WINDOW
    text_index = np.searchsorted(offsets, candidates, "right") - 1
    word_index = np.searchsorted(word_offsets, candidates, "right")
    first_words = np.searchsorted(word_offsets, offsets)
    has_margin = (
        np.minimum(
            word_index - first_words[text_index],
            first_words[text_index + 1] - word_index,
        )
        >= _ROOM
    )
    is_valid = (
        has_margin
        & (candidates - offsets[text_index] >= HASH_WINDOW)
        & (data[candidates] & 0xC0 != 0x80)
    )
    return candidates[is_valid][np.diff(word_index[is_valid], prepend=-_ROOM) >= _ROOM]


def chunk_extents(texts: pa.Array, mean_bytes: int) -> pa.Array:
    """Return the ``start`` and ``size``, in bytes, of each text's chunks."""
    data, offsets = as_bytes(texts)
    chunk_offsets = np.union1d(
        offsets,
        _find_chunk_boundaries(
            data, offsets, find_word_boundaries(data, offsets), mean_bytes
        ),
    )
    list_offsets = np.searchsorted(chunk_offsets, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
    return records(
        list_offsets,
        start=chunk_offsets[:-1] - text_starts,
        size=np.diff(chunk_offsets),
    )


def _is_valid_splice(
    left: bytes, right: bytes, tail: bytes, head: bytes, patch: bytes
) -> bool:
    """Check that the chunks match the window's halves and the patch keeps its first and last ids."""
    is_aligned = left.endswith(tail) and right.startswith(head)
    return (
        is_aligned
        and patch[:ID_BYTES] == tail[:ID_BYTES]
        and patch[-ID_BYTES:] == head[-ID_BYTES:]
    )


def encode_by_chunks(
    texts: pa.Array, mean_bytes: int, encode: Callable[[list[bytes]], list[bytes]]
) -> pa.Array:
    """Return each text's packed token ids by encoding its chunks and splicing the results.

    A chunk boundary usually splits a word, making the adjacent tokens incorrect. A window covering
    that word and one word on each side is re-encoded, and this patch replaces those tokens if it
    matches the chunks at both ends. Otherwise, the two chunks are merged and re-encoded, until all
    splices are valid.
    """
    data, offsets = as_bytes(texts)
    raw = data.tobytes()
    word_offsets = find_word_boundaries(data, offsets)
    boundaries = _find_chunk_boundaries(data, offsets, word_offsets, mean_bytes)
    while True:
        chunk_offsets, next_words = np.union1d(offsets, boundaries), np.searchsorted(
            word_offsets, boundaries, "right"
        )
        segments = [
            raw[start:end] for start, end in itertools.pairwise(chunk_offsets.tolist())
        ]
        for start, boundary, end in zip(
            word_offsets[next_words - 2], boundaries, word_offsets[next_words + 1]
        ):
            segments += raw[start:boundary], raw[boundary:end], raw[start:end]
        encoded, right_indices = (
            encode(segments),
            np.searchsorted(chunk_offsets, boundaries).tolist(),
        )
        chunks = encoded[: len(chunk_offsets) - 1]
        windows = list(itertools.batched(encoded[len(chunks) :], 3))
        is_valid = [
            _is_valid_splice(chunks[i - 1], chunks[i], *ids)
            for i, ids in zip(right_indices, windows)
        ]
        if all(is_valid):
            break
        boundaries = boundaries[is_valid]

    for i, (tail, head, patch) in zip(right_indices, windows):
        chunks[i - 1] = chunks[i - 1].removesuffix(tail) + patch
        chunks[i] = chunks[i].removeprefix(head)
    packed_offsets = sizes_to_offsets([len(ids) for ids in chunks])
    return from_bytes(
        b"".join(chunks), packed_offsets[np.searchsorted(chunk_offsets, offsets)]
    )
