"""Vectorised tokenization and hashing of text batches, shared by the executor-side kernels."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# An odd multiplier with well-distributed bits: 2**32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_WIDTH_THRESHOLDS = (0x80, 0x800, 0x10000)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def as_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array by splitting ``data`` at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def records(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Zip equal-length columns into structs and group them into lists at ``offsets``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the 32-bit MurmurHash3 finaliser, so that any subset of bits is usable as a hash."""
    mixed = hashes ^ (hashes >> 16)
    mixed *= np.uint32(0x85EBCA6B)
    mixed ^= mixed >> 13
    mixed *= np.uint32(0xC2B2AE35)
    mixed ^= mixed >> 16
    return mixed


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return the Rabin-Karp hash of every window of ``width`` symbols, indexed by window start.

    Each hash is combined from two half-windows, so the computation takes log(width) passes.
    """

    def polynomial_hashes(size: int) -> np.ndarray:
        if size == 1:
            return symbols.astype(np.uint32, copy=False)
        left = polynomial_hashes(size - 1 if size % 2 else size // 2)
        right, shift = (symbols, 1) if size % 2 else (left, size // 2)
        return (
            left[:-shift] * np.uint32(pow(int(HASH_MULTIPLIER), shift, 2**32))
            + right[size - shift :]
        )

    return mix_hashes(polynomial_hashes(width) + np.uint32(width))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def in_word(character: str) -> bool:
    """Return whether the character is a letter, a combining mark or a digit."""
    return unicodedata.category(character)[0] in "LMN"


def byte_classes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Label each byte of UTF-8 text with the class that ``classify`` assigns to its character."""
    ascii_classes = bytes(classify(chr(code)) for code in range(128)).ljust(256, b"\0")
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 128)
    codes = code_points(data[non_ascii].tobytes().decode())
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    code_classes = np.array(
        [classify(chr(code)) for code in unique_codes.tolist()], np.uint8
    )
    classes[non_ascii] = np.repeat(
        code_classes[inverse],
        1 + np.searchsorted(_UTF8_WIDTH_THRESHOLDS, codes, "right"),
    )
    return classes


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens of a batch; text ``i`` has tokens ``bounds[i]:bounds[i + 1]``.

    Token ``t`` has the value ``distinct[index[t]]`` and the bytes ``data[starts[t]:ends[t]]``.
    """

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    def spans(
        self, start_tokens: np.ndarray, end_tokens: np.ndarray, **fields: pa.Array
    ) -> pa.Array:
        """Convert sorted token ranges to per-text lists of ``start``/``end`` code point offsets."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuations, byte_offsets)

        offsets = np.searchsorted(start_tokens, self.bounds)
        text_starts = to_char_offsets(self.text_starts)[offsets_to_segment_ids(offsets)]
        start = to_char_offsets(self.starts[start_tokens])
        end = to_char_offsets(self.ends[end_tokens - 1])
        return records(
            offsets, start=start - text_starts, end=end - text_starts, **fields
        )


def tokenize(texts: pa.Array, classify: Callable[[str], int]) -> Tokens:
    """Split texts into runs of same-class characters, dropping runs of class 0."""
    data, offsets = as_bytes(texts)
    classes = byte_classes(data, classify)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(classes[boundaries[:-1]] != 0)
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    encoded = from_bytes(data, boundaries).take(token_runs).dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_string())
    index = encoded.indices.to_numpy()
    return Tokens(
        distinct,
        index,
        np.searchsorted(starts, offsets),
        starts,
        ends,
        data,
        offsets[:-1],
    )
