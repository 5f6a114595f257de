"""Order MinHash fingerprints, whose similarity decreases as edit distance increases.

Based on Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance"
(2019). Each k-mer is tagged with its occurrence number, so repeats count. Each signature slot takes
the smallest few tagged k-mers under its own ordering, sorts them by text position and hashes the
resulting tuple. Moving a passage therefore changes slots that plain MinHash would leave unchanged.

The orderings are rotations of a single hash ring, so each text is sorted once for all slots instead
of being hashed once per slot.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, length, lit, sequence, substring

from avaluo.llm.arrays import (
    HASH_MULTIPLIER,
    code_points,
    from_bytes,
    mix_hashes,
    sizes_to_offsets,
    rolling_hashes,
)
from avaluo.llm.batches import text_or_empty, with_kernel_columns
from avaluo.llm.spans import let

SLOT_BYTES = 4
# Unicode noncharacter used to pad both ends of a text, so that even an empty text has k-mers.
_PADDING = "\uffff"
# Hashing allocates several per-character arrays; this batch size keeps them in the CPU cache.
_BATCH_BYTES = 2**16


@dataclass(frozen=True)
class OrderMinHash:
    """Signature scheme: ``slots`` hashes, each over ``tuple_size`` k-mers of ``kmer`` code points."""

    kmer: int = 12
    tuple_size: int = 2
    slots: int = 64

    def __post_init__(self):
        if self.kmer < 2 or self.tuple_size < 1 or self.slots < 1:
            raise ValueError(
                "kmer must be at least 2, and tuple_size and slots at least 1"
            )

    def signatures(self, texts: list[str]) -> np.ndarray:
        """Return the signature matrix, with one row per text and one column per slot."""
        kmer_hashes, positions, offsets = self._ring(texts)
        slot_starts = (np.arange(self.slots) * (2**32 // self.slots)).astype(np.uint32)
        ranks = [
            kmer_hashes[a:b].searchsorted(slot_starts)
            for a, b in itertools.pairwise(offsets.tolist())
        ]
        steps = np.arange(self.tuple_size)[:, None, None]
        min_indices = (
            offsets[:-1, None] + (np.array(ranks) + steps) % np.diff(offsets)[:, None]
        )
        in_text_order = np.take_along_axis(
            kmer_hashes[min_indices], positions[min_indices].argsort(0), 0
        )
        hashes = np.zeros((len(texts), self.slots), np.uint32)
        for element in in_text_order:
            hashes = mix_hashes(hashes * HASH_MULTIPLIER + element)
        return hashes

    def _ring(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the tagged k-mer hashes sorted per text, their positions, and the text offsets."""
        padding = _PADDING * (self.kmer - 1)
        kmers = rolling_hashes(code_points(padding.join(["", *texts, ""])), self.kmer)
        offsets = sizes_to_offsets([len(text) + len(padding) for text in texts])
        indices = np.arange(len(kmers), dtype=np.uint32)
        kmers, positions = _sort_within_segments(kmers, indices, offsets)
        is_first = np.append(True, kmers[1:] != kmers[:-1])
        is_first[offsets[:-1]] = True
        occurrences = indices - np.maximum.accumulate(indices * is_first)
        return (
            *_sort_within_segments(
                mix_hashes(kmers + occurrences * HASH_MULTIPLIER), positions, offsets
            ),
            offsets,
        )


def _sort_within_segments(
    hashes: np.ndarray, positions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = hashes.astype(np.uint64) << 32 | positions
    for start, end in itertools.pairwise(offsets.tolist()):
        packed[start:end].sort()
    return (packed >> 32).astype(np.uint32), packed.astype(np.uint32)


def with_fingerprint(
    df: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    scheme: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add a binary signature of each row's full text, without a shuffle.

    Identical texts have identical signatures. Null text is treated as an empty string.
    """

    def compute_signatures(texts: pa.Array) -> list[pa.Array]:
        signature_bytes = scheme.signatures(texts.to_pylist()).astype(">u4").tobytes()
        return [
            from_bytes(
                signature_bytes, np.arange(len(texts) + 1) * scheme.slots * SLOT_BYTES
            )
        ]

    return with_kernel_columns(
        df, text_or_empty(text), compute_signatures, f"`{output}` binary", _BATCH_BYTES
    )


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of equal slots in two same-scheme signatures; null if either is null."""

    def compute_similarity(pair: Column) -> Column:
        def count_matches(acc: Column, start: Column) -> Column:
            left_slot, right_slot = (
                substring(pair[side], start, SLOT_BYTES) for side in (0, 1)
            )
            return acc + (left_slot == right_slot).cast("int")

        starts = sequence(lit(1), length(pair[0]), lit(SLOT_BYTES))
        return aggregate(starts, lit(0), count_matches) * SLOT_BYTES / length(pair[0])

    return let(array(left, right), compute_similarity)
