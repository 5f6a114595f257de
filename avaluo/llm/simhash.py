"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Fingerprinting follows Charikar (2002) and the search follows Norouzi, Punjani and Fleet (2012).
Fingerprints within a small Hamming distance are even closer in at least one segment, so each
fingerprint probes a small Hamming ball per segment, and candidates are verified on all 64 bits.

Fingerprints are deduplicated first, so exact duplicates add no rows to the search.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    inline,
    isnull,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from avaluo.functions.columns import literal_array
from avaluo.llm.batches import temp_column_name, text_or_empty, with_kernel_columns
from avaluo.llm.components import connected_components
from avaluo.operators.lookup import salted_join
from avaluo.sources.storage import materialize

BITS = 64
SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash as the strict bitwise majority of XXH64 shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, itertools.repeat(SEED)), "<u8")
    counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(2 * counts > len(hashes)).tobytes(), "little", signed=True
    )


def with_simhash(
    df: DataFrame, text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a ``fingerprint`` column containing the ``simhash`` of each row's full text."""

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                simhash(raw, shingle_words)
                for raw in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    return with_kernel_columns(
        df, text_or_empty(text_col), compute_fingerprints, "fingerprint bigint"
    )


def _bit_mask(bits: tuple[int, ...] | range) -> int:
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _hamming_balls(max_distance: int, num_segments: int) -> dict[int, list[int]]:
    """Map each segment's bit mask to the XOR masks to probe.

    The sum of (radius + 1) over all segments exceeds ``max_distance``, so a pair that falls outside
    every ball cannot be a match.
    """
    balls = {}
    for segment in range(min(num_segments, max_distance + 1)):
        bits = range(
            BITS * segment // num_segments, BITS * (segment + 1) // num_segments
        )
        distances = range((max_distance - segment) // num_segments + 1)
        flips = itertools.chain.from_iterable(
            itertools.combinations(bits, d) for d in distances
        )
        balls[_bit_mask(bits)] = list(map(_bit_mask, flips))
    return balls


def _build_index_entries(
    fingerprints_df: DataFrame, balls: dict[int, list[int]]
) -> DataFrame:
    """Build the hash index to probe, with one row per fingerprint and segment."""
    exploded_df = fingerprints_df.withColumn(
        "mask", explode(literal_array(balls, "bigint"))
    )
    return exploded_df.selectExpr(
        "mask", "fingerprint & mask AS bucket", "fingerprint AS other"
    )


def _build_probes(fingerprints_df: DataFrame, balls: dict[int, list[int]]) -> DataFrame:
    probe_masks = [
        {"mask": mask, "flips": flips} for mask, ball in balls.items() for flips in ball
    ]
    mask_array = literal_array(probe_masks, "struct<mask: bigint, flips: bigint>")
    exploded_df = fingerprints_df.select("fingerprint", inline(mask_array))
    return exploded_df.selectExpr(
        "mask", "(fingerprint ^ flips) & mask AS bucket", "fingerprint"
    )


def find_hamming_pairs(
    fingerprints_df: DataFrame,
    max_distance: int = 2,
    num_segments: int = 2,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Return every (``fingerprint``, ``other``) pair within ``max_distance`` bits at least once.

    ``fingerprints_df`` must have a single column of distinct values. Fingerprints in buckets larger
    than ``max_bucket_size`` skip pairwise comparison and probe their full Hamming ball instead,
    which is still exact. The threshold defaults to the ball's size, above which probing is cheaper.
    """
    if max_bucket_size is None:
        max_bucket_size = sum(
            math.comb(BITS, d) for d in range(max(max_distance, 1) + 1)
        )
    balls = _hamming_balls(max_distance, num_segments)
    join_keys = ["mask", "bucket"]
    is_match = (
        f"fingerprint != other AND bit_count(fingerprint ^ other) <= {max_distance}"
    )

    def match_by_segment(df: DataFrame) -> DataFrame:
        # Matching is symmetric, so probe only from the greater side of each pair.
        probes_df = _build_probes(df, balls).filter("bucket <= (fingerprint & mask)")
        pairs_df = probes_df.join(_build_index_entries(df, balls), join_keys).filter(
            is_match
        )
        return pairs_df.filter(
            "bucket < (fingerprint & mask) OR other < fingerprint"
        ).drop(*join_keys)

    index_df = _build_index_entries(fingerprints_df, balls)
    hot_buckets_df = materialize(
        index_df.groupBy(*join_keys).count().filter(col("count") > max_bucket_size)
    )
    if not hot_buckets_df.count():
        return match_by_segment(fingerprints_df)
    hot_entries_df = salted_join(index_df, hot_buckets_df, join_keys, "left_semi")
    skewed_df = materialize(
        hot_entries_df.selectExpr("other AS fingerprint").distinct()
    )
    full_ball = _hamming_balls(max_distance, 1)
    skewed_pairs_df = (
        _build_probes(skewed_df, full_ball)
        .join(_build_index_entries(fingerprints_df, full_ball), join_keys)
        .filter(is_match)
    )
    non_skewed_df = fingerprints_df.join(skewed_df, "fingerprint", "left_anti")
    return match_by_segment(non_skewed_df).unionByName(skewed_pairs_df.drop(*join_keys))


def _with_components(
    df: DataFrame, row_id: Column, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and smallest connected one as ``root``."""
    projected_df = df.select(row_id.alias("identity"), col(text_col).alias("text"))
    hashed_df = materialize(
        with_simhash(projected_df, "text", shingle_words).drop("text")
    )
    distinct_df = materialize(hashed_df.select("fingerprint").distinct())
    roots_df = connected_components(find_hamming_pairs(distinct_df, max_distance)).toDF(
        "fingerprint", "root"
    )
    joined_df = salted_join(hashed_df, roots_df, ["fingerprint"], "left")
    return joined_df.withColumn("root", coalesce("root", "fingerprint"))


def cluster_near_duplicates(
    df: DataFrame,
    text_col: str = "text",
    key_col: str = "doc_id",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Cluster near-duplicates, returning only ``key_col``, ``fingerprint`` and ``component_id``.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest key in the connected component. Null and empty texts have
    fingerprint 0 and are clustered like any other. Sharing a key does not connect two rows, and a
    component with only null keys has a null ID. The text column is never shuffled.
    """
    components_df = materialize(
        _with_components(df, col(key_col), text_col, shingle_words, max_distance)
    )
    component_ids_df = components_df.groupBy("root").agg(
        F.min("identity").alias("component_id")
    )
    clustered_df = salted_join(components_df, component_ids_df, ["root"], "left")
    return clustered_df.select(
        col("identity").alias(key_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    df: DataFrame,
    text_col: str = "text",
    key_col: str = "doc_id",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep exactly one unmodified row per cluster, as defined by ``cluster_near_duplicates``.

    The row with the smallest key is kept, with nulls last. Ties are broken by a hash of the text,
    then arbitrarily. The text column is shuffled once.
    """
    row_id = struct(
        isnull(key_col).alias("unkeyed"),
        col(key_col).alias("key"),
        xxhash64(text_col).alias("digest"),
    )
    components_df = _with_components(df, row_id, text_col, shingle_words, max_distance)
    id_col = temp_column_name()
    canonical_ids_df = (
        components_df.groupBy("root")
        .agg(F.min("identity").alias(id_col))
        .select(id_col)
    )
    distinct_df = df.withColumn(id_col, row_id).dropDuplicates([id_col])
    return distinct_df.join(canonical_ids_df, id_col, "left_semi").drop(id_col)
