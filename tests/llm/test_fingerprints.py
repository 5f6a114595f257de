from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from avaluo.llm.arrays import HASH_MULTIPLIER, code_points, mix_hashes, rolling_hashes
from avaluo.llm.fingerprints import OrderMinHash, signature_similarity, with_fingerprint
from tests.llm.corpus import assert_other_columns_preserved, collect_sorted, prose


def compute_reference_signature(text: str, hasher: OrderMinHash) -> list[int]:
    def mix_hash(value: int) -> int:
        return int(mix_hashes(np.array([value % 2**32], np.uint32))[0])

    padding = "\uffff" * (hasher.kmer - 1)
    kmer_counts, occurrence_hashes = Counter(), []
    for kmer in rolling_hashes(
        code_points(padding + text + padding), hasher.kmer
    ).tolist():
        occurrence_hashes.append(
            mix_hash(kmer + kmer_counts[kmer] * int(HASH_MULTIPLIER))
        )
        kmer_counts[kmer] += 1
    signature = []
    for slot in range(hasher.slots):
        sort_keys = [
            (value - slot * (2**32 // hasher.slots)) % 2**32
            for value in occurrence_hashes
        ]
        digest = 0
        for position in sorted(np.argsort(sort_keys)[: hasher.tuple_size]):
            digest = mix_hash(
                digest * int(HASH_MULTIPLIER) + occurrence_hashes[position]
            )
        signature.append(digest)
    return signature


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text("ab é😀", max_size=40), min_size=1, max_size=4))
def test_signatures_match_reference_implementation(texts):
    hasher = OrderMinHash(kmer=4, tuple_size=3, slots=6)
    assert hasher.signatures(texts).tolist() == [
        compute_reference_signature(text, hasher) for text in texts
    ]


def estimate_similarity(first: str, second: str) -> float:
    return np.equal(*OrderMinHash(slots=512).signatures([first, second])).mean()


def test_similarity_decreases_with_edits_reordering_and_repetition():
    text = prose(1, 2000)
    edited = [text[:-size] + prose(2, 2000, "bb")[:size] for size in (100, 1500, 6000)]
    high, medium, low = (estimate_similarity(text, other) for other in edited)
    assert 1 > high > medium > low > estimate_similarity(text, prose(3, 2000))
    midpoint = len(text) // 2
    assert 0.4 < estimate_similarity(text, text[midpoint:] + text[:midpoint]) < 0.6
    assert 0.15 < estimate_similarity("ab" * 2000, "ab" * 4000) < 0.35


def test_edge_case_rows(odd_docs):
    result_df = with_fingerprint(odd_docs)
    rows = collect_sorted(
        result_df.withColumn("self", signature_similarity(*[col("fingerprint")] * 2))
    )
    assert_other_columns_preserved(rows, "fingerprint")
    assert {row["self"] for row in rows} == {1.0}
    pairs = {(row["text"] or "", row["fingerprint"]) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert with_fingerprint(odd_docs.limit(0)).collect() == []


def test_similarity_counts_only_exact_slot_matches(spark):
    first = lit(b"aaaabbbb")
    others = [lit(b"aaaabbbc"), lit(None).cast("binary")]
    assert spark.range(1).select(
        *(signature_similarity(first, x) for x in others)
    ).first() == (0.5, None)
