import itertools
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from avaluo.llm.components import connected_components
from avaluo.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    cluster_near_duplicates,
    simhash,
)
from avaluo.operators.lookup import create_local_dataframe
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, documents, prose


@settings(deadline=None)
@given(st.text("aBÉ \t\n\x0b\x1c\xa0", max_size=30))
def test_simhash_is_bitwise_majority_of_shingle_hashes(text):
    words = re.findall("[^\x20\x09-\x0d]+", text.replace("B", "b"))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    assert simhash(text.encode(), 3) % 2**64 == sum(1 << bit for bit in bits)


def find_reference_component_roots(edges) -> dict[int, int]:
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


@pytest.mark.parametrize(
    "distance, segments, max_bucket",
    [(2, 2, None), (2, 2, 6), (5, 3, None), (1, 4, None)],
)
def test_hamming_pairs_match_brute_force(spark, distance, segments, max_bucket):
    rng, fingerprints = random.Random(distance), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]:
        for _ in range(rng.randint(5, 50)):
            flipped_bits = rng.sample(
                [0, 1, 9, 20, 31, 32, 33, 50, 62, 63], rng.randint(0, 4)
            )
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint bigint"
    )
    actual_pairs = find_hamming_pairs(
        fingerprints_df, distance, segments, max_bucket
    ).collect()
    all_pairs = itertools.combinations(sorted(fingerprints), 2)
    expected_pairs = {
        (a, b) for a, b in all_pairs if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert {tuple(sorted(pair)) for pair in actual_pairs} == expected_pairs


def test_connected_components_merge_across_batches(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-500, 500), 150)
    edges = [
        *itertools.pairwise(nodes[:40]),
        *((nodes[40], leaf) for leaf in nodes[41:120]),
    ]
    edges += [tuple(rng.choices(nodes[120:], k=2)) for _ in range(20)] * 2
    rng.shuffle(edges)
    edges_df = create_local_dataframe(spark, [*edges, (None, 3)], "a bigint, b bigint")
    expected = {
        node: root
        for node, root in find_reference_component_roots(edges).items()
        if node != root
    }
    assert sorted(connected_components(edges_df, batch_links=60).collect()) == sorted(
        expected.items()
    )


def test_clusters_near_duplicates_and_skewed_exact_duplicates(spark):
    text = prose(1, 3000)
    texts = [prose(2), text + " more", text, text.upper(), *[prose(3)] * 1500]
    clusters = (
        cluster_near_duplicates(documents(spark, texts)).toArrow().sort_by("doc_id")
    )
    assert clusters["component_id"].to_pylist() == [0, 1, 1, 1, *[4] * 1500]


def test_edge_case_rows(odd_docs):
    rows = cluster_near_duplicates(odd_docs).collect()
    duplicate_to_root = {2: 1, 3: 1, 8: 5}
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        row.component_id == duplicate_to_root.get(row.doc_id, row.doc_id)
        for row in rows
    )

    deduped_rows = drop_near_duplicates(odd_docs).collect()
    expected = {row for row in EDGE_CASE_ROWS if row[0] not in duplicate_to_root}
    assert (
        len(deduped_rows) == len(expected)
        and {(row.doc_id, row.text) for row in deduped_rows} == expected
    )
    assert {row[name] for row in deduped_rows for name in CONFLICTING_COLUMNS} == {
        "kept"
    }
    assert cluster_near_duplicates(odd_docs.limit(0)).collect() == []
