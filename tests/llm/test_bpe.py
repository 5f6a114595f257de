import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from avaluo.llm.bpe import (
    Codec,
    ChunkReuseConfig,
    select_shared_chunks,
    with_decoded,
    with_token_ids,
)
from avaluo.llm.chunks import encode_by_chunks
from avaluo.llm.jobs import default_tokenizer_path
from avaluo.operators.lookup import create_local_dataframe
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    collect_sorted,
    prose,
)

TEXT_FRAGMENTS = [
    *"abA1.,'é\u0301Σİ漢😀\t\n\x1c\xa0 ",
    *[" "] * 6,
    "the",
    "'ll",
    "<|endoftext|>",
]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def build_cross_word_tokenizer() -> str:
    """Build a synthetic BPE tokenizer with no pre-tokenizer, whose merges cross word boundaries."""
    merges = [
        ("a", " "),
        ("a ", "a "),
        ("a a ", "a a "),
        (" ", "b"),
        ("b", " b"),
        (" ", " "),
    ]
    tokens = ["a", "b", " ", *map("".join, merges)]
    return Tokenizer(
        BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    ).to_str()


def assert_matches_reference(codec: Codec, texts: list[str]) -> None:
    packed = encode_by_chunks(pa.array(texts), 16, codec.encode)
    expected = [
        codec.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in packed.to_pylist()
    ] == expected
    decoded = codec.tokenizer.decode_batch(expected, skip_special_tokens=False)
    assert pa.array(codec.decode(packed)).to_pylist() == decoded


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec(request):
    return Codec(get_tokenizer_path(request.param).read_text())


@settings(deadline=None, max_examples=60)
@given(st.randoms(use_true_random=True), st.text(max_size=30))
def test_chunked_encoding_matches_reference_tokenizer(codec, rng, text):
    assert codec.word_based
    assert_matches_reference(
        codec,
        [text, "", *("".join(rng.choices(TEXT_FRAGMENTS, k=400)) for _ in range(2))],
    )


@settings(deadline=None, max_examples=60)
@given(st.randoms(use_true_random=True))
def test_merges_across_chunk_boundaries_match_reference_tokenizer(rng):
    texts = [
        "".join(rng.choices(["a ", "b ", "a", " "], [12, 3, 1, 1], k=200))
        for _ in range(3)
    ]
    assert_matches_reference(Codec(build_cross_word_tokenizer()), texts)


def test_shared_passage_is_chunked_consistently_at_any_offset(spark):
    passage = prose(1, 3000, "cc")
    texts = [
        f"{prose(seed, 10 * seed)} {passage} {prose(-seed)}" for seed in range(2, 6)
    ]
    chunks = [
        row.chunk.decode()
        for row in select_shared_chunks(documents(spark, texts)).collect()
    ]
    assert all(chunk in passage for chunk in chunks)
    assert 0.8 * len(passage) < sum(map(len, chunks)) <= len(passage)


def test_encodes_edge_cases_when_shared_chunks_exceed_limit(spark, odd_docs):
    reuse_config = ChunkReuseConfig(mean_bytes=32, max_chunks=3)
    actual = collect_sorted(
        with_token_ids(
            odd_docs, default_tokenizer_path(), reuse=reuse_config, decode=True
        )
    )
    assert_other_columns_preserved(actual)
    reference_tokenizer = Tokenizer.from_file(default_tokenizer_path())
    for row in actual:
        ids = reference_tokenizer.encode(
            row["text"] or "", add_special_tokens=False
        ).ids
        assert (np.frombuffer(row["token_ids"], "<u4").tolist(), row["n_tokens"]) == (
            ids,
            len(ids),
        )
        assert row["decoded"] == reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )
    assert with_token_ids(odd_docs.limit(0), default_tokenizer_path()).collect() == []


def test_byte_level_token_ids_decode_to_original_text(spark):
    path = str(get_tokenizer_path("byte_bpe_50k.json"))
    texts = ["".join(TEXT_FRAGMENTS), prose(1, 900), ""]
    encoded_df = with_token_ids(documents(spark, texts), path).select(
        "doc_id", "token_ids"
    )
    encoded_df = encoded_df.union(
        create_local_dataframe(spark, [(3, None)], encoded_df.schema)
    )
    actual = collect_sorted(with_decoded(encoded_df, path), "doc_id")
    assert [row["decoded"] for row in actual] == [*texts, ""]
