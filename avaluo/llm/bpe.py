"""BPE encoding with chunk-level deduplication, and decoding.

A rolling hash splits each text into content-defined chunks. Spark counts chunk digests across the
corpus, encodes the shared chunks once and broadcasts their token ids. Each text is then spliced
from its chunks' ids and patched at the boundaries (see ``chunks``), so the result exactly matches
encoding the whole text with ``tokenizers``. Only digests and shared chunks are shuffled.

Token ids are packed as little-endian unsigned 32-bit integers, which data loaders map directly.
"""

import itertools
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    length,
    lit,
    substring,
    transform,
    xxhash64,
)
from tokenizers import Tokenizer

from avaluo.llm.arrays import as_bytes, from_bytes
from avaluo.llm.batches import release_memory, text_or_empty, with_kernel_columns
from avaluo.llm.chunks import (
    ID_BYTES,
    chunk_extents,
    encode_by_chunks,
    find_word_boundaries,
)
from avaluo.llm.spans import let
from avaluo.sources.storage import materialize

# Size limit of each Python worker's cache of words and their token ids.
MAX_CACHE_BYTES = 40 * 2**20
_TOKENIZER_BATCH_SIZE = 2048
_PROBE_TEXT = "It's  one, two.Three...\n\n of the 3.14\t é,a.  b ,. "


class Codec:
    """A tokenizer wrapper that encodes without special tokens, truncation or padding.

    If a probe shows that per-word and whole-text encoding match, only uncached words are tokenized.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocab_ids = range(max(tokenizer.get_vocab().values()) + 1)
        self.tokens = pa.array(map(tokenizer.id_to_token, vocab_ids), pa.large_string())
        self.known_words = self.known_ids = pa.array([], pa.large_binary())
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = [" ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT]).encode()]
        encodings_match = self._by_words(probe) == list(self._by_library(probe))
        self.word_based = encodings_match and tokenizer.pre_tokenizer is not None

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Encode each UTF-8 text as packed token ids."""
        return (
            self._by_words(texts) if self.word_based else list(self._by_library(texts))
        )

    def _by_library(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        for batch in itertools.batched(map(bytes.decode, texts), _TOKENIZER_BATCH_SIZE):
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield np.array(encoding.ids, "<u4").tobytes()

    def _by_words(self, texts: list[bytes]) -> list[bytes]:
        data, offsets = as_bytes(pa.array(texts, pa.large_binary()))
        word_offsets = find_word_boundaries(data, offsets)
        words = from_bytes(data, word_offsets).dictionary_encode()
        cache_matches = pc.index_in(self.known_words, words.dictionary)
        hit_indices = cache_matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words.dictionary)), hit_indices)
        new_words = words.dictionary.take(miss_indices)
        new_ids = pa.array(
            self._by_library(new_words.to_numpy(False)), pa.large_binary()
        )
        ids = pa.concat_arrays(
            [self.known_ids.filter(cache_matches.is_valid()), new_ids]
        )
        cache_arrays = self.known_words, new_words, self.known_ids, new_ids
        if sum(array.nbytes for array in cache_arrays) <= MAX_CACHE_BYTES:
            self.known_words, self.known_ids = map(
                pa.concat_arrays, (cache_arrays[:2], cache_arrays[2:])
            )
        dictionary_order = np.argsort(np.append(hit_indices, miss_indices))
        packed, packed_offsets = as_bytes(
            ids.take(dictionary_order).take(words.indices)
        )
        return from_bytes(
            packed, packed_offsets[np.searchsorted(word_offsets, offsets)]
        ).to_pylist()

    def decode(self, packed: pa.Array) -> pa.Array | list[str]:
        """Decode each packed sequence, keeping special tokens and skipping unknown ids."""
        data, offsets = as_bytes(packed)
        ids, offsets = data.view("<u4"), offsets // ID_BYTES
        all_in_vocab = not self.tokens.null_count and ids.max(initial=0) < len(
            self.tokens
        )
        if self.tokenizer.decoder is None and all_in_vocab:
            tokens = pa.LargeListArray.from_arrays(offsets, self.tokens.take(ids))
            return pc.binary_join(tokens, pa.scalar(" ", pa.large_string()))
        sequences = (
            ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
        )
        return [
            self.tokenizer.decode(seq, skip_special_tokens=False) for seq in sequences
        ]


def _broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def _get_codec(tokenizer_bc: Broadcast) -> Codec:
    """Return this worker's codec, cached in the broadcast value for as long as the job needs it."""
    if "codec" not in tokenizer_bc.value:
        tokenizer_bc.value["codec"] = Codec(tokenizer_bc.value["definition"])
    return tokenizer_bc.value["codec"]


@dataclass(frozen=True)
class ChunkReuseConfig:
    """Target chunk size (``mean_bytes``) and limits on the count and size of shared chunks.

    Chunks that save the most work are shared. The rest are encoded inline, with identical results.
    """

    mean_bytes: int = 512
    max_chunks: int = 10_000
    max_bytes: int = 2048


def _explode_chunks(texts_df: DataFrame, reuse: ChunkReuseConfig) -> DataFrame:
    """Return one row per ``chunk`` small enough to share, with its ``digest`` and ``source``."""

    def compute_extents(batch: pa.Array) -> list[pa.Array]:
        return [chunk_extents(batch, reuse.mean_bytes)]

    def extract_chunks(raw: Column) -> Column:
        eligible = F.filter("extents", lambda extent: extent["size"] <= reuse.max_bytes)
        return transform(
            eligible, lambda extent: substring(raw, extent["start"] + 1, extent["size"])
        )

    output_ddl = "extents array<struct<start: int, size: int>>"
    extents_df = with_kernel_columns(
        texts_df, col("text"), compute_extents, output_ddl, batch_bytes=2**18
    )
    chunk_col = explode(let(col("text").cast("binary"), extract_chunks)).alias("chunk")
    return extents_df.select("source", chunk_col).withColumn(
        "digest", xxhash64("chunk")
    )


def select_shared_chunks(
    df: DataFrame, text_col: str = "text", reuse: ChunkReuseConfig = ChunkReuseConfig()
) -> DataFrame:
    """Return the duplicate chunks whose reuse saves the most bytes, in a binary ``chunk`` column.

    Chunks are aggregated by digest, then each selected chunk is extracted from one source text.
    """
    texts_df = df.select(
        text_or_empty(text_col).alias("text"), xxhash64(text_col).alias("source")
    )
    bytes_saved = F.sum(length("chunk")) - F.max(length("chunk"))
    selected_df = materialize(
        _explode_chunks(texts_df, reuse)
        .groupBy("digest")
        .agg(bytes_saved.alias("saved"), F.min("source").alias("source"))
        .filter("saved > 0")
        .orderBy(desc("saved"), "digest")
        .limit(reuse.max_chunks)
    )
    sources_df = texts_df.join(broadcast(selected_df), "source", "left_semi")
    chunks_df = _explode_chunks(sources_df, reuse).join(
        broadcast(selected_df), ["source", "digest"], "left_semi"
    )
    return chunks_df.select("chunk").distinct()


def with_token_ids(
    df: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    reuse: ChunkReuseConfig = ChunkReuseConfig(),
    decode: bool = False,
) -> DataFrame:
    """Add packed ``token_ids`` and ``n_tokens`` columns; null or empty text yields no tokens.

    ``tokenizer_path`` is a ``tokenizers`` JSON file, which only the driver needs to read.
    If ``decode`` is set, the ids are also decoded into a ``decoded`` column in the same pass.
    """
    tokenizer_bc = _broadcast_tokenizer(df.sparkSession, tokenizer_path)

    def encode_shared_chunks(chunks: pa.Array) -> list[list[bytes]]:
        return [_get_codec(tokenizer_bc).encode(chunks.to_pylist())]

    shared_df = select_shared_chunks(df, text_col, reuse)
    table = (
        with_kernel_columns(shared_df, col("chunk"), encode_shared_chunks, "ids binary")
        .toArrow()
        .to_pydict()
    )
    shared_ids_bc = df.sparkSession.sparkContext.broadcast(
        dict(zip(table["chunk"], table["ids"]))
    )

    def encode_with_cache(segments: list[bytes]) -> list[bytes]:
        cached_ids = shared_ids_bc.value
        misses = [
            segment for segment in dict.fromkeys(segments) if segment not in cached_ids
        ]
        new_ids = dict(zip(misses, _get_codec(tokenizer_bc).encode(misses)))
        return [
            new_ids[segment] if segment in new_ids else cached_ids[segment]
            for segment in segments
        ]

    def encode_batch(texts: pa.Array) -> list:
        packed = encode_by_chunks(texts, reuse.mean_bytes, encode_with_cache)
        release_memory()
        counts = pc.binary_length(packed).to_numpy() // ID_BYTES
        return (
            [packed, counts, _get_codec(tokenizer_bc).decode(packed)]
            if decode
            else [packed, counts]
        )

    output_ddl = "token_ids binary, n_tokens bigint" + (
        ", decoded string" if decode else ""
    )
    return with_kernel_columns(
        df, text_or_empty(text_col), encode_batch, output_ddl, batch_bytes=2**20
    )


def with_decoded(
    df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode the packed ids in ``ids_col`` into a ``decoded`` column; nulls yield empty strings."""
    tokenizer_bc = _broadcast_tokenizer(df.sparkSession, tokenizer_path)

    def decode_batch(packed: pa.Array) -> list:
        return [_get_codec(tokenizer_bc).decode(packed)]

    return with_kernel_columns(
        df, coalesce(ids_col, lit(b"")), decode_batch, "decoded string"
    )
