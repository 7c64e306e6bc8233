"""BPE encoding with chunk-level deduplication across documents, and the matching decoder.

Texts are split by content-defined chunking with a rolling hash (Xia et al., 2016), so a passage yields
the same chunks regardless of its position. Spark finds the duplicate chunks, encodes each once and
joins the token ids back to the documents that contain it. The remaining chunks are encoded per
document, and the text around chunk boundaries is re-encoded.
"""

import hashlib
from collections.abc import Iterator, Mapping
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, count, explode, xxhash64

from tillhouse.llm.arrays import to_list_array, mix64, iter_batch_slices
from tillhouse.llm.byte_bpe import ByteBpe, broadcast_tokenizer, find_char_boundary
from tillhouse.llm.columns import sanitize_utf8
from tillhouse.llm.sieve import build_bitmap_filter
from tillhouse.llm.steps import materialize_step
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.tasks import register_module_by_value

register_module_by_value(__name__)

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
# Chunk sizes stay within this factor of the target size.
_SPREAD = 8


def encode(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = 512, digests: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, the full text's ``ids``, ``n_chunks`` and ``n_reused`` chunks.

    ``tokenizer_path`` points to a byte-level BPE file. Null or empty text yields no tokens. Duplicate
    rows and null document ids are preserved, and other columns are ignored. Reused token ids are
    verified by decoding them, so hash collisions cannot change the result.

    With ``digests``, the same task also decodes the ids and adds ``ids_sha256`` (over the ids as
    little-endian 32-bit integers) and ``decoded_sha256`` (over the decoded text).
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    data = sanitize_utf8().cast("binary").alias("data")
    texts = docs.select(col("doc_id").cast("long"), xxhash64("text").alias("key"), data)
    shared_ids = materialize_step(
        _encode_shared_chunks(texts, tokenizer_bc, chunk_bytes)
    )
    may_have_shared = build_bitmap_filter(shared_ids, "key")("key")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteBpe(tokenizer_bc.value)
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["data"])
        ):
            encodings, chunk_counts, reused_counts = [], [], []
            for data, packed_ids in zip(
                rows["data"].to_pylist(), rows["shared"].to_pylist()
            ):
                cached_ids = (
                    np.frombuffer(ids, np.min_scalar_type(tokenizer.size))
                    for ids in packed_ids or ()
                )
                cache, chunks = {
                    tokenizer.decode(ids): ids for ids in cached_ids
                }, split_into_chunks(data, chunk_bytes)
                encodings.append(merge_chunk_encodings(tokenizer, chunks, cache))
                chunk_counts.append(len(chunks))
                reused_counts.append(sum(chunk in cache for chunk in chunks))
            ids = to_list_array(
                np.concatenate(encodings, dtype=np.int32),
                [len(ids) for ids in encodings],
            )
            columns = {
                "doc_id": rows["doc_id"],
                "ids": ids,
                "n_chunks": chunk_counts,
                "n_reused": reused_counts,
            }
            yield pa.record_batch(
                columns | (_compute_digests(tokenizer, encodings) if digests else {})
            )

    texts_with_shared = union_by_name(
        [
            lookup_join(texts.filter(may_have_shared), shared_ids, "key"),
            texts.filter(~may_have_shared),
        ]
    )
    schema = "doc_id long, ids array<int>, n_chunks long, n_reused long"
    return texts_with_shared.mapInArrow(
        encode_partition,
        schema + (", ids_sha256 string, decoded_sha256 string" if digests else ""),
    )


def _compute_digests(
    tokenizer: ByteBpe, encodings: list[np.ndarray]
) -> dict[str, list[str]]:
    return {
        "ids_sha256": [
            hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in encodings
        ],
        "decoded_sha256": [
            hashlib.sha256(_decode_ids(tokenizer, ids).encode()).hexdigest()
            for ids in encodings
        ],
    }


def _decode_ids(tokenizer: ByteBpe, ids: np.ndarray) -> str:
    return tokenizer.decode(ids[(ids >= 0) & (ids < tokenizer.size)]).decode(
        errors="replace"
    )


def _encode_shared_chunks(
    texts: DataFrame, tokenizer_bc: Broadcast, chunk_bytes: int
) -> DataFrame:
    """Return the ``key`` of each text containing duplicate chunks, with their packed token ids as ``shared``."""

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [
                [
                    _hash_chunk(chunk)
                    for chunk in split_into_chunks(data.as_py(), chunk_bytes)
                ]
                for data in batch["data"]
            ]
            yield pa.record_batch(
                {"key": batch["key"], "chunks": pa.array(hashes, pa.list_(pa.int64()))}
            )

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["data"])
        ):
            target_hashes = set(rows["chunks"].flatten().to_pylist())
            chunks = (
                chunk
                for data in rows["data"].to_pylist()
                for chunk in split_into_chunks(data, chunk_bytes)
            )
            chunks_by_hash = {
                chunk_hash: chunk
                for chunk in chunks
                if (chunk_hash := _hash_chunk(chunk)) in target_hashes
            }
            if chunks_by_hash:
                yield pa.record_batch(
                    {
                        "chunk": list(chunks_by_hash),
                        "data": list(chunks_by_hash.values()),
                    }
                )

    @arrow_udf("binary")
    def encode_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = ByteBpe(tokenizer_bc.value)
        for chunks in batches:
            packed_ids = (
                tokenizer.encode(chunk.as_py())
                .astype(np.min_scalar_type(tokenizer.size))
                .tobytes()
                for chunk in chunks
            )
            yield pa.array(packed_ids, pa.binary())

    chunk_hashes = materialize_step(
        texts.select("key", "data").mapInArrow(
            hash_chunks, "key long, chunks array<long>"
        )
    )
    occurrences = chunk_hashes.select("key", explode("chunks").alias("chunk"))
    duplicates = (
        occurrences.groupBy("chunk")
        .agg(count("*").alias("uses"), F.min("key").alias("key"))
        .filter(col("uses") > 1)
    )
    chunk_sources = materialize_step(
        duplicates.groupBy("key").agg(collect_list("chunk").alias("chunks"))
    )
    source_texts = (
        texts.select("key", "data")
        .filter(build_bitmap_filter(chunk_sources, "key")("key"))
        .dropDuplicates(["key"])
        .join(chunk_sources, "key")
    )
    chunks = source_texts.mapInArrow(
        extract_chunks, "chunk long, data binary"
    ).distinct()
    encoded_chunks = chunks.select("chunk", encode_chunks("data").alias("ids"))
    return (
        lookup_join(occurrences.distinct(), encoded_chunks, "chunk", "inner")
        .groupBy("key")
        .agg(collect_list("ids").alias("shared"))
    )


def _hash_chunk(chunk: bytes) -> int:
    return xxhash.xxh3_64_intdigest(chunk) - 2**63


def split_into_chunks(data: bytes, chunk_bytes: int) -> list[bytes]:
    """Split UTF-8 text at character boundaries about every ``chunk_bytes``, using a 32-byte rolling gear hash."""
    rolling_hash = _GEAR_TABLE[np.frombuffer(data, np.uint8)]
    for shift in (1, 2, 4, 8, 16):
        rolling_hash[shift:] += rolling_hash[:-shift] << np.uint32(shift)
    boundaries = [0]
    for offset in [
        *np.flatnonzero(rolling_hash <= (2**32 - 1) // chunk_bytes).tolist(),
        len(data),
    ]:
        offset = find_char_boundary(data, offset)
        while offset - boundaries[-1] > chunk_bytes * _SPREAD:
            boundaries.append(
                find_char_boundary(data, boundaries[-1] + chunk_bytes * _SPREAD)
            )
        if offset - boundaries[-1] > (
            chunk_bytes // _SPREAD if offset < len(data) else 0
        ):
            boundaries.append(offset)
    return [data[start:stop] for start, stop in pairwise(boundaries)]


def merge_chunk_encodings(
    tokenizer: ByteBpe, chunks: list[bytes], cache: Mapping[bytes, np.ndarray]
) -> np.ndarray:
    """Return the token ids of the concatenated chunks, reusing the per-chunk encodings in ``cache``.

    The text around each chunk boundary is re-encoded in a window that expands until both ends are
    safe split points and its first and last tokens match the ones they replace.
    """
    encodings = [
        cache[chunk] if chunk in cache else tokenizer.encode(chunk) for chunk in chunks
    ]
    data = b"".join(chunks)
    raw_ids = np.concatenate([np.zeros(0, np.uint32), *encodings])
    offsets = tokenizer.offsets(raw_ids)

    def find_safe_split(start: int, step: int, limit: int) -> int:
        return next(
            (
                i
                for i in range(start, limit, step)
                if tokenizer.is_stable(data, int(offsets[i]))
            ),
            limit,
        )

    segments, cursor = [], 0
    for boundary in accumulate(map(len, encodings[:-1])):
        if boundary <= cursor:
            continue
        low = boundary
        high = boundary
        margin = 2
        converged = False
        while not converged:
            low = find_safe_split(low - margin, -1, cursor)
            high = find_safe_split(high + margin, 1, len(raw_ids))
            window_ids = tokenizer.encode(data[offsets[low] : offsets[high]])
            converged = (low == cursor or window_ids[0] == raw_ids[low]) and (
                high == len(raw_ids) or window_ids[-1] == raw_ids[high - 1]
            )
            margin *= 2
        segments += [raw_ids[cursor:low], window_ids]
        cursor = high
    return np.concatenate([*segments, raw_ids[cursor:]])


def decode(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``text`` by decoding ``ids``, including special tokens.

    Null lists decode to an empty string, null and unknown ids are skipped, and a truncated character becomes U+FFFD.
    """
    tokenizer_bc = broadcast_tokenizer(encoded_docs.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = ByteBpe(tokenizer_bc.value)
        for id_lists in batches:
            flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
            offsets = accumulate(
                id_lists.value_lengths().fill_null(0).to_pylist(), initial=0
            )
            yield pa.array(
                (
                    _decode_ids(tokenizer, flat_ids[start:stop])
                    for start, stop in pairwise(offsets)
                ),
                pa.string(),
            )

    return encoded_docs.withColumn("text", decode_batches("ids"))
