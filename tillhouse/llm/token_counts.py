"""Exact token counts for texts of any length, using overlap resynchronisation.

Each text is encoded in overlapping chunks, so a task holds the tokens of only two chunks instead of
the entire document. No shuffle is required.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from tillhouse.llm.byte_bpe import ByteBpe, broadcast_tokenizer, find_char_boundary
from tillhouse.llm.columns import sanitize_utf8
from tillhouse.runtime.tasks import register_module_by_value

register_module_by_value(__name__)


def with_token_counts(
    docs_df: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = 16384,
    overlap_bytes: int = 64,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, plus the diagnostics ``n_chunks`` and ``n_widenings``.

    ``tokenizer_path`` points to a byte-level BPE file. Null or empty text has no tokens. All rows
    are preserved, including duplicates, and existing columns with these four names are overwritten.
    """
    if chunk_bytes < 4 or overlap_bytes < 1:
        raise ValueError("A chunk must hold a character, and chunks must overlap")
    tokenizer_broadcast = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    @arrow_udf("array<long>")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = ByteBpe(tokenizer_broadcast.value)
        for texts in batches:
            batch_counts = [
                count_tokens(tokenizer, text.as_py(), chunk_bytes, overlap_bytes)
                for text in texts
            ]
            yield pa.array(batch_counts, pa.list_(pa.int64()))

    text_bytes = sanitize_utf8().cast("binary")
    token_stats = count_tokens_udf(text_bytes)
    return docs_df.withColumns(
        {
            "n_bytes": length(text_bytes).cast("long"),
            "n_tokens": token_stats[0],
            "n_chunks": token_stats[1],
            "n_widenings": token_stats[2],
        }
    )


def count_tokens(
    tokenizer: ByteBpe, data: bytes, chunk_bytes: int, overlap_bytes: int
) -> tuple[int, int, int]:
    """Return the number of tokens, spliced chunks and overlap doublings for a text.

    Adjacent chunks are spliced at the last stable token boundary they share. If there is none, the
    second chunk is re-encoded with twice the overlap. In the worst case it starts at the previous
    splice and replaces the first chunk.
    """

    def get_token_offsets(start: int, stop: int) -> np.ndarray:
        start = find_char_boundary(data, start)
        stop = find_char_boundary(data, stop)
        return tokenizer.offsets(tokenizer.encode(data[start:stop]), start)

    n_tokens, n_chunks, n_widenings = 0, 1, 0
    left = get_token_offsets(0, chunk_bytes)
    overlap = overlap_bytes
    while left[-1] < len(data):
        right = get_token_offsets(
            max(left[0], left[-1] - overlap), left[-1] + max(chunk_bytes, overlap)
        )
        common_offsets = np.intersect1d(
            left[left >= right[0]], right[right <= left[-1]], assume_unique=True
        )
        splice_offset = next(
            (
                offset
                for offset in common_offsets[::-1].tolist()
                if tokenizer.is_stable(data, offset)
            ),
            None,
        )
        if splice_offset is None:
            overlap = 2 * overlap
            n_widenings = n_widenings + 1
        else:
            n_tokens = n_tokens + int(left.searchsorted(splice_offset))
            n_chunks = n_chunks + 1
            left = right[right.searchsorted(splice_offset) :]
            overlap = overlap_bytes
    return n_tokens + len(left) - 1, n_chunks, n_widenings
