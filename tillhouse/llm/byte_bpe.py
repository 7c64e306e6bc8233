"""Byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file, with detection of safe split points."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tillhouse.llm.arrays import byte_lengths, concatenated_bytes
from tillhouse.runtime.tasks import register_module_by_value

register_module_by_value(__name__)

# The byte-level pre-tokenizer regex. BPE merges never cross pre-token boundaries.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Character pairs that never share a pre-token and are not affected by the pre-tokenizer's lookahead.
_SAFE_SPLIT_PATTERN = re.compile(
    r"\S[ \t-\r]|[^\W_][!-/:-@\[-`{-~、。，！？]|[!-/:-~][0-9]|[0-9][A-Za-z]"
)
# Bytes that map to their own code point in the vocabulary; the rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_MAX_UTF8_CHAR_BYTES = 4


def default_tokenizer_path() -> str:
    """Return the path of the 50k byte-level vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate that a tokenizer supports encoding text in chunks, then broadcast its JSON definition."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or model["dropout"]
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )
    if not is_supported:
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer that leaves its text unchanged"
        )
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)):
        raise ValueError(
            f"{path} does not number its tokens in the order of its merges"
        )
    return spark.sparkContext.broadcast(tokenizer_json)


def find_char_boundary(data: bytes, offset: int) -> int:
    """Return the nearest UTF-8 character boundary at or before ``offset``."""
    offset = min(offset, len(data))
    while offset < len(data) and data[offset] & 0xC0 == 0x80:
        offset -= 1
    return offset


class ByteBpe:
    """BPE tokenizer whose ids match ``tokenizers`` with no special tokens inserted, truncation or padding.

    Merges run in ``tiktoken``, which is five times as fast. Special tokens that appear in the input
    are encoded to their own ids, matching the ``tokenizers`` default.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        codepoint_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        id_to_bytes = {rank: token for token, rank in ranks.items()}
        id_to_bytes |= {rank: text.encode() for text, rank in special_tokens.items()}
        self._definition = tokenizer_json
        self._merger = tiktoken.Encoding(
            "byte_bpe",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._special = [text.encode() for text in special_tokens]
        self._tokens = pa.array(
            [id_to_bytes.get(rank, b"") for rank in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )
        self._lengths = byte_lengths(self._tokens)
        self.size = len(self._tokens)

    def encode(self, data: bytes) -> np.ndarray:
        """Encode UTF-8 bytes to token ids."""
        text = data.decode()
        try:
            return self._merger.encode_to_numpy(
                text, allowed_special="all", disallowed_special=()
            )
        except ValueError:
            # tiktoken's regex engine fails on about a million consecutive whitespace characters.
            tokenizer = tokenizers.Tokenizer.from_str(self._definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return np.array(
                tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes."""
        return concatenated_bytes(self._tokens.take(ids)).tobytes()

    def offsets(self, ids: np.ndarray, start: int = 0) -> np.ndarray:
        """Return the start byte offset of each token, followed by the end offset of the last."""
        return np.cumsum(np.append(start, self._lengths[ids]))

    def is_stable(self, data: bytes, offset: int) -> bool:
        """Return whether ``offset`` is a safe split point, where each side tokenizes independently.

        This holds between two characters that always fall in different pre-tokens, outside special
        tokens. Between two safe split points, any substring therefore has the same tokens as the
        full text.
        """
        if offset in (0, len(data)):
            return True
        if data[offset] & 0xC0 == 0x80:
            return False
        prev_char = data[max(offset - _MAX_UTF8_CHAR_BYTES, 0) : offset].decode(
            errors="ignore"
        )[-1]
        next_char = data[offset : offset + _MAX_UTF8_CHAR_BYTES].decode(
            errors="ignore"
        )[0]
        return bool(_SAFE_SPLIT_PATTERN.match(prev_char + next_char)) and not any(
            token in data[max(offset - len(token) + 1, 0) : offset + len(token) - 1]
            for token in self._special
        )
