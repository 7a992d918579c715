"""Byte-level BPE encoding and decoding of DataFrames, with tiktoken-compatible token ids.

Both are row-wise and need no shuffle. The fixed-size vocabulary is broadcast, and each Python
worker caches its lazily built transducer across tasks.
"""

import base64
import sys
from array import array
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ranktide.llm.batches import broadcast_model, with_computed_columns
from ranktide.llm.transducer import MergeTransducer, Utf8StreamDecoder

# Pre-tokenization into separately encoded pieces: contractions, words, numbers, punctuation and
# whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hex code points of the letters and digits added after Unicode 16. tiktoken uses Unicode 16 and
# treats them as unassigned, whereas ``regex`` recognises them.
AFTER_UNICODE_16 = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()

# A code point that no version of Unicode will assign.
NONCHARACTER = 0xFFFF

# Maximum number of pieces in each worker's token id cache.
PIECE_CACHE_SIZE = 170_000

# Number of token ids decoded per batch.
ID_BATCH_SIZE = 4096


class _PackedIdCache(dict):
    """Cache of each piece's token ids as packed 32-bit integers, encoded on a cache miss."""

    def __init__(self, transducer: MergeTransducer) -> None:
        self._encode = transducer.encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= PIECE_CACHE_SIZE:
            self.clear()
        self[piece] = packed = array("i", self._encode(piece.encode())).tobytes()
        return packed


class Tokenizer:
    """A BPE tokenizer defined by ranked byte strings and a pre-tokenization pattern.

    Derived lookup tables are built lazily in each process.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must rank all 256 single bytes")
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a local ``.tiktoken`` file with one base64 token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern}

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` into token ids. Special tokens are not supported."""
        pieces = self._split(text)
        return np.frombuffer(
            b"".join(map(self._packed_ids.__getitem__, pieces)), np.intc
        )

    def decode_stream(
        self, ids: np.ndarray, step: int = ID_BATCH_SIZE
    ) -> Iterator[str]:
        """Yield the decoded text in batches of ``step`` ids. Unknown ids decode to U+FFFD."""
        unknown_id = len(self._spellings) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.intc
        )
        decoder = Utf8StreamDecoder()
        for start in range(0, len(lookup_ids), step):
            tokens = self._spellings.take(lookup_ids[start : start + step])
            yield decoder.feed(
                tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            )
        yield decoder.close()

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize ``text``, treating the ``AFTER_UNICODE_16`` characters as unassigned."""
        if not text.isascii():
            code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            if (is_newer := self._is_newer.take(code_points)).any():
                masked = np.where(is_newer, NONCHARACTER, code_points).astype("<u4")
                matches = self.pattern.finditer(masked.tobytes().decode("utf-32-le"))
                return [text[match.start() : match.end()] for match in matches]
        return self.pattern.findall(text, concurrent=False)

    @cached_property
    def _is_newer(self) -> np.ndarray:
        mask = np.zeros(sys.maxunicode + 1, bool)
        for first, _, last in (
            hex_range.partition("-") for hex_range in AFTER_UNICODE_16
        ):
            mask[int(first, 16) : int(last or first, 16) + 1] = True
        return mask

    @cached_property
    def _packed_ids(self) -> _PackedIdCache:
        return _PackedIdCache(MergeTransducer(self.ranks))

    @cached_property
    def _spellings(self) -> pa.Array:
        id_to_token = ["\N{REPLACEMENT CHARACTER}".encode()] * (
            max(self.ranks.values()) + 2
        )
        for token, rank in self.ranks.items():
            id_to_token[rank] = token
        return pa.array(id_to_token, pa.binary())


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``docs``, replacing the ``text`` column with ``token_ids``.

    Rows are encoded independently, so duplicates are preserved. Null or empty text produces an
    empty array, and invalid UTF-8 bytes are encoded as U+FFFD.
    """
    tokenizer_bc = broadcast_model(docs, tokenizer)

    def encode_row(data: bytes) -> tuple[np.ndarray]:
        return (tokenizer_bc.value.encode(data.decode(errors="replace")),)

    return with_computed_columns(
        docs, ["text"], "token_ids array<int>", encode_row, drop=["text"]
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace the ``token_ids`` column with the decoded ``text``; the inverse of ``encode``.

    A null or empty array decodes to an empty string. Null or unknown ids and truncated UTF-8
    sequences become U+FFFD.
    """
    tokenizer_bc = broadcast_model(df, tokenizer)

    def decode_row(ids: np.ndarray | None) -> tuple[str]:
        return ("" if ids is None else "".join(tokenizer_bc.value.decode_stream(ids)),)

    return with_computed_columns(
        df, ["token_ids"], "text string", decode_row, drop=["token_ids"]
    )
