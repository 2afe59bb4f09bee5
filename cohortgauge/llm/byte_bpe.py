"""Backtracking byte-level BPE encoder whose output exactly matches merge-based BPE.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to
the same two tokens. The encoder therefore takes the longest match at each position and backtracks
to shorter tokens when a pair is incompatible. Failed positions are never revisited, so the running
time is linear in the text length. Bytes are stored as Latin-1 characters, because the Aho-Corasick
automaton used for token matching operates on strings.
"""

import base64
import io
import re
from array import array
from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import cached_property
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cohortgauge.llm.tasks import PASSAGE_BYTES, CachedBroadcast, apply_text_udf

# GPT-2 style pre-tokenizer pattern, which splits text into pieces that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hex code points of the letters and numbers added after Unicode 16. The regex package recognises
# them, but tiktoken treats them as unassigned when splitting text.
_NEW_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEW_UNICODE_CLASS = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEW_UNICODE_RANGES
)
# The first character class is a fast check that excludes the Latin, Greek and Cyrillic alphabets.
_NEW_UNICODE_PATTERN = re.compile(rf"[^\x00-\u052f](?<=[{_NEW_UNICODE_CLASS}])")
_UNASSIGNED_CHAR = "\uffff"

_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHE_KEY_LENGTH = 48

Ranks = Mapping[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Read a vocabulary file with a Base64 token and its rank on each line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    docs_df: DataFrame,
    ranks: Ranks,
    *,
    text: str = "text",
    output: str = "ids",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add an array column with the token ids of each full text, without special tokens.

    Null and empty texts produce an empty array. Rows are encoded independently, so duplicate rows,
    nulls in other columns and empty input pass through. An existing ``output`` column is replaced.
    """
    broadcast_encoder = CachedBroadcast(docs_df.sparkSession, Encoder(ranks, pattern))
    ids = apply_text_udf(
        lambda content: broadcast_encoder.value.encode(content),
        text,
        "array<int>",
        once=True,
    )
    return docs_df.withColumn(output, ids)


def decode(
    docs_df: DataFrame, ranks: Ranks, *, ids: str = "ids", output: str = "bytes"
) -> DataFrame:
    """Add a binary column with the decoded bytes of each array of token ids.

    A null or empty array decodes to empty bytes; one with a null or unknown id decodes to null.
    """
    broadcast_vocabulary = CachedBroadcast(
        docs_df.sparkSession, _build_decode_table(ranks)
    )

    @arrow_udf("binary")
    def decode_batch(rows: pa.Array) -> pa.Array:
        return pa.array(
            [_joined(broadcast_vocabulary.value, row.values) for row in rows],
            pa.binary(),
        )

    return docs_df.withColumn(output, decode_batch(ids))


def encode_and_decode(
    docs_df: DataFrame,
    ranks: Ranks,
    *,
    text: str = "text",
    output: str = "coded",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add a struct column with each text's encoded ``ids`` and their decoded ``bytes``.

    Useful for validating a vocabulary: it needs one Python worker per task, whereas calling
    ``encode`` and then ``decode`` needs two.
    """
    broadcast_codec = CachedBroadcast(
        docs_df.sparkSession, (Encoder(ranks, pattern), _build_decode_table(ranks))
    )

    def round_trip(content: bytes) -> tuple[np.ndarray, bytes]:
        encoder, vocabulary = broadcast_codec.value
        ids = encoder.encode(content)
        return ids, _joined(vocabulary, pa.array(ids))

    return docs_df.withColumn(
        output, apply_text_udf(round_trip, text, "ids array<int>, bytes binary")
    )


def _build_decode_table(ranks: Ranks) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _joined(vocabulary: pa.Array, ids: pa.Array | None) -> bytes | None:
    if not ids:
        return b""
    try:
        tokens = vocabulary.take(ids)
    except pa.ArrowIndexError:
        return None
    _, _, data = tokens.buffers()
    return (
        None if tokens.null_count else data[: tokens.total_values_length].to_pybytes()
    )


class _BoundedCache(dict):
    """Caches a function's results for short keys, evicting all entries when full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: Hashable) -> object:
        value = self._function(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class Encoder:
    """Executor-side BPE encoder. Its automaton and caches are built lazily on first use."""

    def __init__(self, ranks: Ranks, pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("a split pattern must not have capturing groups")

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text as token ids."""
        buffer = io.BytesIO()
        buffer.writelines(map(self._ids_of.__getitem__, self.split(text)))
        return np.frombuffer(buffer.getvalue(), np.int32)

    def split(self, text: bytes) -> Iterable[str]:
        """Return the split pattern's matches in UTF-8 text, using Unicode 16 character classes."""
        content = text.decode(errors="replace")
        masked = (
            content
            if content.isascii()
            else _NEW_UNICODE_PATTERN.sub(_UNASSIGNED_CHAR, content)
        )
        if len(text) <= PASSAGE_BYTES and masked == content:
            return self._pattern.findall(content, concurrent=False)
        # Slower, but keeps only one piece in memory at a time and restores the masked characters.
        return (
            content[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        )

    @cached_property
    def _ids_of(self) -> Mapping[str, bytes]:
        return _BoundedCache(self._encode_piece)

    @cached_property
    def _compatible(self) -> Mapping[tuple[str, str], bool]:
        return _BoundedCache(self._stays_apart)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self._ranks:
            automaton.add_word(token, (len(token) - 1, token))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _shorter(self) -> Mapping[str, str]:
        """Map each multi-byte token to its longest proper prefix in the vocabulary."""
        return {
            token: next(
                token[:-n] for n in range(1, len(token)) if token[:-n] in self._ranks
            )
            for token in self._ranks
            if len(token) > 1
        }

    def _encode_piece(self, piece: str) -> bytes:
        piece = piece.encode().decode("latin-1")
        tokens = [piece] if piece in self._ranks else self._backtrack(piece)
        return array("i", [self._ranks[token] for token in tokens]).tobytes()

    def _backtrack(self, piece: str) -> list[str]:
        compatible = self._compatible
        longest_prefix = self._shorter
        size = len(piece)
        # Matches are ordered by end position, so the last match for each start is the longest.
        longest_match = [""] * size
        for last_index, (offset, token) in self._automaton.iter(piece):
            longest_match[last_index - offset] = token

        tokens: list[str] = []
        failed_positions = set()
        start, token = 0, longest_match[0]
        while True:
            end = start + len(token)
            if end not in failed_positions and (
                not tokens or compatible[tokens[-1], token]
            ):
                tokens.append(token)
                if end == size:
                    return tokens
                start, token = end, longest_match[end]
            elif token in longest_prefix:
                token = longest_prefix[token]
            else:
                failed_positions.add(start)
                token = tokens.pop()
                start -= len(token)

    def _stays_apart(self, pair: tuple[str, str]) -> bool:
        """Check whether merging a token pair's bytes, lowest rank first, reproduces the pair."""
        get_rank = self._ranks.get
        parts = list("".join(pair))
        ranks = [get_rank(left + right, inf) for left, right in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) < inf:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index > 0:
                ranks[index - 1] = get_rank(parts[index - 1] + parts[index], inf)
            if index < len(ranks):
                ranks[index] = get_rank(parts[index] + parts[index + 1], inf)
        return tuple(parts) == pair
