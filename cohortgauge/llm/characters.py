"""Executor-side utilities for code point arrays and word hashing.

Text can run for megabytes without whitespace. Only its code points and flags are held fully in
memory, about a dozen bytes per character; all arithmetic is done in fixed-size chunks.
"""

import sys
import unicodedata
from enum import IntFlag

import numpy as np

WINDOW = 2**17

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_TABLES: dict[str, np.ndarray] = {}


class CharClass(IntFlag):
    """Character class flags. ``LOWER`` also covers letters from scripts that have no case."""

    SPACE = 0
    LOWER = 1
    UPPER = 2
    MARK = 4
    DIGIT = 8
    STOP = 16
    SYMBOL = 32
    LETTER = LOWER | UPPER


def to_code_points(text: bytes) -> np.ndarray:
    """Decode UTF-8 text to an array of code points, padded with a space at each end."""
    padded = f" {text.decode(errors='replace')} "
    return np.frombuffer(padded.encode("utf-32-le"), np.uint32)


def classify_chars(code_points: np.ndarray) -> np.ndarray:
    """Return the ``CharClass`` of each code point."""
    return _lookup_in_chunks(_get_lookup_tables()["kind"], code_points)


def lower(code_points: np.ndarray) -> np.ndarray:
    """Convert each code point to lower case."""
    return _lookup_in_chunks(_get_lookup_tables()["lower"], code_points)


def word_bounds(word_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of each run of true values. Both mask ends must be false."""
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    return boundaries[::2], boundaries[1::2]


def hash_words(code_points: np.ndarray, word_mask: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each word by summing its (character, position) hashes."""
    starts, ends = word_bounds(word_mask)
    hashes = np.zeros(len(starts), np.uint64)
    for chunk_start in range(0, len(code_points), WINDOW):
        chunk_end = chunk_start + WINDOW
        word_slice = slice(
            ends.searchsorted(chunk_start, "right"), starts.searchsorted(chunk_end)
        )
        clipped_starts = np.maximum(starts[word_slice], chunk_start)
        lengths = np.minimum(ends[word_slice], chunk_end) - clipped_starts
        offsets = lengths.cumsum() - lengths
        chars = code_points[chunk_start:chunk_end][word_mask[chunk_start:chunk_end]]
        positions = np.arange(len(chars)) + (
            clipped_starts - starts[word_slice] - offsets
        ).repeat(lengths)
        char_hashes = scrambled((positions << 21 | chars).view(np.uint64))
        hashes[word_slice] += np.add.reduceat(char_hashes, offsets)
    return hashes


def scrambled(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + _GOLDEN
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _lookup_in_chunks(table: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    starts = range(0, len(code_points), WINDOW)
    return np.concatenate(
        [table.take(code_points[start : start + WINDOW]) for start in starts]
    )


def _classify_char(character: str) -> CharClass:
    if character.isspace():
        return CharClass.SPACE
    if character.isalpha():
        return CharClass.UPPER if character.isupper() else CharClass.LOWER
    if character in ".,;:":
        return CharClass.STOP
    return {"M": CharClass.MARK, "N": CharClass.DIGIT}.get(
        unicodedata.category(character)[0], CharClass.SYMBOL
    )


def _get_lookup_tables() -> dict[str, np.ndarray]:
    """Return the character class and lower-case lookup tables, built once per process."""
    if not _TABLES:
        class_table = np.full(sys.maxunicode + 1, CharClass.SYMBOL, np.uint8)
        lowercase_table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        # The first two Unicode planes contain all alphabets; the next two contain only ideographs.
        characters = list(map(chr, range(0x20000)))
        class_table[:0x20000] = [_classify_char(character) for character in characters]
        class_table[0x20000:0x40000] = CharClass.LOWER
        lowercase_table[:0x20000] = [
            ord(character.lower()[0]) for character in characters
        ]
        _TABLES.update(kind=class_table, lower=lowercase_table)
    return _TABLES
