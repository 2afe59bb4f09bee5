"""Common interface over tokenizer files for encoding text and finding safe split points.

The tokenizer libraries use up to 200 bytes of memory per input byte, so long texts are encoded in
chunks. Only a span with no tokenizer boundary, such as megabytes of consecutive letters, has to be
encoded in a single call and incurs the full memory cost.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import regex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

STRETCH_CHARACTERS = 2**14

# The letters of the Latin, Greek and Cyrillic alphabets.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PUNCTUATION = b'!"#$%&()*+,-./:;?'
# Sentinel character that never merges with its neighbours in a SentencePiece model.
_GUARD = "\0"
_LIKELY_CUT = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=.)|(?<=\S)(?=\s)")
# Characters of context on each side when validating a split, enough to cover any special token.
# Using two sizes detects boundaries that depend on the start offset.
_CONTEXTS = (64, 67)
# Word-by-word encoding is only enabled if it gives the same ids as encoding this text in one call.
_PROBE = "It's  a Café, 12 345 .\n\n  a-b/c!\nÉ (ΟΔΟΣ é ́x) 'll of the   end \t "


class Vocabulary(ABC):
    """A tokenizer that is serialised to the executors as its file contents."""

    @abstractmethod
    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""

    @abstractmethod
    def word_bounds(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of UTF-8 byte offsets, about one per word, where splitting preserves ids."""

    def encode(self, text: str) -> Sequence[int]:
        """Encode a full text as token ids."""
        if len(text) <= STRETCH_CHARACTERS:
            return self._ids_of(text)
        return np.concatenate(
            [np.uint32(self._ids_of(chunk)) for chunk in self._stretches(text)]
        )

    def _stretches(self, text: str) -> Iterator[str]:
        start, search_from = 0, STRETCH_CHARACTERS
        while search_from < len(text) and (
            match := _LIKELY_CUT.search(text, search_from)
        ):
            search_from = match.start() + max(_CONTEXTS)
            if self._can_cut(text, match.start()):
                yield text[start : match.start()]
                start = match.start()
                search_from = match.start() + STRETCH_CHARACTERS
        yield text[start:]

    @abstractmethod
    def _ids_of(self, text: str) -> list[int]: ...

    @abstractmethod
    def _can_cut(self, text: str, place: int) -> bool: ...


class JsonVocabulary(Vocabulary):
    """A vocabulary loaded from a ``tokenizers`` JSON file. Encoding adds no special tokens.

    If ``special_tokens`` is true, special token strings in the input map to their ids; otherwise
    they are encoded as plain text.
    """

    def __init__(self, file: str, *, special_tokens: bool):
        self._definition = Path(file).read_text(encoding="utf-8")
        self._special_tokens = special_tokens

    def token_bytes(self) -> list[bytes]:
        # A byte-level vocabulary maps printable Latin-1 bytes to themselves and the remaining
        # bytes, in order, to code points starting at 256.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(printable)), start=256)
        )
        tokenizer = self._load()
        tokens = (
            tokenizer.id_to_token(n) or "" for n in range(tokenizer.get_vocab_size())
        )
        return [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ]

    def word_bounds(self, data: np.ndarray) -> np.ndarray:
        return _find_word_boundaries(data) & self._splits_at_words

    def _ids_of(self, text: str) -> list[int]:
        return (
            self._shortcut(text)
            or self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _can_cut(self, text: str, place: int) -> bool:
        def is_boundary(context_size: int) -> bool:
            halves = (
                text[max(place - context_size, 0) : place],
                text[place : place + context_size],
            )
            left, right, combined = (
                self._tokenizer.encode(part, add_special_tokens=False)
                for part in (*halves, "".join(halves))
            )
            n_words = len(set(left.word_ids)) + len(set(right.word_ids))
            return (
                n_words == len(set(combined.word_ids))
                and combined.ids == left.ids + right.ids
            )

        return self._splits_at_words and all(map(is_boundary, _CONTEXTS))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    @cached_property
    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _splits_at_words(self) -> bool:
        probe = " a ".join([*self._added_tokens, _PROBE]).encode()
        offsets = [
            0,
            *np.flatnonzero(_find_word_boundaries(np.frombuffer(probe, np.uint8))),
            len(probe),
        ]
        words = (probe[start:end].decode() for start, end in pairwise(offsets))
        per_word_ids = [token_id for word in words for token_id in self._ids_of(word)]
        return per_word_ids == self._ids_of(probe.decode())

    @cached_property
    def _shortcut(self) -> Callable[[str], list[int] | None]:
        """Fast path that passes alphabetic words directly to the model, for a 3x speedup.

        Only enabled if normalisation and pre-tokenization map such words character by character.
        """
        char_map = {
            c: pre_tokens[0]
            for c in _LETTERS
            if len(pre_tokens := self._pre_tokens(c)) == 1
        }
        letters = "".join(char_map)
        char_map[" "] = "".join(self._pre_tokens(" a")).removesuffix(
            char_map.get("a", "")
        )
        table = str.maketrans(char_map)
        tokenize = self._tokenizer.model.tokenize
        probes = [prefix + letters + letters[::-1] for prefix in ("", " ")]
        is_charwise = all(
            self._pre_tokens(probe) == [probe.translate(table)] for probe in probes
        )
        if not is_charwise or any(
            set(token) <= char_map.keys() for token in self._added_tokens
        ):
            return lambda text: None
        is_word = re.compile(f" ?[{letters}]+").fullmatch
        return lambda text: is_word(text) and [
            token.id for token in tokenize(text.translate(table))
        ]

    def _pre_tokens(self, text: str) -> list[str]:
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normaliser is None else normaliser.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = not self._special_tokens
        return tokenizer


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model with byte fallback, applied without its dummy prefix space."""

    def __init__(self, file: str):
        self._model = Path(file).read_bytes()
        processor = self._load()
        if not any(map(processor.is_byte, processor.encode(_GUARD))):
            raise ValueError(f"{file} does not spell unknown characters as bytes")

    def token_bytes(self) -> list[bytes]:
        processor = self._load()
        pieces = enumerate(
            map(processor.id_to_piece, range(processor.get_piece_size()))
        )
        return [
            (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else _piece_to_bytes(piece)
            )
            for token_id, piece in pieces
        ]

    def word_bounds(self, data: np.ndarray) -> np.ndarray:
        is_boundary = _find_word_boundaries(data)
        offsets = np.flatnonzero(is_boundary)
        is_boundary[offsets] = ~self._joined[data[offsets - 1], data[offsets]]
        return is_boundary

    def _ids_of(self, text: str) -> list[int]:
        # The sentinel prevents the dummy prefix space from merging with the text.
        return self._processor.encode(_GUARD + text)[len(self._opening) :]

    def _can_cut(self, text: str, place: int) -> bool:
        return not self._joined[
            _piece_to_bytes(text[place - 1])[-1], _piece_to_bytes(text[place])[0]
        ]

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return self._load()

    @cached_property
    def _opening(self) -> list[int]:
        return self._processor.encode(_GUARD)

    @cached_property
    def _joined(self) -> np.ndarray:
        """Lookup table of byte pairs that are adjacent in any piece. No merge spans other pairs."""
        is_adjacent = np.zeros((256, 256), bool)
        for pair in {pair for token in self.token_bytes() for pair in pairwise(token)}:
            is_adjacent[pair] = True
        return is_adjacent

    def _load(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)


def _piece_to_bytes(piece: str) -> bytes:
    return piece.replace("▁", " ").encode()


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets at which all word-splitting tokenizers split.

    Boundaries fall between a visible character and a space or newline, between a Latin letter and
    punctuation, and after a single newline.
    """
    before = np.append(np.uint8(0), data)
    after = np.append(data, np.uint8(0))
    follows_visible = (before > 0x20) & (before < 0x7F)
    follows_visible[1:] |= (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    is_boundary = follows_visible & (after == ord(" "))

    newline_offsets = np.flatnonzero(follows_visible & (after == ord("\n")))
    next_bytes = after[newline_offsets + 1]
    is_boundary[newline_offsets] = True
    is_boundary[newline_offsets + 1] = (next_bytes > 0x20) & (next_bytes < 0x7F) | (
        next_bytes == 0xC3
    )

    punct_offsets = np.flatnonzero((after >= ord("!")) & (after <= ord("?")))
    punct_offsets = punct_offsets[np.isin(after[punct_offsets], list(_PUNCTUATION))]
    prev_bytes = before[punct_offsets]
    lead_bytes = before[np.maximum(punct_offsets - 1, 0)]
    # All characters with lead byte C3 are letters, except for the signs × and ÷.
    is_accented = (lead_bytes == 0xC3) & ((prev_bytes | 0x20) != 0xB7)
    is_boundary[punct_offsets] |= is_accented | ((prev_bytes | 0x20) >= ord("a")) & (
        (prev_bytes | 0x20) <= ord("z")
    )
    return is_boundary
