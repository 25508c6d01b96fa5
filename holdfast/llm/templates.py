"""Tokenise texts into templates with number, name and unit placeholders, and hash their n-grams."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

WORD, NUMBER, NAME, UNIT = range(4)

# English words for numbers and for units of measure.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen
fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
ninety hundred thousand million billion dozen"""
UNIT_WORDS = """mm cm km meter meters metre metres kilometer kilometers kilometre kilometres inch
inches foot feet yard yards mile miles mph kph mg kg gram grams kilogram kilograms ton tons ounce
ounces oz pound pounds lb lbs ml liter liters litre litres gallon gallons cup cups second seconds
minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro
euros yen rupee rupees usd eur gbp percent degree degrees celsius fahrenheit"""
# Common sentence-initial words that are not treated as names when capitalised.
SENTENCE_OPENERS = """a after all an and are as at before but by calculate can compute do does each
every find for from given he her his how i if in is it its let of on our she so solve suppose that
the their then there these they this to was we what when where which while who why with you"""
# Pronouns vary with the names they refer to, so all are normalised to the first entry.
PRONOUNS = "they he she him her them his hers their"

_OTHER, _LOWER, _UPPER, _DIGIT, _IDEOGRAPH = range(5)
# Scan in chunks that end at whitespace to bound memory use on long texts.
_CHUNK_PATTERN = re.compile(r".{1,262144}\S*", re.DOTALL)
_CHARACTER_BASE = 0x9E3779B97F4A7C15
_TOKEN_BASE = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class Tokens:
    """Tokens of a batch of texts, as parallel arrays of text index, case-folded hash and kind.

    A token is `attached` if a single space or hyphen separates it from the previous token in the
    same text.
    """

    text: np.ndarray
    value: np.ndarray
    kind: np.ndarray
    attached: np.ndarray

    def merged(self, *slots: int) -> Tokens:
        """Merge runs of attached tokens of the same kind (e.g. `Mary Ann`) for kinds in `slots`."""
        mergeable = (
            self.attached
            & (self.kind == np.roll(self.kind, 1))
            & np.isin(self.kind, slots)
        )
        if not mergeable.any():
            return self
        starts = np.flatnonzero(~mergeable)
        values = np.add.reduceat(self.value, starts)
        return Tokens(
            self.text[starts], values, self.kind[starts], self.attached[starts]
        )

    def template(self, *slots: int) -> np.ndarray:
        """Return the token hashes, substituting the kind as a placeholder for kinds in `slots`."""
        return np.where(np.isin(self.kind, slots), self.kind, self.value)


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of `window_size` values."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        hashes += values[offset : offset + num_windows]
        hashes *= _TOKEN_BASE
    return hashes


class Tokeniser:
    """Vectorised tokeniser that splits texts into runs of letters, numbers and single ideographs.

    Token hashes ignore case, and punctuation and whitespace between tokens are dropped. Capitalised
    words are classified as names.
    """

    def __init__(self):
        characters = list(map(chr, range(0x10000)))
        self.classes = np.array(list(map(_classify_character, characters)), np.uint8)
        self.folded = np.array(
            [ord(char.casefold()[0]) for char in characters], np.uint32
        )
        self.powers = self.inverse_powers = np.empty(0, np.uint64)
        lexicons = {WORD: SENTENCE_OPENERS, NUMBER: NUMBER_WORDS, UNIT: UNIT_WORDS}
        self.listed = {
            kind: self._by_shape([words]).value for kind, words in lexicons.items()
        }
        self.pronouns = self._by_shape([PRONOUNS]).value

    def __call__(self, texts: Sequence[str]) -> Tokens:
        tokens = self._by_shape(texts)
        known_hashes = np.concatenate([*self.listed.values(), self.pronouns])
        candidates = np.flatnonzero(
            np.isin(tokens.value >> 48, known_hashes >> 48, kind="table")
        )
        for kind, values in self.listed.items():
            tokens.kind[candidates[np.isin(tokens.value[candidates], values)]] = kind
        tokens.value[candidates[np.isin(tokens.value[candidates], self.pronouns)]] = (
            self.pronouns[0]
        )
        return tokens

    def _by_shape(self, texts: Sequence[str]) -> Tokens:
        texts = [text.replace("ß", "ss") for text in texts]
        chunks = map(self._scan, _CHUNK_PATTERN.finditer(" ".join([*texts, " "])))
        starts, stops, values, kinds, has_sep = map(np.concatenate, zip(*chunks))
        text_ends = starts.searchsorted(np.cumsum([len(text) + 1 for text in texts]))
        text_ids = np.repeat(np.arange(len(texts)), np.diff(text_ends, prepend=0))
        attached = (
            has_sep
            & (starts == np.roll(stops, 1) + 1)
            & (text_ids == np.roll(text_ids, 1))
        )
        return Tokens(text_ids, values, kinds, attached)

    def _scan(self, chunk: re.Match) -> tuple[np.ndarray, ...]:
        """Return each token's start, stop, hash, kind and whether it follows a space or hyphen."""
        codes = np.frombuffer(f" {chunk[0]}  ".encode("utf-32-le"), np.uint32)
        classes = self.classes.take(codes, mode="clip")
        digits = np.flatnonzero(classes == _DIGIT)
        before_sep = digits[
            (classes[digits + 2] == _DIGIT) & np.isin(codes[digits + 1], list(b".,"))
        ]
        classes[before_sep + 1] = _DIGIT
        uncased = classes - (classes == _UPPER)
        boundaries = (
            np.flatnonzero((uncased[1:] != uncased[:-1]) | (uncased[1:] == _IDEOGRAPH))
            + 1
        )
        is_token = classes[boundaries] != _OTHER
        starts = boundaries[is_token]
        stops = np.roll(boundaries, -1)[is_token]
        first = classes[starts]
        second = classes[starts + 1]
        kinds = NUMBER * (first == _DIGIT) + NAME * (
            (first == _UPPER) & (second == _LOWER)
        )
        values = self._hashes(codes, boundaries)[is_token]
        has_sep = np.isin(codes[starts - 1], list(b" -"))
        offset = chunk.start() - 1
        return offset + starts, offset + stops, values, kinds.astype(np.uint8), has_sep

    def _hashes(self, codes: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Compute polynomial hashes of the case-folded characters between adjacent boundaries."""
        if len(self.powers) < len(codes):
            self.powers, self.inverse_powers = (
                np.cumprod(
                    np.full(len(codes), pow(_CHARACTER_BASE, sign, 2**64), np.uint64)
                )
                for sign in (1, -1)
            )
        terms = self.folded.take(codes, mode="clip") * self.powers[: len(codes)]
        sums = np.add.reduceat(terms, boundaries) * self.inverse_powers[boundaries - 1]
        return (sums ^ (sums >> 32)) * _TOKEN_BASE


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return _IDEOGRAPH
    if category[0] in "LM":
        return _UPPER if category in ("Lu", "Lt") else _LOWER
    return _DIGIT if category == "Nd" else _OTHER
