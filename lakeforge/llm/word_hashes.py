"""Hash the words of many texts at once, straight from Arrow's UTF-8 buffers.

A word is a longest run of bytes that are not separators. Separators are
ASCII, so words never end inside a character. Every word becomes a 64-bit hash
of its bytes with A-Z folded to a-z; equal words have equal hashes in every
task and session. A hasher can also tell letter cases apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes hashed in one go; bounds the scratch arrays, whatever a text's length.
BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Splits texts at the given separator bytes and hashes the words."""

    def __init__(self, separators: bytes, fold_case: bool = True):
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        codes = np.arange(256, dtype=np.uint64)
        if fold_case:
            codes[65:91] += np.uint64(32)
        self.codes = np.where(self.is_word, mix(codes + np.uint64(1)), np.uint64(0))
        self._grow(BLOCK)

    def _grow(self, size: int) -> None:
        inverse = pow(_BASE, -1, 1 << 64)
        self.powers, self.inverses = (
            np.cumprod(np.append(np.uint64(1), np.full(size, base, np.uint64)), dtype=np.uint64)
            for base in (_BASE, inverse)
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of all texts in order, and where each text's words begin (one more entry at the end).

        Null and empty texts have no words.
        """
        data, offsets = utf8_bytes(texts)
        hashes, starts, at = [], [], 0
        inner = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
        while at < len(data):
            end = self._cut(data, inner, at)
            h, s = self._block(data[at:end], inner[np.searchsorted(inner, at):np.searchsorted(inner, end)] - at)
            hashes.append(h)
            starts.append(s + at)
            at = end
        if not hashes:
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)

    def _cut(self, data: np.ndarray, inner: np.ndarray, at: int) -> int:
        """End of the block that begins at ``at``: never inside a word."""
        end = at + BLOCK
        if end >= len(data):
            return len(data)
        gap = np.flatnonzero(~self.is_word[data[end - 4096:end]])
        if len(gap):
            return end - 4096 + int(gap[-1]) + 1
        while end < len(data):  # a huge word: go on to its end or the end of its text
            gap = np.flatnonzero(~self.is_word[data[end:end + BLOCK]])
            border = inner[np.searchsorted(inner, end):][:1]
            ends = [end + int(gap[0])] if len(gap) else []
            ends += [int(b) for b in border if b <= end + BLOCK]
            if ends:
                return max(min(ends), at + 1)
            end += BLOCK
        return len(data)

    def _block(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) >= len(self.powers):
            self._grow(len(data))
        word = self.is_word[data]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        ends = word.copy()
        ends[:-1] &= ~word[1:]
        begins[borders] = word[borders]
        ends[borders[borders > 0] - 1] = word[borders[borders > 0] - 1]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        sums = np.cumsum(self.codes[data] * self.powers[:len(data)], dtype=np.uint64)
        before = np.where(first > 0, sums[first - 1], np.uint64(0))
        return mix((sums[last] - before) * self.inverses[first]), first


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, one after the other, and where each text begins; a null counts as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def white_space_words(fold_case: bool = True) -> WordHasher:
    """Words are runs of anything but ASCII white space."""
    return WordHasher(_WHITE_SPACE, fold_case)


def letter_and_digit_words() -> WordHasher:
    """Words are runs of ASCII letters and digits and of all characters beyond ASCII."""
    return WordHasher(_NOT_ALPHANUMERIC)
