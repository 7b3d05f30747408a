"""Hash all words of many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

#: ASCII letters in lower case and digits are kept, other ASCII separates
#: words, and bytes of other characters belong to words.
_WORD_BYTES = bytes(
    c if c >= 128 or chr(c).isdigit() or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 32
    for c in range(256)
)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SEGMENT = 1 << 20
_TEXT_BYTES = 1 << 21


def word_bytes(text: str) -> list[bytes]:
    """The text's words in UTF-8, with only A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split()


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Polynomial hashes of words, from running sums over the bytes of a segment."""

    def __init__(self) -> None:
        self._grow(_SEGMENT + 1)

    def _grow(self, n: int) -> None:
        powers = np.full(n, _BASE, np.uint64)
        inverse = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        powers[0] = inverse[0] = 1
        self.powers, self.inverse = np.cumprod(powers), np.cumprod(inverse)

    def __call__(self, texts: Sequence[str], fold: Callable[[str], str] = str.lower) -> tuple[np.ndarray, np.ndarray]:
        """All words' hashes in order, and the number of words of each text.

        ``fold`` says how letters beyond ASCII compare: in lower case, or with ``str`` as they are.
        """
        parts = [fold(text).encode("utf-8", "replace").translate(_WORD_BYTES) for text in texts]
        joined = b" ".join(parts) + b" "
        stops = np.cumsum([len(p) + 1 for p in parts])
        hashes, starts, at = [], [], 0
        while at < len(joined):
            cut = joined.find(b" ", min(at + _SEGMENT, len(joined) - 1)) + 1
            found, first = self._segment(np.frombuffer(joined, np.uint8, cut - at, at))
            hashes.append(found)
            starts.append(first + at)
            at = cut
        starts = np.concatenate(starts)
        before = np.searchsorted(starts, stops)
        return np.concatenate(hashes), np.diff(before, prepend=0)

    def _segment(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) >= len(self.powers):
            self._grow(2 * len(data))
        edge = np.flatnonzero(np.diff(data != 32, prepend=False))  # starts and stops in turn; a space ends the data
        start, stop = edge[::2], edge[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data.astype(np.uint64) * self.powers[: len(data)], out=sums[1:])
        return mixed((sums[stop] - sums[start]) * self.inverse[start]), start


def in_small_groups(sizes: Sequence[int], most: int = _TEXT_BYTES) -> Iterator[slice]:
    """Consecutive slices of texts with at most ``most`` characters each, or one text."""
    start = total = 0
    for i, n in enumerate(sizes):
        if i > start and total + n > most:
            yield slice(start, i)
            start, total = i, 0
        total += n
    if len(sizes) > start:
        yield slice(start, len(sizes))


def shingles(words: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within a text, and the text of each.

    A text with fewer words is one shorter run; one without words has none.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - place
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    value = np.zeros(len(words), np.uint64)
    for k in range(length):
        value = mixed(value * np.uint64(3) + np.where(left > k, padded[k : k + len(words)], np.uint64(k)))
    whole = (left >= length) | (place == 0)
    return value[whole], text[whole]
