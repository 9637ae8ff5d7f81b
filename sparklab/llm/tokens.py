"""Words of whole Arrow text columns as 64-bit hashes, computed by NumPy on
the UTF-8 bytes.  Memory follows a fixed segment of bytes, not the text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 20

_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; one to one."""
    x = (x ^ (x >> np.uint64(32))) * _K1
    x = (x ^ (x >> np.uint64(29))) * _K2
    return x ^ (x >> np.uint64(32))


def byte_class(separators: bytes) -> np.ndarray:
    """True for each byte value that belongs to a word."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    return inside


#: Words end at a blank, tab, newline, vertical tab, form feed or carriage return.
SPACED = byte_class(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters and digits and of any non-ASCII characters.
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * _K2)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]  # A-Z count as a-z


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Hashes of the words of a text; A-Z read as a-z unless ``fold`` is false."""

    def __init__(self, inside: np.ndarray = SPACED, fold: bool = True):
        self.inside, self.letters = inside, _FOLDED if fold else _EXACT
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            self.up, self.down = _powers(_BASE, size), _powers(_INVERSE, size)

    def segment(self, data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start offsets and hashes of the words in ``data``; no word crosses
        one of the offsets in ``breaks``."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        self._grow(len(data) + 1)
        word = self.inside[data]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        cut = breaks[(breaks > 0) & (breaks < len(data))]
        first[cut] = word[cut]
        last[cut - 1] = word[cut - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.letters[data] * self.up[:len(data)], dtype=np.uint64, out=sums[1:])
        return starts, mix((sums[ends] - sums[starts]) * self.down[starts])

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """For each text in turn (null: empty), the hashes of its words."""
        column = column.cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        body = column.buffers()[2]
        data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
        i, n = 0, len(column)
        while i < n:
            stop = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SEGMENT_BYTES, "right")) - 1)
            low, high = int(offsets[i]), int(offsets[stop])
            if high - low <= 2 * SEGMENT_BYTES:
                starts, hashes = self.segment(data[low:high], offsets[i:stop] - low)
                bounds = np.searchsorted(starts, offsets[i:stop + 1] - low)
                for j in range(stop - i):
                    yield hashes[bounds[j]:bounds[j + 1]]
            else:
                yield self._long(data[low:high])
            i = stop

    def _long(self, data: np.ndarray) -> np.ndarray:
        """One very long text, in segments that end where a word ends."""
        found, at = [], 0
        while at < len(data):
            end = min(len(data), at + SEGMENT_BYTES)
            while end < len(data) and self.inside[data[end]]:
                gap = np.flatnonzero(~self.inside[data[end:end + SEGMENT_BYTES]])
                end = end + int(gap[0]) if len(gap) else min(len(data), end + SEGMENT_BYTES)
            found.append(self.segment(data[at:end], np.zeros(0, np.int64))[1])
            at = end
        return np.concatenate(found)


def grouped(texts: Iterator[np.ndarray], words: int = 1 << 20) -> Iterator[list[np.ndarray]]:
    """Texts in groups that reach ``words`` words, so that NumPy gets long
    arrays and memory stays bounded."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= words:
            yield group
            group, held = [], 0
    if group:
        yield group


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of ``size`` consecutive words, ascending.  A shorter
    text is one shingle; a text without words has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        out = out * _K1 + words[i:len(words) - size + 1 + i]
    return np.unique(mix(out))
