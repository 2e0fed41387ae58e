"""Hashed words and word runs of whole Arrow columns, computed with numpy.

Texts are read straight from the column's byte buffer, in blocks that end
between words, so the working memory does not grow with the length of a text.
A word is a maximal run of bytes of a :data:`word class <WHITESPACE_WORDS>`;
A-Z count as a-z. Equal words have equal 64-bit hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 17
_PRIME = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_bytes(separators: bytes) -> np.ndarray:
    out = np.ones(256, dtype=bool)
    out[np.frombuffer(separators, np.uint8)] = False
    return out


#: Words between ASCII white space.
WHITESPACE_WORDS = _word_bytes(b" \t\n\x0b\x0c\r")
#: Words of ASCII letters, digits and every non-ASCII character.
ALPHANUMERIC_WORDS = _word_bytes(bytes(b for b in range(128) if not chr(b).isalnum()))

_BYTE_CODE = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_PRIME))
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWER = _powers(_PRIME, BLOCK + 1)
_INVERSE = _powers(pow(_PRIME, -1, 1 << 64), BLOCK + 1)


class Words(NamedTuple):
    """Words of several texts, one after the other."""

    hashes: np.ndarray  #: uint64 hash of each word
    counts: np.ndarray  #: int64 number of words of each text
    starts: np.ndarray  #: int64 offset of each word's first byte in its text
    ends: np.ndarray  #: int64 offset after each word's last byte in its text


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and ``len + 1`` offsets; null texts are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(bounds):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _blocks(data: np.ndarray, word_bytes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``BLOCK`` bytes that end after a separator; a longer word is kept whole."""
    at = 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data):
            gaps = np.flatnonzero(~word_bytes[data[at:end]])
            while not len(gaps) and end < len(data):
                begin, end = end, min(end + BLOCK, len(data))
                gaps = np.flatnonzero(~word_bytes[data[begin:end]]) + (begin - at)
            end = at + int(gaps[-1]) + 1 if len(gaps) else end
        yield at, end
        at = end


def hash_words(column: pa.Array, word_bytes: np.ndarray = WHITESPACE_WORDS) -> Words:
    """Hash every word of every text of a string or binary column."""
    data, bounds = text_bytes(column)
    hashes, starts, ends = [], [], []
    for at, end in _blocks(data, word_bytes):
        block = data[at:end]
        inside = word_bytes[block]
        cut = np.zeros(len(block) + 1, dtype=bool)
        cut[bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end, "right")] - at] = True
        cut[[0, -1]] = True
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | cut[1:-1]
        stops = inside
        stops[:-1] &= ~inside[1:] | cut[1:-1]
        first, last = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        n = len(block)
        power, inverse = (_POWER, _INVERSE) if n <= BLOCK else (_powers(_PRIME, n), _powers(int(_INVERSE[1]), n))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODE[block] * power[:n], out=sums[1:])
        hashes.append(_mix((sums[last] - sums[first]) * inverse[first]))
        starts.append(first + at)
        ends.append(last + at)
    if not hashes:
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), np.zeros(len(column), np.int64), none, none)
    first, last = np.concatenate(starts), np.concatenate(ends)
    counts = np.diff(np.searchsorted(first, bounds))
    shift = np.repeat(bounds[:-1], counts)
    return Words(np.concatenate(hashes), counts, first - shift, last - shift)


def hash_runs(words: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``length`` consecutive words that lies in one text.

    Returns the hashes and the number of runs of each text; run ``i`` of a text
    begins at its word ``i``. A text with fewer words has no run.
    """
    runs = np.maximum(counts - (length - 1), 0)
    total = len(words) - (length - 1)
    if total <= 0:
        return np.empty(0, np.uint64), runs
    out = np.zeros(total, dtype=np.uint64)
    for i in range(length):
        out *= np.uint64(_PRIME)
        out += words[i : i + total]
    begins = np.cumsum(counts) - counts
    left = np.repeat(counts, counts) - (np.arange(len(words)) - np.repeat(begins, counts))
    return _mix(out[left[:total] >= length]), runs
