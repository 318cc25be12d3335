"""Words and word hashes of whole Arrow text columns, computed with numpy.

A text column is one contiguous UTF-8 buffer, so a slice of documents is cut
into words with a handful of array operations instead of a loop over words.
A word hash is the polynomial sum(byte[i] * B**i) modulo 2**64 over the
word's bytes, mixed afterwards; equal words have equal hashes everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes of text that are cut into words at a time (a longer document is one slice).
SLICE_BYTES = 1 << 20


def byte_table(separators: bytes) -> np.ndarray:
    """Lookup table over bytes: separators become 0, A-Z become a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


#: Words [^\x20\x09-\x0D]+ (NUL is kept apart from separators by the value 255, which UTF-8 never uses).
WHITESPACE_WORDS = byte_table(b" \t\n\x0b\x0c\r")
WHITESPACE_WORDS[0] = 255
#: Words [^\x00-\x2F\x3A-\x60\x7B-\x7F]+ of text with A-Z lower-cased.
ALPHANUMERIC_WORDS = byte_table(
    bytes(range(0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80))
)


def mix(h: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finalizer: spreads every input bit over the output."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        _powers[base] = have
    return have[:n]


@dataclass
class WordSlice:
    """Words of consecutive documents ``first .. first + n_docs - 1`` of a batch.

    ``hashes`` holds one hash per word; document i owns the words
    ``bounds[i] .. bounds[i + 1]``. ``starts`` and ``ends`` are byte positions
    of the words in the batch's buffer.
    """

    first: int
    n_docs: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column; a null counts as an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def word_slices(column: pa.Array, table: np.ndarray) -> Iterator[WordSlice]:
    """Cut a text column into words, a bounded number of bytes at a time."""
    data, offsets = text_buffer(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        last = min(last, len(column))
        low, high = int(offsets[first]), int(offsets[last])
        marks = offsets[first : last + 1] - low
        text = table[data[low:high]]
        inside = np.zeros(len(text) + 1, dtype=bool)
        np.not_equal(text, 0, out=inside[:-1])
        # A word starts where a word byte follows a separator or opens a document.
        fresh = inside[:-1].copy()
        fresh[1:] &= ~inside[:-2]
        opening = marks[:-1][marks[:-1] < len(text)]
        fresh[opening] = inside[opening]
        starts = np.flatnonzero(fresh)
        stop = inside[:-1] & ~inside[1:]
        closing = marks[1:][marks[1:] > 0] - 1
        stop[closing] = inside[closing]
        ends = np.flatnonzero(stop) + 1
        if len(starts):
            total = np.zeros(len(text) + 1, dtype=np.uint64)
            np.cumsum(text * _powers_of(_BASE, len(text)), out=total[1:])
            hashes = mix((total[ends] - total[starts]) * _powers_of(_INVERSE, len(text))[starts])
        else:
            hashes = np.zeros(0, dtype=np.uint64)
        yield WordSlice(first, last - first, hashes, np.searchsorted(starts, marks), starts + low, ends + low)
        first = last


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of the ranges starts[i] .. ends[i], one range after the other."""
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run of words starts[i] .. ends[i]; equal runs have equal hashes everywhere."""
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _powers_of(_BASE, len(words)), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers_of(_INVERSE, len(words) + 1)[starts])


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n consecutive words (fewer words, but not none: of the whole run)."""
    if len(words) == 0:
        return words
    n = min(n, len(words))
    count = len(words) - n + 1
    h = np.full(count, n, dtype=np.uint64)
    for k in range(n):
        h = mix(h * np.uint64(_BASE) + words[k : k + count])
    return h
