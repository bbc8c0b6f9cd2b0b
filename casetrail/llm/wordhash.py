"""Vectorised splitting of Arrow text columns into hashed words.

The functions work on one Arrow batch at a time, on its UTF-8 buffer, so no
Python object is made per word. A word hash has 64 bits; equal hashes are
taken as equal words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; the temporary arrays are a few dozen times as large.
BLOCK = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Separators for words of ASCII letters, digits and any non-ASCII character.
ALNUM_SEPARATORS = np.zeros(256, bool)
ALNUM_SEPARATORS[:0x30] = ALNUM_SEPARATORS[0x3A:0x61] = ALNUM_SEPARATORS[0x7B:0x80] = True
ALNUM_SEPARATORS[65:91] = False  # upper case is lowered first

#: Separators for words between ASCII white space.
SPACE_SEPARATORS = np.zeros(256, bool)
SPACE_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True


class Words(NamedTuple):
    """The words of a batch of texts, in order."""

    hashes: np.ndarray  #: uint64, one per word
    first: np.ndarray  #: index of each text's first word, and the total at the end
    starts: np.ndarray  #: first byte of each word in ``data``
    ends: np.ndarray  #: byte after each word in ``data``


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its offsets; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def _power_table(size: int) -> np.ndarray:
    global _powers
    if len(_powers) < size:
        steps = np.full(max(size, 1024), _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """Lower-case A-Z and hash the runs of bytes that aren't separators; words end with their text."""
    is_word = ~separators[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = is_word[:-1]
    starts = np.flatnonzero(is_word & (~before | cut[:-1]))
    after = np.empty(len(data), bool)
    after[-1:] = False
    after[:-1] = is_word[1:]
    ends = np.flatnonzero(is_word & (~after | cut[1:])) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + BLOCK)))
        begin, end = starts[at], ends[to - 1]
        lengths = (ends[at:to] - starts[at:to]).astype(np.int64)
        inside = np.arange(end - begin)[is_word[begin:end]]
        place = inside - np.repeat(starts[at:to] - begin, lengths)
        terms = (LOWER[data[begin:end]][is_word[begin:end]].astype(np.uint64) + np.uint64(1)) * _power_table(int(lengths.max()))[place]
        hashes[at:to] = np.add.reduceat(terms, np.concatenate(([0], np.cumsum(lengths)[:-1])))
        at = to
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the index of each text's first one.

    A text with fewer words, but not none, has one shingle: all its words.
    """
    counts = np.diff(words.first)
    n = len(words.hashes)
    rolled = np.zeros(n, np.uint64)
    for k in range(size):
        rolled[: n - k] = rolled[: n - k] * _BASE + words.hashes[k:]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for row in short:
        value = int(counts[row])
        for h in words.hashes[words.first[row] : words.first[row + 1]].tolist():
            value = (value * int(_MIX) + h) % (1 << 64)
        rolled[words.first[row]] = value
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(made)))
    index = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], made)
    return mix(rolled[index]), first
