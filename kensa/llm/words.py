"""Hashes of the words of a column of texts, computed on whole byte buffers.

A word is a run of bytes between separators; A-Z count as a-z.  Each word gets a
64-bit polynomial hash of its bytes, taken from one running sum over the buffer,
so no Python object is made per word.  Texts are worked on in runs of about
``RUN_BYTES``, whatever the size of the Arrow batch; a longer text is hashed in
pieces that end at separators.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 20

#: The separators of plain words: space, tab, line feed, vertical tab, form feed, return.
WHITESPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Also every other ASCII character that is no letter or digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_rng = np.random.default_rng(7)
_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.multiply.accumulate(np.full(RUN_BYTES, _BASE, np.uint64))
_INVERSES = np.multiply.accumulate(np.full(RUN_BYTES, pow(_BASE, -1, 2**64), np.uint64))


class Run(NamedTuple):
    """Texts ``first`` to ``last`` (exclusive) of a batch: all their word hashes,
    the byte in ``data`` where each word starts, and per text the index of its first
    word (one more entry closes the last text)."""

    first: int
    last: int
    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    texts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)
    return (np.frombuffer(data, np.uint8),
            starts[column.offset:column.offset + len(column) + 1].astype(np.int64))


def _hash_piece(data: np.ndarray, texts: np.ndarray, gaps: np.ndarray):
    """Hashes and starts of the words in at most RUN_BYTES bytes; ``texts`` holds
    the places where a text begins, which also end a word."""
    inside = ~gaps[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = texts[(texts > 0) & (texts < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _POWERS[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _INVERSES[starts]), starts


def _hash_long(data: np.ndarray, gaps: np.ndarray):
    """The same for one text of any length, in pieces that end at separators.  A word
    that fills a piece is hashed on its own, which depends on the word alone."""
    hashes, starts, at, none = [], [], 0, np.zeros(0, np.int64)
    while at < len(data):
        piece = data[at:at + RUN_BYTES]
        if at + len(piece) < len(data):
            ends = np.flatnonzero(gaps[piece])
            if len(ends):
                piece = piece[:ends[-1] + 1]
            else:
                more = np.flatnonzero(gaps[data[at:]])
                word = data[at:at + more[0]] if len(more) else data[at:]
                digest = hashlib.blake2b(word.tobytes().lower(), digest_size=8).digest()
                hashes.append(np.frombuffer(digest, np.uint64))
                starts.append(np.array([at]))
                at += len(word)
                continue
        found, places = _hash_piece(piece, none, gaps)
        hashes.append(found)
        starts.append(places + at)
        at += len(piece)
    return np.concatenate(hashes), np.concatenate(starts)


def word_runs(column: pa.Array, gaps: np.ndarray = WHITESPACE) -> Iterator[Run]:
    """The words of every text of a column, in runs of whole texts."""
    data, offsets = buffers(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        part = data[offsets[first]:offsets[last]]
        texts = offsets[first:last + 1] - offsets[first]
        if not len(part):
            hashes, starts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        elif len(part) <= RUN_BYTES:
            hashes, starts = _hash_piece(part, texts, gaps)
        else:
            hashes, starts = _hash_long(part, gaps)
        bounds = np.searchsorted(starts, texts)
        bounds[-1] = len(starts)
        yield Run(first, last, hashes, starts, bounds, part, texts)
        first = last


def shingle_sets(run: Run, size: int) -> Iterator[np.ndarray]:
    """Per text of a run, the sorted distinct hashes of its ``size``-word shingles.
    A shorter text is one shingle; one without words has none."""
    step = np.uint64(0xD6E8FEB86659FD93)
    n = len(run.hashes) - size + 1
    rolled = run.hashes[:max(n, 0)].copy()
    for j in range(1, size):
        rolled *= step
        rolled += run.hashes[j:j + len(rolled)]
    rolled = mix(rolled)
    for lo, hi in zip(run.bounds[:-1], run.bounds[1:]):
        if hi - lo >= size:
            yield np.unique(rolled[lo:hi - size + 1])
        elif hi > lo:
            whole = np.uint64(hi - lo)
            for word in run.hashes[lo:hi]:
                whole = np.uint64((int(whole) * int(step) + int(word)) % 2**64)
            yield mix(np.array([whole]))
        else:
            yield np.zeros(0, np.uint64)
