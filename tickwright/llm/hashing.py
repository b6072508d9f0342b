"""Vectorised 64-bit hashes of words and word shingles, for use inside Arrow tasks.

A whole Arrow column is hashed at once: the bytes of all texts form one array,
word boundaries and polynomial word hashes come from a few array passes, and no
Python code runs per word. Words are maximal runs of bytes other than blank, tab,
line feed, vertical tab, form feed and carriage return; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U64 = np.uint64
_BASE = _U64(0x9E3779B97F4A7C15 | 1)
_INVERSE = _U64(pow(int(_BASE), -1, 1 << 64))
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Texts are hashed in slices of about this many bytes, so that the working arrays
# stay within a few hundred megabytes whatever the batch size.
SLICE_BYTES = 4 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit changes all output bits."""
    h = h.astype(_U64, copy=True)
    h ^= h >> _U64(30)
    h *= _U64(0xBF58476D1CE4E5B9)
    h ^= h >> _U64(27)
    h *= _U64(0x94D049BB133111EB)
    h ^= h >> _U64(31)
    return h


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=_U64))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[_SPACES] = 0
    return values


_BYTE_VALUES = _byte_values()
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=_U64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices of whole texts: (first row, bytes, offsets).

    Nulls count as empty texts. A single text longer than a slice is a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if len(texts) == 0:
        return
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, everything[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; words never cross the boundary of a text."""
    solid = ~_SPACES[data]
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] |= solid[edges]
    last = np.zeros(len(data) + 1, dtype=bool)
    last[1:] = solid
    last[1:-1] &= ~solid[1:]
    last[edges] |= solid[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each byte span, A-Z taken as a-z."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=_U64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice and, per text, the range of its words."""
    starts, ends = word_spans(data, offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, ranges: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and, per text, the range of its runs.

    A text with fewer words has one run, its whole word sequence; a text without
    words has none.
    """
    counts = np.diff(ranges)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    run_ranges = np.concatenate(([0], np.cumsum(runs)))
    text = np.repeat(np.arange(len(runs)), runs)
    first = ranges[:-1][text] + np.arange(run_ranges[-1]) - run_ranges[:-1][text]
    last = ranges[1:][text]
    padded = np.append(words, _U64(0))
    out = np.zeros(len(first), dtype=_U64)
    for k in range(size):
        at = first + k
        out = mix(out * _BASE + padded[np.where(at < last, at, len(words))] + _U64(k))
    return out, run_ranges


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order."""
    for _, data, offsets in text_slices(texts):
        runs, ranges = shingle_hashes(*word_hashes(data, offsets), size)
        for a, b in zip(ranges[:-1], ranges[1:], strict=True):
            yield np.unique(runs[a:b])
