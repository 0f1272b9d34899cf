"""Vectorised access to the words and bytes of Arrow text columns.

Texts are read as UTF-8 bytes. A word is a run of bytes other than space and
the controls tab to carriage return; A to Z count as a to z. Null counts as an
empty text. Work goes by pieces of about 256 KB, so that memory depends on the
longest text and not on the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
_SLICE_ROWS = 256
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_power_tables: dict[str, np.ndarray] = {}


def _power_table(name: str, n: int) -> np.ndarray:
    """Powers of the hash base ("up") or of its inverse modulo 2**64 ("down")."""
    table = _power_tables.get(name)
    if table is None or len(table) < n:
        base = _BASE if name == "up" else pow(_BASE, -1, 1 << 64)
        table = _power_tables[name] = _powers(base, max(n, 2 * PIECE_BYTES))
    return table


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values, one to one for each seed."""
    x = x ^ np.uint64((seed * 0xD6E8FEB86659FD93 + 0x2545F4914F6CDD1D) & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z as a to z."""
    return _LOWER[data]


def pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and text bounds (one more than texts) of about 256 KB of whole texts at a time."""
    for row in range(0, len(texts), _SLICE_ROWS):
        part = texts.slice(row, _SLICE_ROWS).cast(pa.large_binary()).fill_null(b"")
        bounds = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(part):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + PIECE_BYTES, "right")) - 1)
            yield data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at]
            at = end


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of each text (one more than texts).

    Words end where their text ends.
    """
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[bounds] |= inside[bounds]
    starts = np.flatnonzero(starts[:-1])
    ends = inside[:-1] & ~inside[1:]
    cuts = bounds[1:][bounds[1:] > 0] - 1
    ends[cuts] |= inside[cuts]
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial in its bytes, shifted to the word's start."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table("up", len(data))[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table("down", len(data) + 1)[starts])


def row_of(bounds: np.ndarray) -> np.ndarray:
    """The row number of each value, where ``bounds`` has the first value of each row and the end."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
