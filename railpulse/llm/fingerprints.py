"""Document fingerprints by winnowing.

Every run of 8 bytes has a hash; of each 8 consecutive hashes the smallest is
kept, of equal ones the rightmost, with its position. Two texts that share 15
bytes in a row therefore share a hash, so short texts can be compared as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from railpulse.llm import texts

GRAM = 8
#: A power of two, so that window minima take log2 steps.
WINDOW = 8
FINGERPRINT = "hashes array<int>, positions array<int>"


def _winnow(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes with their positions as one number each, and the first of each text."""
    size = np.diff(bounds)
    grams = np.maximum(size - GRAM + 1, np.minimum(size, 1))
    starts = np.repeat(bounds[:-1] - (np.cumsum(grams) - grams), grams) + np.arange(grams.sum())
    first = np.concatenate([[0], np.cumsum(grams)])
    row = texts.row_of(first)
    hashes = texts.word_hashes(data, starts, np.minimum(starts + GRAM, bounds[1:][row]))
    places = starts - bounds[:-1][row]
    # Smaller is better: by hash, then the rightmost position.
    keys = (hashes >> np.uint64(32) << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - places.astype(np.uint64))
    least, width = keys, 1
    while width < WINDOW and len(least) > width:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    at = np.arange(len(least)) if width == WINDOW else np.zeros(0, np.int64)
    inside = at[(at + WINDOW) <= first[1:][row[at]]]
    short = np.flatnonzero((grams > 0) & (grams < WINDOW))
    own = np.minimum.reduceat(np.append(keys, keys[-1:]), np.stack([first[short], first[short + 1]], 1).ravel())[::2] if len(short) else keys[:0]
    rows = np.concatenate([row[inside], short])
    kept = np.concatenate([least[inside], own])
    order = np.lexsort((np.uint64(0xFFFFFFFF) - (kept & np.uint64(0xFFFFFFFF)), rows))
    rows, kept = rows[order], kept[order]
    new = np.ones(len(kept), bool)
    new[1:] = (kept[1:] != kept[:-1]) | (rows[1:] != rows[:-1])
    return kept[new], np.searchsorted(rows[new], np.arange(len(bounds)))


def _fingerprints(column: pa.Array) -> pa.Array:
    kept, ends = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for data, bounds in texts.pieces(column):
        keys, first = _winnow(data, bounds)
        kept.append(keys)
        ends.append(ends[-1][-1] + first[1:])
    keys, offsets = np.concatenate(kept), np.concatenate(ends).astype(np.int32)
    hashes = (keys >> np.uint64(32)).astype(np.uint32).view(np.int32)
    positions = (np.uint64(0xFFFFFFFF) - (keys & np.uint64(0xFFFFFFFF))).astype(np.int32)
    lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(x)) for x in (hashes, positions)]
    return pa.StructArray.from_arrays(lists, ["hashes", "positions"])


def fingerprint(text: Column) -> Column:
    """Kept hashes and their byte positions, in order of position.

    Null and empty texts have none. A text of fewer than 8 bytes has one hash, of
    all of it.
    """
    return F.arrow_udf(_fingerprints, FINGERPRINT)(text.cast("string"))


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes of two fingerprints that both have, from 0 to 1; two without hashes are alike."""
    both = F.size(F.array_union(a, b))
    return F.when(both == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / both)


def as_text(hashes: Column) -> Column:
    """The hashes in hexadecimal, with blanks between."""
    return F.array_join(F.transform(hashes, lambda x: F.lower(F.hex(x))), " ")
