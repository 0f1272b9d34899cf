"""Sets of word shingles, their minwise tokens and the paths that these choose."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from railpulse.llm import texts

#: Minwise tokens of a document; a path chooses among them.
TOKENS = 48

_FACTORS = texts.mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of all runs of ``words`` words, ascending within each text, and the first of each text.

    A text of fewer words has one shingle, of all of them; one without words has none.
    """
    data = texts.lowered(data)
    starts, ends, first = texts.words(data, bounds)
    hashes = texts.word_hashes(data, starts, ends)
    count = np.diff(first)
    rows, shingles = [], []
    for size in range(1, words + 1):
        # Shorter sizes serve only texts of exactly that many words.
        wanted = np.flatnonzero(count >= words if size == words else count == size)
        runs = count[wanted] - size + 1
        at = np.repeat(first[wanted] - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
        shingle = np.full(len(at), size, np.uint64)
        for i in range(size):
            shingle = texts.mix(shingle + hashes[at + i])
        rows.append(np.repeat(wanted, runs))
        shingles.append(shingle)
    row, shingle = np.concatenate(rows), np.concatenate(shingles)
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
    return shingle[new], np.searchsorted(row[new], np.arange(len(bounds)))


def sketch(words: int):
    """A function from texts to their sets' size, two-part digest and minwise tokens (32 bits each)."""

    def of(column: pa.Array) -> pa.Array:
        parts = []
        for data, bounds in texts.pieces(column):
            shingles, first = shingle_sets(data, bounds, words)
            full = np.flatnonzero(np.diff(first))
            size, sums = np.diff(first), np.zeros((2, len(size := np.diff(first))), np.int64)
            tokens = np.zeros((len(size), TOKENS), np.uint32)
            if len(full):
                for i in range(2):
                    sums[i, full] = np.add.reduceat(texts.mix(shingles, 21 + i), first[full]).view(np.int64)
                for i, factor in enumerate(_FACTORS):
                    tokens[full, i] = np.minimum.reduceat(shingles * factor, first[full]) >> np.uint64(32)
            parts.append((size, sums[0], sums[1], tokens))
        size, a, b, tokens = map(np.concatenate, zip(*parts)) if parts else (np.zeros((0, TOKENS), np.int64),) * 4
        kept = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * TOKENS), len(size), [None, pa.py_buffer(tokens.tobytes())])
        columns = [pa.array(x.reshape(len(size), -1)[:, 0] if x.ndim > 1 else x, pa.int64()) for x in (size, a, b)]
        return pa.StructArray.from_arrays([*columns, kept.cast(pa.binary())], ["size", "digest_a", "digest_b", "tokens"])

    return of


SKETCH = "size long, digest_a long, digest_b long, tokens binary"


def branch(rows: np.ndarray, paths: np.ndarray, tokens: np.ndarray, extra: float) -> tuple[np.ndarray, np.ndarray]:
    """Extend each path by the token at a place that the path chooses, and with probability ``extra`` by another."""
    again = texts.mix(paths, 2) < np.uint64(min(extra, 1.0) * (2**64 - 2048))
    out = []
    for seed, own in ((3, np.ones(len(paths), bool)), (4, again)):
        place = texts.mix(paths[own], seed) % np.uint64(TOKENS)
        token = tokens[rows[own], place].astype(np.uint64)
        out.append((rows[own], texts.mix(paths[own] + place * np.uint64(0x9E3779B97F4A7C15), 5) ^ texts.mix(token, 6)))
    return np.concatenate([r for r, _ in out]), np.concatenate([p for _, p in out])
