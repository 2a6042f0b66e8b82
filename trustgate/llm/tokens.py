"""Whole batches of texts as flat arrays: UTF-8 bytes, tokens and their hashes.

Tokens are found and hashed for many texts at once, so that the per-row work
inside a task stays in numpy. A token's hash depends only on its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BATCH_BYTES = 2_000_000  # texts handled together; a longer text is handled alone
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


class Tokens(NamedTuple):
    """Tokens of a batch in reading order; ``row_starts`` has one more entry than texts."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row_starts: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def byte_table(words: bytes, fold_case: bool = True) -> np.ndarray:
    """Map each byte to itself where it belongs to a word (A-Z lower-cased), else to 0."""
    table = np.zeros(256, np.uint8)
    for byte in words:
        table[byte] = byte + 32 if fold_case and 65 <= byte <= 90 else byte
    return table


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a text column's UTF-8 bytes and row offsets; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, limit: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Split rows into runs of at most ``limit`` bytes (at least one row each)."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    factors = [np.full(size, base, np.uint64) for base in (_BASE, inverse)]
    for powers in factors:
        powers[0] = 1
        np.cumprod(powers, out=powers)
    return factors[0], factors[1]


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return running sums from which any span's hash follows, and inverse powers."""
    powers, inverse = _powers(1 << max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    return sums, inverse


def span_hashes(sums: np.ndarray, inverse: np.ndarray, starts: np.ndarray,
                ends: np.ndarray) -> np.ndarray:
    """Hash the byte spans ``[start, end)`` of the text behind ``sums``."""
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def tokenize(data: np.ndarray, offsets: np.ndarray, table: np.ndarray,
             kinds: np.ndarray | None = None) -> Tokens:
    """Find and hash all tokens of some texts.

    A token is a longest run of bytes that ``table`` maps to non-zero values;
    with ``kinds`` (a class per byte) it also ends where the class changes.
    Tokens never reach over the end of a text.
    """
    if not len(data):
        empty = np.zeros(0, np.int64)
        return Tokens(empty.astype(np.uint64), empty, empty, np.zeros(len(offsets), np.int64))
    folded = table[data]
    kind = (folded != 0).view(np.uint8) if kinds is None else kinds[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    inside = kind[edges[:-1]] != 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    hashes = span_hashes(*prefix_hashes(folded), starts, ends)
    return Tokens(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingle_hashes(tokens: Tokens, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` tokens; a shorter text is one shingle, an empty one none.

    Returns the hashes in reading order and the row offsets into them.
    """
    counts = np.diff(tokens.row_starts)
    sizes = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    rows = np.concatenate(([0], np.cumsum(sizes)))
    firsts = np.arange(rows[-1]) + np.repeat(tokens.row_starts[:-1] - rows[:-1], sizes)
    lengths = np.repeat(np.minimum(counts, width), sizes)
    padded = np.concatenate((tokens.hashes, np.zeros(width, np.uint64)))
    result = lengths.astype(np.uint64)
    for step in range(width):
        part = np.where(step < lengths, padded[firsts + step], np.uint64(0))
        result = mix(result * np.uint64(_BASE) + part)
    return result, rows
