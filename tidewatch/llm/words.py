"""Words of whole Arrow text columns as 64-bit hashes, computed on byte arrays without one Python object per word.

A word is a run of bytes that a 256-entry table keeps; the table may also fold letters. Working on UTF-8 bytes is
exact because every separator is an ASCII byte. Words never cross from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)

_bytes = np.arange(256, dtype=np.uint64)
#: Words between white space, letters as they are.
SPACED = np.where((_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13)), 0, _bytes + 1)
_lower = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes)
#: Words between white space with A-Z lower-cased.
SPACED_LOWER = np.where(SPACED == 0, 0, _lower + 1)
_letters = ((_lower >= 97) & (_lower <= 122)) | ((_bytes >= 48) & (_bytes <= 57)) | (_bytes >= 128)
#: Words of a-z, 0-9 and everything beyond ASCII, with A-Z lower-cased.
ALPHANUMERIC_LOWER = np.where(_letters, _lower + 1, 0)

LONG = 512
_PRIME, _PRIME_BASE = (1 << 31) - 1, 1_220_703_125

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)
_prime_powers = np.ones(1, dtype=np.uint64)
_prime_inverses = np.ones(1, dtype=np.uint64)


def _prime_cycle(base: int, size: int) -> np.ndarray:
    """Powers of base modulo _PRIME, each half from the one before."""
    powers = np.ones(1, dtype=np.uint64)
    while len(powers) < size:
        powers = np.concatenate((powers, powers * np.uint64(pow(base, len(powers), _PRIME)) % np.uint64(_PRIME)))
    return powers[:size]


def _grow(n: int) -> None:
    """Powers of the hash base and of its inverse modulo 2**64, up to n."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), SLICE_BYTES + 1)
        steps = np.full(size, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.cumprod(steps, dtype=np.uint64)


def _grow_prime(n: int) -> None:
    """The same for the second base modulo _PRIME."""
    global _prime_powers, _prime_inverses
    if len(_prime_powers) < n:
        _prime_powers, _prime_inverses = _prime_cycle(_PRIME_BASE, n), _prime_cycle(pow(_PRIME_BASE, -1, _PRIME), n)


def _fold(values: np.ndarray) -> np.ndarray:
    """Smaller numbers, equal modulo _PRIME: below 2**34, and below 2**31 + 8 the second time."""
    return (values & np.uint64(_PRIME)) + (values >> np.uint64(31))


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit values, a one-to-one map."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each pair; equal ranges hash alike wherever they lie.

    Modulo 2**64 alone, some texts of two letters hash alike for every base. They have 1,024 letters at least, so LONG ranges get a
    second polynomial, modulo a prime.
    """
    n = len(codes)
    _grow(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(codes * _powers[:n], out=sums[1:], dtype=np.uint64)
    hashes = (sums[ends] - sums[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64)
    long = np.flatnonzero(ends - starts >= LONG)
    if len(long):
        _grow_prime(n + 1)
        starts, ends = starts[long], ends[long]
        np.cumsum(_fold(_fold(_fold(codes)) * _prime_powers[:n]), out=sums[1:], dtype=np.uint64)  # no overflow below 2**31 codes
        hashes[long] ^= mix(_fold(_fold(sums[ends] - sums[starts])) * _prime_inverses[starts] % np.uint64(_PRIME))
    return mix(hashes)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, joined, and the offset at which each text starts (one more at the end). Null: empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of whole rows of about SLICE_BYTES of text, which bounds the memory of array work.

    Arrow keeps the memory of finished batches; it is given back after each one, as several workers share an executor.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
        part = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
        del batch
        pa.default_memory_pool().release_unused()


@dataclass
class Words:
    """Words of a column: hash, first byte and end byte of each; words first[i]:first[i + 1] belong to text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    raw: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of size words within one text."""
        n = len(self.hashes)
        left = np.repeat(self.first[1:], self.counts()) - np.arange(n)
        at = np.flatnonzero(left >= size)
        return at, range_hashes(self.hashes, at, at + size)


def split_words(column: pa.Array, table: np.ndarray) -> Words:
    """The words of each text under a table of kept bytes."""
    raw, offsets = flat(column)
    codes = table[raw].astype(np.uint64)
    kept = codes != 0
    before = np.zeros(len(raw) + 1, dtype=bool)
    before[1:] = kept
    before[offsets] = False
    starts = np.flatnonzero(kept & ~before[:-1])
    after = np.zeros(len(raw) + 1, dtype=bool)
    after[:-1] = kept
    after[offsets] = False
    ends = np.flatnonzero(kept & ~after[1:]) + 1
    return Words(range_hashes(codes, starts, ends), starts, ends, np.searchsorted(starts, offsets), raw, offsets)
