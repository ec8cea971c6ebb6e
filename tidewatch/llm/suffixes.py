"""Suffix arrays of byte strings by induced sorting, on whole arrays at once.

Suffixes are classified as smaller (S) or larger (L) than the one that follows. The leftmost S suffixes of each stretch are
sorted first: their substrings are ranked, and the string of ranks, at most half as long, is sorted in turn. All other
suffixes follow in two linear sweeps over the byte buckets. Common prefixes are computed in text order, where a prefix is
at most one shorter than the one before, so only places that break the run are compared byte by byte.
"""

from __future__ import annotations

import numpy as np


def _order_ranks(ranks: np.ndarray) -> np.ndarray:
    """Suffix order of a string of ranks, by doubling: its alphabet is about as large as the string, so there are no buckets
    to sweep. Only suffixes that still tie are sorted again."""
    n, step = len(ranks), 1
    order = np.argsort(ranks)
    places, key = np.arange(n), ranks[order]
    ranks = np.zeros(n + 1, dtype=np.int64)  # the place of the first suffix that ties with each, from 1; 0 is the empty suffix
    while True:
        new = np.append(True, key[1:] != key[:-1])
        ranks[order[places]] = places[np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))] + 1
        tied = ~(new & np.append(new[1:], True))
        places = places[tied]
        if not len(places):
            return order
        held = order[places]
        key = ranks[held] * np.int64(n + 1) + ranks[np.minimum(held + step, n)]
        by = np.argsort(key)
        order[places], key = held[by], key[by]
        step *= 2


def _induce(text: np.ndarray, smaller: np.ndarray, heads: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The suffix array, given the leftmost S suffixes in order."""
    n = len(text)
    array = np.full(n, -1, dtype=np.int64)

    def place(found: np.ndarray, larger: bool, edge: np.ndarray) -> None:
        """Places the suffixes that start one byte before those found, if they are of the given type."""
        before = found[found > 0] - 1
        before = before[smaller[before] != larger]
        letters = text[before]
        order = np.argsort(letters, kind="stable")
        before, letters = before[order], letters[order]
        counts = np.bincount(letters, minlength=256)
        step = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
        if larger:
            array[edge[letters] + step] = before
            edge += counts
        else:
            array[edge[letters] - 1 - step] = before
            edge -= counts

    letters = text[leftmost]
    first = np.searchsorted(letters, np.arange(257))
    edge = heads[:-1].copy()
    array[edge[text[-1]]] = n - 1  # the empty suffix comes before all others and places the last byte's suffix first
    edge[text[-1]] += 1
    for byte in range(256):
        done = heads[byte]
        while done < edge[byte]:
            done, found = edge[byte], array[done : edge[byte]]
            place(found, True, edge)
        place(leftmost[first[byte] : first[byte + 1]], True, edge)
    ends = edge  # L suffixes of a bucket lie before this place
    edge = heads[1:].copy()
    for byte in range(255, -1, -1):
        done = heads[byte + 1]
        while edge[byte] < done:
            done, found = edge[byte], array[edge[byte] : done][::-1]
            place(found, False, edge)
        place(array[heads[byte] : ends[byte]][::-1], False, edge)
    return array


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix of a byte array, in the order of the suffixes."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    text = text.astype(np.int64)
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))  # last place of each run of one byte
    rises = np.append(text[change[:-1]] < text[change[1:]], False) if len(change) > 1 else np.zeros(1, dtype=bool)
    smaller = np.repeat(rises, np.diff(change, prepend=-1))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    heads = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=256))))
    if len(leftmost) > 1:
        data = text.astype(np.uint8).tobytes()
        # Where one substring begins another, the shorter ends with an S suffix and is larger, hence the high byte. The last
        # one ends with the text and is smaller.
        pieces = [data[a : b + 1] + b"\xff" for a, b in zip(leftmost.tolist(), leftmost[1:].tolist())] + [data[leftmost[-1] :]]
        names = {piece: rank for rank, piece in enumerate(sorted(set(pieces)))}
        leftmost = leftmost[_order_ranks(np.fromiter(map(names.__getitem__, pieces), dtype=np.int64, count=len(pieces)))]
    return _induce(text, smaller, heads, leftmost)


def _equal_bytes(apart: np.ndarray) -> np.ndarray:
    """How many of eight bytes agree before the first that doesn't, from the two words' difference."""
    count = np.zeros(len(apart), dtype=np.int64)
    for size in (4, 2, 1):
        agree = apart & np.uint64((1 << 8 * size) - 1) == 0
        count += np.where(agree, size, 0)
        apart = np.where(agree, apart >> np.uint64(8 * size), apart)
    return count + (apart == 0)


def common_prefixes(text: np.ndarray, array: np.ndarray, limit: int) -> np.ndarray:
    """For each place of the suffix array, the length shared with the suffix before it, counted up to ``limit``."""
    n = len(text)
    before = np.full(n, -1, dtype=np.int64)
    before[array[1:]] = array[:-1]
    places = np.arange(n)
    # A place continues the run of the one before if both preceding bytes agree.
    breaks = np.ones(n, dtype=bool)
    inner = np.flatnonzero((before > 0) & (places > 0))
    breaks[inner] = text[inner - 1] != text[before[inner] - 1]
    start = np.flatnonzero(breaks & (before >= 0))
    padded = np.concatenate((text.astype(np.uint8), np.zeros(8, np.uint8)))
    words = np.lib.stride_tricks.as_strided(padded.view(), (n + 1, 8), (1, 1)).copy().view("<u8").ravel()  # eight bytes from each place on
    length = np.zeros(n, dtype=np.int64)
    active = start
    while len(active):
        one, other = active + length[active], before[active] + length[active]
        apart = words[np.minimum(one, n)] ^ words[np.minimum(other, n)]
        same = _equal_bytes(apart)
        length[active] += same
        active = active[(same == 8) & (one + 8 < n) & (other + 8 < n)]
    length[start] = np.minimum(length[start], n - np.maximum(start, before[start]))
    latest = np.maximum.accumulate(np.where(breaks, places, 0))
    length = length[latest] - (places - latest)
    return np.minimum(length[array], limit)
