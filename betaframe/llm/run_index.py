"""Repeated windows of a collection of strings, from a run-length compressed Burrows-Wheeler transform.

The strings are joined and their suffixes sorted. The Burrows-Wheeler transform
holds the byte before each suffix; in repetitive text it consists of few runs.
Only where a run begins is the match between a suffix and the one sorted before
it measured. All other matches follow by streaming over the text, as each is
one byte shorter than that of the position before. Suffixes whose matches reach
the window length then stand together, and all but the first in the text are
repeats.
"""

from __future__ import annotations

import numpy as np


def _join(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The strings with an own mark after each, and where they start.

    A mark is a byte that UTF-8 never uses and the string's number, so no match
    goes beyond it.
    """
    marks = [b"\xff" + number.to_bytes(4, "big") for number in range(len(strings))]
    joined = b"".join(part for pair in zip(strings, marks) for part in pair)
    sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 5
    return np.frombuffer(joined, np.uint8), np.cumsum(sizes) - sizes


def _eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as a number that sorts like them."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    packed = padded[: len(text)].copy()
    for at in range(1, 8):
        packed = packed << np.uint64(8) | padded[at : at + len(text)]
    return packed


def _sorted_with_rank(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys`` (of so many bits) and the rank of each; equal keys have equal rank.

    Where key and position fit into 64 bits together, plain values are sorted,
    which is several times faster than sorting positions by key.
    """
    place_bits = max(1, len(keys).bit_length())
    if bits + place_bits <= 64:
        ordered = np.sort(keys << np.uint64(place_bits) | np.arange(len(keys), dtype=np.uint64))
        order = (ordered & np.uint64((1 << place_bits) - 1)).astype(np.int64)
        ordered >>= np.uint64(place_bits)
    else:
        order = np.argsort(keys)
        ordered = keys[order]
    rank = np.empty(len(keys), dtype=np.uint64)
    rank[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return order, rank


def suffix_order(packed: np.ndarray, longest: int) -> np.ndarray:
    """The suffixes in order, compared by at least ``longest`` bytes, by prefix doubling."""
    size, known = len(packed), 5
    order, rank = _sorted_with_rank(packed >> np.uint64(24), 40)
    bits = (size + 1).bit_length()
    while known < longest and rank[order[-1]] < size:
        later = np.zeros(size, dtype=np.uint64)
        later[:-known] = rank[known:]
        order, rank = _sorted_with_rank(rank << np.uint64(bits) | later, 2 * bits)
        known *= 2
    return order


def _match_lengths(packed: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal bytes from positions ``a`` and ``b`` on."""
    length = np.zeros(len(a), dtype=np.int64)
    active = np.arange(len(a))
    while len(active):
        at, other = a[active] + length[active], b[active] + length[active]
        inside = np.maximum(at, other) < len(packed)
        active, at, other = active[inside], at[inside], other[inside]
        differ = packed[at] ^ packed[other]
        equal = differ == 0
        # A difference below 256**k leaves the first 8 - k bytes equal.
        leading = sum((differ[~equal] < np.uint64(1 << 8 * k)).astype(np.int64) for k in range(1, 8))
        length[active[~equal]] += leading
        active = active[equal]
        length[active] += 8
    return length


def late_windows(strings: list[bytes], window: int) -> list[np.ndarray]:
    """For each string, the starts of its windows that occur before, in it or in an earlier string."""
    text, starts = _join(strings)
    packed = _eight_bytes(text)
    order = suffix_order(packed, max(map(len, strings)) + 10)

    before = np.concatenate([[-1], text[:-1].astype(np.int16)])[order]
    heads = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
    sample = np.full(len(text), -1)
    sample[order[heads]] = np.concatenate([[0], _match_lengths(packed, order[heads[1:]], order[heads[1:] - 1])])
    place = np.where(sample >= 0, np.arange(len(text)), 0)
    sampled_at = np.maximum.accumulate(place)
    match = sample[sampled_at] - (np.arange(len(text)) - sampled_at)

    # Windows that begin in a mark or reach into one are none.
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    place = np.arange(len(text))
    whole = place + window <= np.repeat(starts + sizes, sizes + 5)
    groups = np.flatnonzero(match[order] < window)
    first = np.minimum.reduceat(np.where(whole[order], order, len(text)), groups)
    late = np.zeros(len(text), dtype=bool)
    late[order] = order != np.repeat(first, np.diff([*groups, len(order)]))
    late &= whole
    found = np.flatnonzero(late)
    bounds = np.searchsorted(found, [*starts, len(text)])
    return [found[a:b] - start for a, b, start in zip(bounds, bounds[1:], starts)]
