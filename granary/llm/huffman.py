"""Canonical Huffman codes of limited length, with block coding and table-driven decoding."""

from __future__ import annotations

import numpy as np

#: Longest code in bits unless there are more symbols; a decoding table has two to this power entries.
LIMIT = 16
#: Ids between the bit offsets that a block records.  Decoding runs from all of them at once.
STRIDE = 256


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """The best code lengths of at most ``limit`` bits for symbols with these counts; 0 where the count is 0.

    Package-merge: at each level the cheapest items are paired, and the pairs
    compete with the single symbols of the next level.  The 2n - 2 cheapest
    items of the last level tell how often each symbol is taken, which is its
    length.
    """
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols need codes of more than {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order].astype(np.float64)
    items, levels = single, []
    for _ in range(limit - 1):
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([single, pairs])
        merged = np.argsort(both, kind="stable")
        levels.append(merged < len(single))
        items = both[merged]
    take = 2 * len(used) - 2
    for is_single in reversed(levels):
        singles = int(is_single[:take].sum())
        lengths[order[:singles]] += 1
        take = 2 * (take - singles)
    lengths[order[:take]] += 1
    return lengths


def limit_for(symbols: int) -> int:
    """The longest code that so many symbols need: a bit more than plain numbering, or ``LIMIT``."""
    return max(LIMIT, (symbols - 1).bit_length() + 1 if symbols > 1 << LIMIT else 0)


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then of symbol."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        steps = 1 << (lengths.max() - lengths[order])
        codes[order] = (np.cumsum(steps) - steps) >> (lengths.max() - lengths[order])
    return codes


def encode(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bits of a run of ids, and the bit offset of every ``STRIDE``-th id."""
    if not len(ids):
        return b"", np.empty(0, np.uint32)
    size, code = lengths[ids], codes[ids]
    ends = np.cumsum(size)
    begin = ends - size
    shift = 64 - size - (begin & 63)
    word = begin >> 6
    inside = shift >= 0
    high = np.where(inside, code << np.where(inside, shift, 0).astype(np.uint64),
                    code >> np.where(inside, 0, -shift).astype(np.uint64))
    words = np.zeros(int(word[-1]) + 2, np.uint64)
    words[:-1] = np.bitwise_or.reduceat(high, np.searchsorted(word, np.arange(len(words) - 1)))
    spilt = np.flatnonzero(~inside)
    words[word[spilt] + 1] |= code[spilt] << (64 + shift[spilt]).astype(np.uint64)
    return words.astype(">u8").tobytes()[:int(ends[-1] + 7) // 8], begin[::STRIDE].astype(np.uint32)


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every run of as many bits as the longest code has: the symbol whose code it begins with, and that code's length."""
    limit = max(LIMIT, int(lengths.max(initial=0)))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    repeats = 1 << (limit - lengths[order])
    symbols = np.zeros(1 << limit, np.uint32)
    sizes = np.ones(1 << limit, np.int64)
    filled = int(repeats.sum())
    symbols[:filled], sizes[:filled] = np.repeat(order, repeats), np.repeat(lengths[order], repeats)
    return symbols, sizes


def decode(data: bytes, offsets: np.ndarray, count: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``count`` ids of a block; all strides between recorded offsets advance together."""
    symbols, sizes = table
    limit = len(symbols).bit_length() - 1
    raw = np.frombuffer(data + bytes(5), np.uint8).astype(np.uint32)
    window = raw[:-4] << 24 | raw[1:-3] << 16 | raw[2:-2] << 8 | raw[3:-1]
    at, last = offsets.astype(np.int64), len(window) - 1
    out = np.empty((STRIDE, len(at)), np.uint32)
    for row in out:
        found = window[np.minimum(at >> 3, last)] >> (32 - limit - (at & 7)).astype(np.uint32) & np.uint32(len(symbols) - 1)
        row[:] = symbols[found]
        at += sizes[found]
    return out.T.reshape(-1)[:count]
