"""64-bit names of byte strings inside larger texts, computed for all places at once.

A string's name is a polynomial of its bytes, modulo 2**64, with a random coefficient for each byte
value, then mixed. Equal strings have equal names wherever they stand; two different ones share a
name with a chance of about 2**-60."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BYTE_NAMES = np.random.default_rng(400).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """2**bits powers of an odd base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def prefix_names(data: np.ndarray, length: int) -> np.ndarray:
    """Names of the `length` bytes that start at each position with that many bytes left."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    up, down = _powers(max(18, len(data).bit_length()))
    np.cumsum(_BYTE_NAMES[data] * up[: len(data)], out=sums[1:])
    # Undoing the power of its start makes equal windows equal at any place.
    return mixed((sums[length:] - sums[:-length]) * down[: len(data) - length + 1])


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
TEXT_BYTES = 1 << 18


def word_edges(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and stops."""
    edge = np.flatnonzero(np.diff(_SPACE[np.frombuffer(b" " + text + b" ", np.uint8)].view(np.int8)))
    return edge[::2], edge[1::2]


def _some_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    edge = np.flatnonzero(np.diff(_SPACE[data].view(np.int8)))
    starts, stops = edge[::2] + 1, edge[1::2] + 1
    up, down = _powers(max(18, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_NAMES[_LOWER[data]] * up[: len(data)], out=sums[1:])
    begin = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return mixed((sums[stops] - sums[starts]) * down[starts]), np.diff(np.searchsorted(starts, begin)), starts, stops


def word_names(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(names of all words, number of words in each text); words lie between ASCII white space and
    have the same name in upper and lower case of A to Z."""
    names, counts, held, size = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [], 0
    for i, text in enumerate(texts):
        held.append(text)
        size += len(text)
        if size >= TEXT_BYTES or i == len(texts) - 1:
            some = _some_words(held)
            names.append(some[0])
            counts.append(some[1])
            held, size = [], 0
    return np.concatenate(names), np.concatenate(counts)


def located_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray]:
    """(distinct names, one spelling of each, in lower case; for every word its place among them;
    number of words in each text), for texts of moderate size in all."""
    names, counts, starts, stops = _some_words(texts)
    data = b" ".join([b"", *texts, b""]).lower()
    distinct, first, place = np.unique(names, return_index=True, return_inverse=True)
    return distinct, [data[a:b] for a, b in zip(starts[first].tolist(), stops[first].tolist())], place, counts
