"""Texts as sets of word shingles: hashes of every five consecutive words."""

from __future__ import annotations

from functools import cache

import numpy as np

from cardscreen.llm.decontamination import LOWER

WORDS = 5
#: Text to turn into shingles at a time.
CHUNK_BYTES = 4_000_000

_FACTORS = np.array([1, *(pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, WORDS))], np.uint64)
_BASE = 0xD1342543DE82EF95
#: Bytes hashed at a time, so that the running sums stay small.
_BLOCK = 1 << 18


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit numbers evenly; another seed gives another order."""
    x = x ^ np.uint64((seed * 0xD6E8FEB86659FD93 + 0x2545F4914F6CDD1D) % (1 << 64))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


_BYTES = mix(np.arange(256, dtype=np.uint64), 4)


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse."""
    return tuple(np.cumprod(np.full(n, x, np.uint64)) for x in (_BASE, pow(_BASE, -1, 1 << 64)))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(first byte, hash) of each word in bytes where spaces part the words.

    A word's hash is a polynomial in its bytes: a difference of two running sums.
    """
    begins, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        stop = data.find(b" ", at + _BLOCK)
        stop = len(data) if stop < 0 else stop
        char = np.frombuffer(data, np.uint8, stop - at, at)
        edge = np.flatnonzero(np.diff(char != 32, prepend=False, append=False))
        begin, end = edge[::2], edge[1::2]
        power, inverse = _powers(1 << len(char).bit_length())
        total = np.zeros(len(char) + 1, np.uint64)
        np.cumsum(_BYTES[char] * power[:len(char)], out=total[1:])
        begins.append(begin + at)
        hashes.append(mix((total[end] - total[begin]) * inverse[begin]))
        at = stop
    return np.concatenate(begins), np.concatenate(hashes)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, shingle) of all shingles in the texts, given in UTF-8.

    A text of fewer than five words, but not none, is one shingle.
    """
    begin, word = word_hashes(b" ".join(texts).translate(LOWER))
    bounds = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    length = np.diff(np.searchsorted(begin, bounds), prepend=0)
    owner = np.repeat(np.arange(len(texts)), length)
    n = max(0, len(word) - WORDS + 1)
    whole = owner[:n] == owner[len(word) - n:]
    shingle = np.zeros(n, np.uint64)
    for k, factor in enumerate(_FACTORS):
        shingle += word[k:k + n] * factor
    owner, shingle = owner[:n][whole], shingle[whole]
    first = np.cumsum(length) - length
    for size in range(1, WORDS):
        short = np.flatnonzero(length == size)
        owner = np.concatenate([owner, short])
        shingle = np.concatenate([shingle, sum(word[first[short] + k] * _FACTORS[k] for k in range(size))])
    return owner, mix(shingle)


def sets(owner: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different shingles, in order of text and shingle."""
    # One packed number sorts much faster than two keys. Shingles that differ only in the bits it drops need both.
    bits = np.uint64(int(owner.max(initial=0)).bit_length())
    packed = shingle >> bits
    if bits:
        packed |= owner.astype(np.uint64) << (np.uint64(64) - bits)
    order = np.argsort(packed)
    packed, ordered = packed[order], shingle[order]
    if ((packed[1:] == packed[:-1]) & (ordered[1:] != ordered[:-1])).any():
        order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])
    return owner[new], shingle[new]


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return sets(*shingles(texts))


def set_keys(first: np.ndarray, shingle: np.ndarray) -> list[bytes]:
    """A 128-bit key of each set; ``first`` says where in ``shingle`` the sets begin."""
    sums = np.stack([np.add.reduceat(mix(shingle, seed), first) for seed in (1, 2)], axis=1)
    data = sums.tobytes()
    return [data[i:i + 16] for i in range(0, len(data), 16)]
