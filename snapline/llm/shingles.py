"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
SLICE = 1 << 20  # bytes hashed at once; longer texts are cut between words
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: np.uint64 = _ODD) -> np.ndarray:
    return np.cumprod(np.full(n, base, dtype=np.uint64), dtype=np.uint64)


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def hash_words(data: bytes, longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of bytes other than ASCII white space.

    With ``longest`` only so many bytes at a word's beginning count.
    """
    raw = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACES[raw], [True]]).astype(np.int8)))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if longest:
        lengths = np.minimum(lengths, longest)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    inside = np.arange(lengths.sum()) - np.repeat(first, lengths)
    values = _BYTES[raw[np.repeat(starts, lengths) + inside]] * powers(int(lengths.max()))[inside]
    return starts, mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def word_hashes(texts: list[str]) -> Iterator[np.ndarray]:
    """The hashes of each text's words, in order, with A-Z in lower case."""
    data = [t.encode("utf-8", "surrogatepass").lower() for t in texts]  # bytes.lower changes A-Z only
    at = 0
    while at < len(data):
        size, end = 0, at
        while end < len(data) and (end == at or size + len(data[end]) <= SLICE):
            size += len(data[end]) + 1
            end += 1
        if size > SLICE + 1:  # one long text
            text, parts, a = data[at], [], 0
            while a < len(text):
                space = _SPACE.search(text, a + SLICE)
                b = space.end() if space else len(text)
                parts.append(hash_words(text[a:b])[1])
                a = b
            yield np.concatenate(parts)
        else:
            starts, hashes = hash_words(b"\n".join(data[at:end]))
            limits = np.cumsum([0, *(len(d) + 1 for d in data[at:end])])
            yield from np.split(hashes, np.searchsorted(starts, limits[1:-1]))
        at = end


def shingle_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``words`` words, ascending.

    A shorter text is one shingle as a whole; a text without words has none.
    """
    factors = powers(words)
    for hashes in word_hashes(texts):
        n = min(words, len(hashes))
        if not n:
            yield hashes
            continue
        sums = np.zeros(len(hashes) - n + 1, np.uint64)
        for k in range(n):
            sums += hashes[k : k + len(sums)] * factors[k]
        yield np.unique(mix(sums + np.uint64(n)))
