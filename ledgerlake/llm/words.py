"""Words of whole texts as 64-bit hashes, computed on UTF-8 bytes with numpy.

A word is a maximal run of bytes that are not separators; separators are ASCII, so a run never
splits a character. Words are hashed by the polynomial ``sum(value[byte] * BASE ** position)``
modulo 2**64, which vectorises over many texts at once, then mixed. Work proceeds in blocks of
bytes that end at a separator, so that memory does not depend on the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 16
GROUP_BYTES = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

# ASCII white space: tab to carriage return, and the blank.
SPACES = frozenset(range(0x09, 0x0E)) | {0x20}
# Every ASCII byte that is neither a digit nor a letter once A-Z are lower-cased.
NON_ALPHANUMERIC = frozenset(range(0x80)) - frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz")


class Words(NamedTuple):
    """Words of a group of texts: ``offsets[i]:offsets[i + 1]`` are the words of text ``i``."""

    data: np.ndarray  # bytes of the texts, a line feed after each
    hashes: np.ndarray
    starts: np.ndarray  # first byte of each word in ``data``
    ends: np.ndarray  # byte after the last
    offsets: np.ndarray
    texts: np.ndarray  # first byte of each text in ``data``


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * BASE)


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = powers(BASE, BLOCK_BYTES), powers(BASE_INVERSE, BLOCK_BYTES)


def groups(texts: pa.Array, most_bytes: int = GROUP_BYTES) -> Iterator[list[bytes]]:
    """The texts as UTF-8, null as empty, in order, in lists of about ``most_bytes``."""
    out, size = [], 0
    for text in texts.cast(pa.large_binary()):
        raw = text.as_py() or b""
        if out and size + len(raw) > most_bytes:
            yield out
            out, size = [], 0
        out.append(raw)
        size += len(raw)
    if out:
        yield out


def split_words(texts: list[bytes], separators: frozenset[int] = SPACES, lower: bool = True) -> Words:
    """Words between ``separators``; ``lower`` lower-cases A-Z first."""
    joined = b"\n".join([*texts, b""])
    data = np.frombuffer(joined.lower() if lower else joined, dtype=np.uint8)
    values = _BYTE_VALUES.copy()
    values[list(separators)] = 0
    hashes, starts, ends, at = [], [], [], 0
    while at < len(data):
        terms = values[data[at : at + BLOCK_BYTES]]
        if terms[-1]:  # the block ends inside a word: stop before that word, or go on to its end
            gaps = np.flatnonzero(terms == 0)
            stop = gaps[-1] + 1 if len(gaps) else len(terms) + int(np.argmin(values[data[at + len(terms) :]]))
            terms = values[data[at : at + stop]]
        edges = np.flatnonzero(np.diff(terms != 0, prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        if len(first):
            longer = len(terms) > BLOCK_BYTES
            up, down = (powers(b, len(terms)) for b in (BASE, BASE_INVERSE)) if longer else (_POWERS, _INVERSES)
            sums = np.zeros(len(terms) + 1, dtype=np.uint64)
            np.cumsum(terms * up[: len(terms)], out=sums[1:])
            hashes.append((sums[last] - sums[first]) * down[first])
            starts.append(first + at)
            ends.append(last + at)
        at += len(terms)
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    none = np.empty(0, dtype=np.int64)
    begins = np.concatenate([none, *starts])
    words = mixed(np.concatenate([none.astype(np.uint64), *hashes]))
    return Words(data, words, begins, np.concatenate([none, *ends]), np.searchsorted(begins, bounds), bounds[:-1])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words; all words as one run if there are fewer, none without words."""
    size = min(size, len(words))
    if not size:
        return words[:0]
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        out = out * BASE + words[i : i + len(out)]
    return mixed(out + np.uint64(size))
