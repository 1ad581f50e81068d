"""Words of whole texts as 64-bit hashes, computed with numpy over Arrow batches.

A word is a maximal run of bytes of one class (``SPACED`` or ``LETTERS``) in the
UTF-8 text, with A-Z lower-cased. Equal words have equal hashes in every task;
different words collide with a probability of about 2**-64.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
#: Bytes outside of words when words are split at white space.
_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
SPACED = ~_SPACE
#: Bytes of words made of letters only; every non-ASCII character counts as a letter.
LETTERS = ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)

_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
_SEGMENT = 1 << 17
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that close inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_numbers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed)) | np.uint64(1)


_CODES = odd_numbers(256, 7)[_LOWER]


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = (np.full(_SEGMENT + 1, b, dtype=np.uint64) for b in (_BASE, inverse))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@dataclass
class Words:
    """Word hashes of several texts; ``bounds[i]:bounds[i + 1]`` are those of text i.

    ``prefixes`` has a row for each word: the hashes of its first bytes, for
    every length asked for.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    prefixes: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> np.ndarray:
        return self.hashes[self.bounds[i] : self.bounds[i + 1]]


def in_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds one text or at most ``max_bytes`` of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def hash_words(texts: pa.Array, inside: np.ndarray = SPACED, prefix_bytes: tuple[int, ...] = ()) -> Words:
    """Hash the words of every text; a NULL text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    word = inside[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = word[cuts]
    last[cuts - 1] = word[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1

    up, down = _powers()
    hashes, i = np.empty(len(starts), np.uint64), 0
    prefixes = np.zeros((len(starts), len(prefix_bytes)), np.uint64)
    while i < len(starts):
        a = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, a + _SEGMENT, "right")))
        b = ends[j - 1]
        if b - a > _SEGMENT:  # one word longer than a segment
            hashes[i] = int.from_bytes(hashlib.blake2b(_LOWER[data[a:b]].tobytes(), digest_size=8).digest(), "little")
        else:
            sums = np.zeros(b - a + 1, np.uint64)
            np.cumsum(_CODES[data[a:b]] * up[: b - a], out=sums[1:])
            at = starts[i:j] - a
            hashes[i:j] = (sums[ends[i:j] - a] - sums[at]) * down[at]
            for k, length in enumerate(prefix_bytes):
                prefixes[i:j, k] = (sums[np.minimum(ends[i:j] - a, at + length)] - sums[at]) * down[at]
        i = j
    return Words(mix(hashes), np.searchsorted(starts, offsets), mix(prefixes))


def shingle_hashes(words: Words, k: int) -> np.ndarray:
    """At each word position, the hash of the ``k`` words that start there.

    The last ``k - 1`` positions of a text reach into the next text; callers
    leave them out.
    """
    n = len(words.hashes) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j, m in enumerate(odd_numbers(k, 11)):
        total += words.hashes[j : j + n] * m
    return mix(total)
