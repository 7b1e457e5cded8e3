"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

White space is the six ASCII characters 0x09-0x0D and 0x20; letters A-Z count as
a-z.  Hashes have 64 bits and depend only on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes handled at a time, so that memory does not follow the batch.
BLOCK_BYTES = 500_000

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64)[_LOWER]
_RADIX = 0x5851F42D4C957F2D


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts as UTF-8 in runs of about ``BLOCK_BYTES``, NULL as empty."""
    block, size = [], 0
    for start in range(0, len(texts), 100):
        for text in texts.slice(start, 100).cast(pa.binary()).to_pylist():
            block.append(text or b"")
            size += len(block[-1])
            if size >= BLOCK_BYTES:
                yield block
                block, size = [], 0
    if block:
        yield block


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and where each text's words begin and end."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    space = _SPACE[data]
    turns = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = turns[::2], turns[1::2]
    power = np.cumprod(np.full(len(data), _RADIX, dtype=np.uint64))
    inverse = np.cumprod(np.full(len(data), pow(_RADIX, -1, 1 << 64), dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * power)])
    words = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    edges = np.cumsum([1] + [len(text) + 1 for text in texts])
    return words, np.searchsorted(starts, edges)


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted hashes; a text with fewer
    words is one shingle, a text without words has none."""
    words, bounds = word_hashes(texts)
    rows = max(0, len(words) - width + 1)
    shingles = np.zeros(rows, dtype=np.uint64)
    for k in range(width):
        shingles = mix(shingles + words[k:k + rows] + np.uint64(k))
    found = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= width:
            found.append(np.unique(shingles[start:end - width + 1]))
        elif end > start:
            short = np.array([end - start], dtype=np.uint64)
            for k in range(start, end):
                short = mix(short + words[k])
            found.append(short)
        else:
            found.append(np.empty(0, dtype=np.uint64))
    return found
