"""Hashed sets of word shingles, computed for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text that are hashed together; a longer text is hashed on its own.
BLOCK_BYTES = 1 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finisher of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, _GOLDEN)]))


def combined(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive hashes."""
    n = len(hashes) - width + 1
    total = np.full(max(n, 0), width, np.uint64)
    for k in range(width if n > 0 else 0):
        total = total * _GOLDEN + hashes[k:k + n]
    return mixed(total)


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word of ``data``."""
    raw = np.frombuffer(data, np.uint8)
    inside = ~_SPACE[raw]
    edges = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
    values = _BYTE_VALUES[raw[inside]] * _powers(int(lengths.max()))[place]
    return mixed(np.add.reduceat(values, offsets) + lengths.astype(np.uint64)), starts


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``width`` words, A-Z in lower case.

    A text with fewer words has one shingle of all of them; one without words, or
    NULL, has an empty set.
    """
    block: list[bytes] = []
    size = 0
    for k, text in enumerate(texts):
        block.append((text or "").encode("utf-8", "replace").translate(_LOWER))
        size += len(block[-1]) + 1
        if size >= BLOCK_BYTES or k == len(texts) - 1:
            hashes, starts = _word_hashes(b"\n".join(block))
            bounds = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in block]))
            runs = combined(hashes, width)
            for a, b in zip(bounds, bounds[1:]):
                if b - a >= width:
                    yield np.unique(runs[a:b - width + 1])
                else:
                    yield combined(hashes[a:b], b - a) if b > a else hashes[:0]
            block, size = [], 0
