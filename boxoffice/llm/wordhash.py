"""Vectorised word and shingle hashes over batches of texts.

Words are runs of bytes other than ASCII white space, with A-Z lowered. Every word gets a 64-bit hash
from running sums over the batch's UTF-8 bytes, so no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.default_rng(20240501).integers(0, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)
EXACT_VALUES = _BYTE_VALUES.copy()
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, extended as longer chunks arrive."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def need(self, size: int) -> None:
        if len(self.up) < size:
            size = max(size, CHUNK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                powers = np.full(size, base, dtype=np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, dtype=np.uint64))


_POWERS = _Powers()


def running_hash(values: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` gives the hash of any span of ``values`` (unsigned 64-bit)."""
    _POWERS.need(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _POWERS.up[: len(values)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans from ``starts`` to ``ends``, equal for equal spans wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _POWERS.down[starts] + (ends - starts).astype(np.uint64))


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``chunk_bytes``.

    Yields the first row's index, the run's UTF-8 bytes and the texts' boundaries in them; a null text is empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def hash_words(data: np.ndarray, bounds: np.ndarray,
               values: np.ndarray = _BYTE_VALUES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of a run of texts: hashes, then the first word's index per text, starts and ends in bytes.

    With ``EXACT_VALUES`` as ``values``, words that differ in case get different hashes.
    """
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64), none, none
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[edges < len(data)]
    opens[edges] = inside[edges]
    closes[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = span_hash(running_hash(values[data]), starts, ends)
    return hashes, np.searchsorted(starts, bounds), starts, ends


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct five-word shingles as ascending 64-bit hashes.

    A text of one to four words has its whole word sequence as the only shingle; one without words has none.
    """
    for _, data, bounds in text_chunks(texts):
        words, first, _, _ = hash_words(data, bounds)
        shingles = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), dtype=np.uint64)
        for k in range(SHINGLE_WORDS):
            shingles = shingles * _SHINGLE_BASE + words[k : k + len(shingles)]
        shingles = mix(shingles)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= SHINGLE_WORDS:
                own = np.sort(shingles[a : b - SHINGLE_WORDS + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                value = np.array([b - a], dtype=np.uint64)
                for word in words[a:b]:
                    value = mix(value * _SHINGLE_BASE + word)
                yield value
            else:
                yield np.zeros(0, dtype=np.uint64)
