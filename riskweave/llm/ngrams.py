"""Vectorized 64-bit hashes of the words and n-grams of a batch of texts.

A whole Arrow string column is hashed at once: word boundaries come from a byte mask and word
hashes from prefix sums of a polynomial over the UTF-8 bytes, so no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Largest number of text bytes hashed at once; one longer text is hashed alone.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_ORDER = np.array([0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F], np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def byte_class(members: bytes) -> np.ndarray:
    """A 256-entry mask of the given bytes."""
    mask = np.zeros(256, bool)
    mask[list(members)] = True
    return mask


#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = byte_class(b" \t\n\x0b\x0c\r")
#: Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = byte_class(bytes(c for c in range(128) if not chr(c).isalnum()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Finalizer that spreads every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(CHUNK_BYTES, n) + 1
    if size not in _powers:
        _powers.clear()
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


def chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """(first row, slice) of consecutive rows with about CHUNK_BYTES of text each."""
    sizes = np.diff(_offsets(texts))
    start, total = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if total and total + n > CHUNK_BYTES:
            yield start, texts.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < len(texts):
        yield start, texts.slice(start)


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def word_hashes(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, stems: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Hashes of all words, A-Z lower-cased, and where each text's words begin (one entry more than texts).

    Words are runs of bytes outside ``separators``.  ``texts`` has no nulls.  For each number in
    ``stems`` follows one more array: the hashes of the words cut to so many UTF-8 bytes.
    """
    offsets = _offsets(texts)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), *(np.zeros(0, np.uint64) for _ in stems)
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    gap = separators[raw]
    inner = offsets[(offsets > 0) & (offsets < len(raw))]
    after_gap = np.concatenate(([True], gap[:-1]))
    after_gap[inner] = True
    before_gap = np.concatenate((gap[1:], [True]))
    before_gap[inner - 1] = True
    starts = np.flatnonzero(~gap & after_gap)
    ends = np.flatnonzero(~gap & before_gap) + 1
    power, inverse = _power_table(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * power[: len(raw)], out=sums[1:])
    words, *cut = (mix((sums[to] - sums[starts]) * inverse[starts]) for to in (ends, *(np.minimum(ends, starts + n) for n in stems)))
    return words, np.searchsorted(starts, offsets), *cut


def window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words inside one text, and where each text's runs begin."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    begins = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], counts)
    total = np.full(len(at), size, np.uint64)
    for k in range(size):
        total += words[at + k] * _ORDER[k]
    return mix(total), begins
