"""Vectorized word hashing for operators that read whole texts inside Spark tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z folded to a-z. Its hash depends on its bytes only, so tasks on
different machines agree without sharing a vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

#: Bytes hashed at a time; bounds the working memory of a task whatever a text's length.
SLICE_BYTES = 1 << 17

_SPACES = b" \t\n\x0b\x0c\r"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


def _powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_CODES = _byte_codes()
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(_SPACES)] = True
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
_POWERS = _powers(_MULTIPLIER, 2 * SLICE_BYTES)
_INVERSES = _powers(_INVERSE, 2 * SLICE_BYTES)


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


class Words(NamedTuple):
    """Words in reading order: their hashes, the text each stands in, and its unit there.

    ``unit`` counts the break bytes read so far over all texts, so words of one sentence or
    line share a number and no two texts do.
    """

    hash: np.ndarray
    text: np.ndarray
    unit: np.ndarray
    stem: np.ndarray


def _slices(joined: bytes) -> Iterator[tuple[int, int]]:
    """Cut at white space into slices of about SLICE_BYTES; a longer word stays whole."""
    start = 0
    while start < len(joined):
        end = start + SLICE_BYTES
        if end < len(joined):
            while end < len(joined) and joined[end] not in _SPACES:
                end += 1
        end = min(end, len(joined))
        yield start, end
        start = end


def _hash_slice(data: np.ndarray, gaps: np.ndarray, stem: int) -> tuple[np.ndarray, ...]:
    """Start positions and hashes of the words of one slice, and of their first ``stem`` bytes.

    A word's hash is a polynomial in its bytes: the difference of two running sums, shifted
    back to the start of the slice by the multiplier's inverse.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(gaps[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _POWERS, _INVERSES
    if len(data) > len(powers):
        powers, inverses = _powers(_MULTIPLIER, len(data)), _powers(_INVERSE, len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * powers[: len(data)], out=sums[1:])

    def hashes(until: np.ndarray) -> np.ndarray:
        return mix((sums[until] - sums[starts]) * inverses[starts] + (until - starts).astype(np.uint64))

    return starts, hashes(ends), hashes(np.minimum(ends, starts + stem)) if stem else starts[:0]


def hash_words(
    texts: Sequence[str | None], breaks: bytes = b"", separators: bytes = b"", stem: int = 0
) -> Words:
    """Hash every word of ``texts``; null counts as empty.

    ``separators`` are bytes that end a word besides white space; ``breaks`` end a unit.
    With ``stem`` set, the first so many bytes of each word are hashed as well.
    """
    gaps = _IS_SPACE.copy()
    gaps[list(separators)] = True
    parts = [_encoded(text) for text in texts]
    joined = b"\n".join(parts)
    offsets = np.cumsum([0, *(len(part) + 1 for part in parts)])
    is_break = np.zeros(256, dtype=bool)
    is_break[list(breaks)] = True
    hashes, starts, units, stems, seen = [], [], [], [], 0
    for low, high in _slices(joined):
        data = np.frombuffer(joined, dtype=np.uint8, count=high - low, offset=low)
        begin, value, short = _hash_slice(data, gaps, stem)
        hashes.append(value)
        stems.append(short)
        starts.append(begin + low)
        if breaks:
            running = np.cumsum(is_break[data], dtype=np.int64)
            units.append(running[begin] - is_break[data[begin]] + seen)
            seen += int(running[-1])
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none.astype(np.uint64))
    text = np.searchsorted(offsets, np.concatenate(starts), side="right") - 1
    unit = text + (np.concatenate(units) if breaks else 0)
    return Words(np.concatenate(hashes), text, unit, np.concatenate(stems))


def hash_grams(texts: Sequence[str | None], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of every run of ``size`` bytes and the text each stands in, slice by slice.

    White space takes part, so the first and last bytes of a word have runs of their own.
    """
    for number, text in enumerate(texts):
        data = _encoded(text)
        for low in range(0, len(data) - size + 1, SLICE_BYTES):
            part = np.frombuffer(data, np.uint8, min(SLICE_BYTES + size - 1, len(data) - low), low)
            codes = _CODES[part]
            runs = codes[: len(part) - size + 1].copy()
            for place in range(1, size):
                runs *= _MULTIPLIER
                runs += codes[place : place + len(runs)]
            runs ^= runs >> np.uint64(29)
            yield runs * _MULTIPLIER, np.full(len(runs), number)


def batches_of(texts: Sequence[str | None], most: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Split ``texts`` into ranges of about ``most`` characters; a longer text stands alone."""
    start = size = 0
    for place, text in enumerate(texts):
        length = len(text or "")
        if place > start and size + length > most:
            yield start, place
            start, size = place, 0
        size += length
    if start < len(texts):
        yield start, len(texts)
