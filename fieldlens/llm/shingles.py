"""Sets of word shingles and their SuperMinHash signatures, for many texts at a time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from fieldlens.llm.wordhash import hash_words, mix

#: Slots of a signature. A prime, so that equal steps around the slots visit each of them.
SLOTS = 101
BANDS = 25
BAND_SLOTS = 4
#: Bits of each slot kept for estimates.
SLOT_BITS = 4
#: 64-bit integers of a set's parity bits.
PARITY_LONGS = 16

_STEP = np.uint64(0xD1342543DE82EF95)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: Sequence[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words.

    A text with fewer words is one shingle as a whole; one without words has none.
    """
    found = hash_words(texts)
    ends = np.cumsum(np.bincount(found.text, minlength=len(texts)))
    runs = np.zeros(max(0, len(found.hash) - words + 1), np.uint64)
    for place in range(words):
        runs = runs * _STEP + found.hash[place : place + len(runs)]
    sets, start = [], 0
    for end in ends:
        if end - start >= words:
            own = runs[start : end - words + 1]
        else:
            own = np.zeros(min(1, end - start), np.uint64)
            for value in found.hash[start:end]:
                own = own * _STEP + value
        sets.append(np.unique(mix(own)))
        start = end
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of SLOTS minima per set.

    Each element ranks all slots by a random permutation: on level 0 it offers a value below 1
    to one slot, on level 1 a value from 1 to 2 to the next, and so on. A slot keeps its least
    offer. Once all slots of a set are taken, later levels can't change it and are skipped; a
    set much larger than the signature needs about one level. The permutation is a walk around
    the slots with a random start and step.
    """
    owner = np.repeat(np.arange(len(sets)), [len(part) for part in sets])
    values = np.concatenate([*sets, np.zeros(0, np.uint64)])
    start = (values % np.uint64(SLOTS)).astype(np.int64)
    step = 1 + ((values >> np.uint64(20)) % np.uint64(SLOTS - 1)).astype(np.int64)
    least = np.full((len(sets), SLOTS), _EMPTY)
    for level in range(SLOTS):
        shift = np.uint64(level * int(_STEP) & int(_EMPTY))
        offer = (mix(values + shift) >> np.uint64(8)) | np.uint64(level << 56)
        np.minimum.at(least.reshape(-1), owner * SLOTS + (start + level * step) % SLOTS, offer)
        open_sets = (least == _EMPTY).any(axis=1)
        stay = open_sets[owner]
        if not stay.any():
            break
        owner, values, start, step = owner[stay], values[stay], start[stay], step[stay]
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key per band; sets that agree in all slots of a band share its key."""
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(least), BANDS)).copy()
    for place in range(BAND_SLOTS):
        keys = mix(keys * _STEP + least[:, place : BANDS * BAND_SLOTS : BAND_SLOTS])
    return keys.view(np.int64)


def bit_planes(least: np.ndarray) -> np.ndarray:
    """The last SLOT_BITS bits of all slots, bit by bit, each as two 64-bit integers.

    Slots differ where any of their bits do, so a few bit operations count the slots in which
    two signatures agree.
    """
    planes = np.zeros((len(least), SLOT_BITS, 128), np.uint8)
    for bit in range(SLOT_BITS):
        planes[:, bit, :SLOTS] = (least >> np.uint64(bit)) & np.uint64(1)
    return np.packbits(planes.reshape(len(least), -1), axis=1).view(np.int64)


def parity_bits(sets: list[np.ndarray]) -> np.ndarray:
    """Per set, for each of 64 * PARITY_LONGS hashed places, whether an odd number of elements fall there.

    Every element that only one of two sets holds turns one bit, so two sets differ in at least
    as many elements as their parities differ in bits.
    """
    owner = np.repeat(np.arange(len(sets)), [len(part) for part in sets])
    values = np.concatenate([*sets, np.zeros(0, np.uint64)])
    bits = np.zeros(len(sets) * PARITY_LONGS, np.uint64)
    place = owner * PARITY_LONGS + ((values >> np.uint64(6)) % np.uint64(PARITY_LONGS)).astype(np.int64)
    np.bitwise_xor.at(bits, place, np.uint64(1) << (values & np.uint64(63)))
    return bits.view(np.int64).reshape(len(sets), PARITY_LONGS)


def fewest_agreeing(similarity: float) -> int:
    """Slots in which sets of this similarity agree at least, but for one pair in a million."""
    agree = similarity + (1 - similarity) / (1 << SLOT_BITS)
    return int(SLOTS * agree - 5 * np.sqrt(SLOTS * agree * (1 - agree)))
