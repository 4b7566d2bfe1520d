"""Find stretches of text that repeat themselves word for word, and cut them down to one round.

A run is a stretch of words with smallest period q, at least four rounds and six words long, that
no neighbouring word continues. Runs are found by internal pattern matching. Words are cut into
blocks of 2, 4, 8, ... words. A run of period q holds a whole block of more than q and at most 2q
words, and in it that block occurs again q words later or earlier, never nearer. So every block is
looked up in its neighbouring windows: a suffix array holds all occurrences of a block in one
range, and a wavelet tree over the array gives the next position after (and before) the block's own in
that range. Such occurrences form a progression whose step is the candidate period; comparing
words outwards from the block gives the run's ends.

Texts are compared word by word, exactly. Null and empty texts have no runs. A task works on
about ``BATCH_CHARS`` characters at a time; a longer text takes memory in proportion to its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from fieldlens.llm.wordhash import batches_of
from fieldlens.llm.wordids import group_equal, number_words

#: A run repeats its period at least so many times and has at least so many words.
FEWEST_ROUNDS = 4
FEWEST_WORDS = 6
BATCH_CHARS = 1 << 20


class WaveletTree:
    """Numbers in a fixed order, with queries on any range of places.

    One level per bit, highest first: a level keeps, for every place, how many numbers before it
    have a 0 there, and the next level holds the numbers with a 0 before those with a 1.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._levels = []
        for bit in reversed(range(int(values.max(initial=1)).bit_length())):
            is_zero = (values >> bit) & 1 == 0
            self._levels.append((bit, np.r_[0, np.cumsum(is_zero)]))
            values = np.r_[values[is_zero], values[~is_zero]]

    def count_below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many of the numbers at places ``low`` to ``high`` are less than ``bound``."""
        below = np.zeros(len(low), np.int64)
        for bit, zeros in self._levels:
            zero_low, zero_high = zeros[low], zeros[high]
            is_one = (bound >> bit) & 1 == 1
            below += np.where(is_one, zero_high - zero_low, 0)
            low = np.where(is_one, zeros[-1] + low - zero_low, zero_low)
            high = np.where(is_one, zeros[-1] + high - zero_high, zero_high)
        return below

    def in_order(self, low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The number with ``place`` smaller ones among those at places ``low`` to ``high``."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self._levels:
            zero_low, zero_high = zeros[low], zeros[high]
            is_one = place >= zero_high - zero_low
            place = np.where(is_one, place - (zero_high - zero_low), place)
            value |= is_one.astype(np.int64) << bit
            low = np.where(is_one, zeros[-1] + low - zero_low, zero_low)
            high = np.where(is_one, zeros[-1] + high - zero_high, zero_high)
        return value


class Blocks(NamedTuple):
    """Aligned blocks that occur more than once in their text, with their suffix array range."""

    start: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray


def suffix_ranges(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, Blocks]:
    """Suffix array of numbered words, and the ranges in it of all repeated aligned blocks.

    Suffixes are sorted by their text and first word, then by twice as many words each round. Only
    suffixes whose words so far occur again in the same text stay in play, and sorting ends with
    the longest block that fits into half a text.
    """
    words, lengths = len(ids), np.diff(ends, prepend=0)
    text_of = np.repeat(np.arange(len(ends)), lengths)
    suffixes, first = group_equal(ids, text_of)
    # Equal classes stand for equal words so far; what lies behind a text's end equals no word.
    class_of, text_end = np.empty(words + 1, np.int64), ends[text_of]
    class_of[suffixes] = first
    slots, size = np.arange(words), 1
    found = [(np.zeros(0, np.int64),) * 4]
    while True:
        members = np.bincount(first, minlength=len(slots))[first]
        repeated = members > 1
        first = (np.cumsum(repeated) - 1)[first[repeated]]
        slots, members = slots[repeated], members[repeated]
        active = suffixes[slots]
        if size > 1:
            is_block = active % size == 0
            low = slots[first[is_block]]
            found.append((active[is_block], np.full(len(low), size), low, low + members[is_block]))
        size *= 2
        if not len(slots) or 2 * size > lengths.max():
            return suffixes, Blocks(*map(np.concatenate, zip(*found)))
        following = active + size // 2
        after = np.where(following < text_end[active], class_of[following], -1)
        order, first = group_equal(after, first)
        suffixes[slots] = active[order]
        class_of[active[order]] = slots[first]


def _candidates(ids: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """(place, period): the word at ``place`` equals the one ``period`` words later, and so on."""
    suffixes, blocks = suffix_ranges(ids, ends)
    if not len(blocks.start):
        return
    tree = WaveletTree(suffixes)
    before = tree.count_below(blocks.low, blocks.high, blocks.start)
    for side in (1, -1):
        has_other = (before + side >= 0) & (before + side < blocks.high - blocks.low)
        start, size, low, high = (part[has_other] for part in blocks)
        other = tree.in_order(low, high, before[has_other] + side)
        period = np.abs(other - start)
        # Other distances belong to blocks of other sizes.
        fits = (2 * period >= size) & (period < size)
        start, size, period, other = start[fits], size[fits], period[fits], other[fits]
        # Neighbouring blocks of one run say the same; the first of them is enough.
        order = np.lexsort((start, period, size))
        start, size, period, other = start[order], size[order], period[order], other[order]
        is_first = np.ones(len(start), bool)
        is_first[1:] = (size[1:] != size[:-1]) | (period[1:] != period[:-1]) | (start[1:] != start[:-1] + size[1:])
        yield from zip(np.minimum(start, other)[is_first].tolist(), period[is_first].tolist())


def _matching(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements of two equally long arrays agree, reading only as far as needed."""
    done, step = 0, 32
    while done < len(left):
        differ = left[done : done + step] != right[done : done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return len(left)


class Run(NamedTuple):
    """``length`` words from word ``start`` on, with smallest period ``period``."""

    start: int
    length: int
    period: int


def find_runs(ids: np.ndarray, ends: np.ndarray) -> list[list[Run]]:
    """The runs of each text, by start, then period. ``ids`` and ``ends`` number the texts' words."""
    found: list[set[Run]] = [set() for _ in ends]
    begins = np.r_[0, ends[:-1]]
    covered: dict[int, int] = {}
    for place, period in sorted(_candidates(ids, ends)):
        if covered.get(period, 0) > place:
            continue
        text = int(np.searchsorted(ends, place, side="right"))
        begin, end = int(begins[text]), int(ends[text])
        right = _matching(ids[place : end - period], ids[place + period : end])
        left = _matching(ids[begin:place][::-1], ids[begin + period : place + period][::-1])
        covered[period] = place + right
        length = left + right + period
        if length >= max(FEWEST_WORDS, FEWEST_ROUNDS * period):
            found[text].add(Run(place - left - begin, length, period))
    return [sorted(runs, key=lambda run: (run.start, run.period)) for runs in found]


def _collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by spaces, without those that any run holds after its first round."""
    if not runs:
        return b" ".join(words)
    keep = np.ones(len(words), bool)
    for run in runs:
        keep[run.start + run.period : run.start + run.length] = False
    return b" ".join([words[place] for place in np.flatnonzero(keep)])


def _described(doc_id: int, words: list[bytes], runs: list[Run], with_text: bool) -> tuple:
    longest = max(runs, key=lambda run: (Fraction(run.length, run.period), -run.start, -run.period), default=None)
    listed = "".join(f"{run.start},{run.length},{run.period}\n" for run in runs)
    text = _collapsed(words, runs)
    return (
        doc_id,
        len(runs),
        *(longest or (None, None, None)),
        1000 * longest.length // longest.period if longest else None,
        hashlib.sha256(listed.encode()).hexdigest(),
        hashlib.sha256(text).hexdigest(),
        *([[tuple(run) for run in runs], text.decode("utf-8", "replace")] if with_text else []),
    )


def periodic_runs(documents: DataFrame, with_text: bool = True) -> DataFrame:
    """Runs of every document of (doc_id, text), and its text with each run cut to one round.

    Returns doc_id, n_runs; start, length, period and exponent_milli (rounds times 1000, rounded
    down) of the run with most rounds, null without runs; runs_sha256 and collapsed_sha256, digests
    of all runs and of the shortened text; and, unless ``with_text`` is false, ``runs`` and ``collapsed``
    themselves. Other columns of ``documents`` are left out.
    """

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, ids = frame["text"].tolist(), frame["doc_id"].tolist()
            for low, high in batches_of(texts, BATCH_CHARS):
                words, numbers, ends = number_words(texts[low:high])
                begins = np.r_[0, ends[:-1]]
                runs = find_runs(numbers, ends)
                rows = [
                    _described(ids[low + text], words[begins[text] : ends[text]], runs[text], with_text)
                    for text in range(high - low)
                ]
                yield pd.DataFrame(rows, columns=names, dtype=object)

    schema = (
        "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
        "runs_sha256 string, collapsed_sha256 string"
    )
    if with_text:
        schema += ", runs array<struct<start: long, length: long, period: long>>, collapsed string"
    names = [part.split(" ")[0] for part in schema.split(", ")[:8]] + ["runs", "collapsed"][: 2 * with_text]
    return documents.select("doc_id", "text").mapInPandas(describe, schema)
