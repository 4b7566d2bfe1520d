"""Exact word numbers for operators that compare the words of whole texts inside Spark tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return, letter case included.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np


class NumberedWords(NamedTuple):
    """Words of several texts in reading order.

    Equal words have equal numbers in ``ids``; text ``k`` holds words ``ends[k - 1]`` to
    ``ends[k]``. ``words`` are the words themselves.
    """

    words: list[bytes]
    ids: np.ndarray
    ends: np.ndarray


def number_words(texts: Sequence[str | None]) -> NumberedWords:
    """Split every text into words and number them; null counts as empty."""
    words, ends = [], np.zeros(len(texts), np.int64)
    for place, text in enumerate(texts):
        # Splitting bytes cuts at exactly the white space above; splitting text would cut at more.
        words += (text or "").encode("utf-8", "replace").split()
        ends[place] = len(words)
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    return NumberedWords(words, ids, ends)


def group_equal(keys: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of rows by ascending ``groups``, then ``keys``, and for each the place of its first equal."""
    order = np.lexsort((keys, groups))
    keys, groups = keys[order], groups[order]
    is_new = np.ones(len(keys), bool)
    is_new[1:] = (keys[1:] != keys[:-1]) | (groups[1:] != groups[:-1])
    return order, np.flatnonzero(is_new)[np.cumsum(is_new) - 1]
