"""Quality rules over document statistics: fixed limits first, then learned trees.

Every whole text is described by counts of its words, characters, symbols and repetitions. Texts
beyond the fixed limits are rejected outright. For the others, gradient-boosted trees over shares
of those counts judge, trained on a bounded sample of labelled documents. More symbols, repeated
lines or repeated phrases never raise a text's score, whatever the sample says.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Null and empty texts have zero of everything and are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm import boosted_trees
from fieldlens.llm.boosted_trees import BoostedTrees
from fieldlens.llm.samples import labelled_sample
from fieldlens.llm.wordhash import batches_of
from fieldlens.llm.wordids import group_equal, number_words

FEWEST_WORDS = 50
#: Most words, in percent, that may stand in phrases found twice or more.
MOST_REPEATED_PERCENT = 50
PHRASE_WORDS = 3
SYMBOLS = b"#*$%&|<>"
#: Documents scoring at least this are kept.
KEEP_FROM = 0.3
#: Labelled documents used for training, at most.
SAMPLE_DOCUMENTS = 10_000
BATCH_CHARS = 1 << 20

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees see, and in which direction each may move the score.
FEATURES = {
    "words": 0,
    "characters a word": 0,
    "symbols a character": -1,
    "repeated lines a word": -1,
    "repeated words": -1,
    "distinct words": 0,
    "capitals a letter": 0,
    "digits a character": 0,
    "marks a word": 0,
    "line ends a word": 0,
}

_SPACES = list(b" \t\n\x0b\x0c\r")


def _repeated_words(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per text, the number of words that stand in a phrase found twice or more in it."""
    text_of = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    distinct = int(ids.max(initial=0)) + 1
    phrase = ids
    for length in range(2, PHRASE_WORDS + 1):
        # Phrases one word longer: the class of the shorter one and the next word.
        order, first = group_equal(phrase[: len(ids) - length + 1] * distinct + ids[length - 1 :], text_of[length - 1 :])
        phrase = np.empty(len(order), np.int64)
        phrase[order] = first
    if not len(phrase):
        return np.zeros(len(ends), np.int64)
    last = PHRASE_WORDS - 1
    is_whole = text_of[last:] == text_of[: len(text_of) - last]
    often = is_whole & (np.bincount(phrase[is_whole], minlength=len(phrase))[phrase] > 1)
    inside = np.zeros(len(ids), bool)
    for place in range(PHRASE_WORDS):
        inside[place : place + len(often)] |= often
    return np.bincount(text_of[inside], minlength=len(ends))


def statistics(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its COUNTS and its FEATURES."""
    words = number_words(texts)
    n_words = np.diff(words.ends, prepend=0)
    counts, shares = np.zeros((len(texts), len(COUNTS)), np.int64), np.zeros((len(texts), len(FEATURES)))
    repeated, start = _repeated_words(words.ids, words.ends), 0
    for place, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        used = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        # Bytes 0x80 to 0xBF continue a character.
        characters = int(used.sum() - used[0x80:0xC0].sum() - used[_SPACES].sum())
        lines = [line for line in data.split(b"\n") if line and not line.isspace()]
        symbols, again = int(used[list(SYMBOLS)].sum()), len(lines) - len(set(lines))
        size, end = int(n_words[place]), int(words.ends[place])
        counts[place] = size, characters, symbols, again, repeated[place]
        capitals = used[ord("A") : ord("Z") + 1].sum()
        letters = capitals + used[ord("a") : ord("z") + 1].sum()
        distinct = len(set(words.words[start:end]))
        per_word = np.array([characters, again, repeated[place], distinct, used[list(b".,;:!?")].sum(), used[10]]) / max(size, 1)
        shares[place] = (
            size, per_word[0], symbols / max(characters, 1), *per_word[1:4], capitals / max(letters, 1),
            used[ord("0") : ord("9") + 1].sum() / max(characters, 1), *per_word[4:],
        )
        start = end
    return counts, shares


def _base_failed(counts: np.ndarray) -> np.ndarray:
    n_words, repeated = counts[:, 0], counts[:, 4]
    return (n_words < FEWEST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n_words)


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> BoostedTrees:
    """Learn ``labels.quality`` from at most ``sample`` labelled documents within the fixed limits."""

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for low, high in batches_of(texts, BATCH_CHARS):
                counts, shares = statistics(texts[low:high])
                described = frame[["doc_id", "label"]].iloc[low:high].assign(shares=list(shares))
                yield described[~_base_failed(counts)]

    chosen = labelled_sample(documents, labels, "quality", sample)
    described = chosen.mapInPandas(describe, "doc_id long, label int, shares array<double>").toArrow().to_pandas()
    described = described.sort_values(["doc_id", "label"], kind="stable")
    rows = np.array(described["shares"].tolist(), float).reshape(-1, len(FEATURES))
    return boosted_trees.fit(rows, described["label"].to_numpy(int), list(FEATURES.values()))


@dataclass(frozen=True)
class QualityRules:
    """The fixed limits and the trees behind them."""

    trees: BoostedTrees

    def judge(self, text: Column) -> Column:
        """Struct of the text's COUNTS, base_failed (beyond a fixed limit), score (0 to 1) and kept."""
        trees = self.trees

        def judged(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for part in parts:
                texts = part.tolist()
                found = [statistics(texts[low:high]) for low, high in batches_of(texts, BATCH_CHARS)]
                counts = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *(some for some, _ in found)])
                shares = np.concatenate([np.zeros((0, len(FEATURES))), *(some for _, some in found)])
                failed, score = _base_failed(counts), trees.score(shares)
                columns = pd.DataFrame(counts, columns=COUNTS)
                yield columns.assign(base_failed=failed, score=score, kept=~failed & (score >= KEEP_FROM))

        schema = ", ".join(f"{name} long" for name in COUNTS) + ", base_failed boolean, score double, kept boolean"
        return F.pandas_udf(judged, schema)(text)
