"""Toxicity scores from sentences, learned from labels of whole documents.

A document is a bag of sentences. Each sentence gets a chance of being toxic from the sum of
the weights of its words and of their first letters, and the document is toxic unless every sentence is clean (noisy-or). The
weights are fitted so that the documents' chances match their labels; the sentences that
caused a high score can then be named, though no sentence was ever labelled.

Null and empty texts hold no sentence and score 0. Without any labelled document every
sentence keeps the small starting chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.samples import labelled_sample
from fieldlens.llm.wordhash import batches_of, hash_words

BUCKETS = 1 << 18
#: Bytes that end a sentence, and further bytes that end a word.
SENTENCE_ENDS = b".!?\n"
SEPARATORS = SENTENCE_ENDS + b",;:\"'()[]{}<>|*_"
#: Words sharing their first bytes share a weight besides their own, so inflected forms count.
STEM_BYTES = 4
#: Labelled documents used for training, at most.
SAMPLE_DOCUMENTS = 5_000
#: Words found in fewer training documents than this keep weight 0.
MIN_DOCUMENTS = 8
STEPS = 120
LEARNING_RATE = 0.15
#: Pull of every weight towards 0 in each step.
DECAY = 0.02
#: Log-odds of a sentence before any word is read.
START = -7.0
#: Documents scoring at least this are called toxic; sentences likewise.
TOXIC_FROM = 0.7

_SENTENCE_END = re.compile("[" + re.escape(SENTENCE_ENDS.decode()) + "]")


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, text and sentence of every word, followed by those of its first letters.

    A word repeated at once counts once: stuttering adds nothing to what was said.
    """
    words = hash_words(texts, breaks=SENTENCE_ENDS, separators=SEPARATORS, stem=STEM_BYTES)
    fresh = np.r_[True, words.hash[1:] != words.hash[:-1]][: len(words.hash)]
    words = words._replace(**{name: getattr(words, name)[fresh] for name in words._fields})
    both = np.column_stack([words.hash, words.stem + np.uint64(1)]).ravel()
    buckets = (both % np.uint64(BUCKETS)).astype(np.int64)
    return buckets, np.repeat(words.text, 2), np.repeat(words.unit, 2)


def _bags(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        read = [_words([text]) for text in frame["text"]]
        yield pd.DataFrame(
            {
                "doc_id": frame["doc_id"],
                "label": frame["label"],
                "buckets": [buckets.astype(np.int32) for buckets, _, _ in read],
                "sentences": [sentence.astype(np.int32) for _, _, sentence in read],
            }
        )


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds that each word bucket adds to its sentence, and a sentence's start."""

    weights: np.ndarray
    bias: float

    def sentence_chances(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, sentence and chance of every sentence that holds a word."""
        buckets, text, sentence = _words(texts)
        if not len(buckets):
            return text, sentence, np.zeros(0)
        first = np.flatnonzero(np.r_[True, sentence[1:] != sentence[:-1]])
        return text[first], sentence[first], _chance(np.add.reduceat(self.weights[buckets], first) + self.bias)

    def score(self, text: Column) -> Column:
        """Struct of the document's chance and its toxic sentences, in reading order."""

        def scores(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for part in parts:
                texts = part.tolist()
                out = [self._score_texts(texts[low:high]) for low, high in batches_of(texts)]
                yield pd.concat(out) if out else pd.DataFrame({"score": [], "sentences": []})

        return F.pandas_udf(scores, "score double, sentences array<string>")(text)

    def _score_texts(self, texts: list[str | None]) -> pd.DataFrame:
        owner, sentence, chance = self.sentence_chances(texts)
        clean = np.bincount(owner, np.log1p(-np.minimum(chance, 1 - 1e-12)), minlength=len(texts))
        found: list[list[str]] = [[] for _ in texts]
        for place in np.flatnonzero(chance >= TOXIC_FROM):
            found[owner[place]].append(sentence[place])
        breaks = 0
        for number, text in enumerate(texts):
            # Sentence numbers run on over all texts; each text adds its own ends and one joint.
            if found[number]:
                pieces = _SENTENCE_END.split(text)
                found[number] = [pieces[place - breaks].strip() for place in found[number]]
            breaks += len(_SENTENCE_END.findall(text or "")) + 2
        return pd.DataFrame({"score": -np.expm1(clean), "sentences": found})


def fit(buckets: list[np.ndarray], sentences: list[np.ndarray], labels: np.ndarray) -> ToxicityModel:
    """Fit word weights by full-batch gradient ascent on the documents' likelihood.

    Words only ever add to a sentence's chance. So only buckets that are commoner in toxic
    documents than elsewhere are fitted, and a long harmless sentence can't outweigh an insult.
    """
    weights, bias = np.zeros(BUCKETS), START
    sizes = np.array([len(part) for part in buckets], dtype=np.int64)
    if not sizes.sum():
        return ToxicityModel(weights, bias)
    word = np.concatenate(buckets).astype(np.int64)
    document = np.repeat(np.arange(len(labels)), sizes)
    sentence = np.concatenate(sentences)
    is_first = np.r_[True, (sentence[1:] != sentence[:-1]) | (document[1:] != document[:-1])]
    owner, place = document[is_first], np.cumsum(is_first) - 1
    pairs = np.unique(document * BUCKETS + word)
    seen = np.bincount(pairs % BUCKETS, minlength=BUCKETS)
    seen_toxic = np.bincount(pairs % BUCKETS, labels[pairs // BUCKETS], minlength=BUCKETS)
    telling = (seen >= MIN_DOCUMENTS) & (seen_toxic > 3 * labels.mean() * seen)
    # A sentence with one telling word starts at the smoothed share of toxic documents there.
    odds = np.log((seen_toxic + 0.5) / (seen - seen_toxic + 3))
    weights = np.where(telling, np.maximum(odds - START, 0), 0)
    word, place = word[telling[word]], place[telling[word]]
    toxic = labels[owner] == 1
    speed, square = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, STEPS + 1):
        chance = _chance(np.bincount(place, weights[word], minlength=len(owner)) + bias)
        clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(chance, 1 - 1e-12)), minlength=len(labels)))[owner]
        pull = np.where(toxic, clean * chance / np.maximum(1 - clean, 1e-12), -chance)
        slope = np.bincount(word, pull[place], minlength=BUCKETS) - DECAY * weights
        slope = np.append(slope, pull.sum())
        speed = 0.9 * speed + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        move = LEARNING_RATE * speed / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-3)
        weights = np.maximum(weights + move[:-1], 0)
        bias += move[-1]
    return ToxicityModel(weights, float(bias))


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn ``labels.toxic`` from the texts of at most ``sample`` labelled documents."""
    chosen = labelled_sample(documents, labels, "toxic", sample)
    bags = chosen.mapInPandas(_bags, "doc_id long, label int, buckets array<int>, sentences array<int>")
    rows = bags.toArrow().to_pandas().sort_values(["doc_id", "label"], kind="stable")
    return fit(rows["buckets"].tolist(), rows["sentences"].tolist(), rows["label"].to_numpy(int))
