"""Document quality classifier on learned subword embeddings.

Every word, pair of neighbouring words and run of three bytes of a text is hashed to one of ``BUCKETS`` vectors.
A document is the mean of its vectors, and a softmax layer over that mean gives the chance
that the document is good. Vectors and layer are trained together by stochastic gradient
descent on a bounded sample of labelled documents; scoring reads every text whole.

Null and empty texts have no features and get the score of the layer's bias alone. Without
any labelled document every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.samples import labelled_sample
from fieldlens.llm.wordhash import batches_of, hash_grams, hash_words

BUCKETS = 1 << 16
DIMENSIONS = 8
GRAM_BYTES = 3
#: Labelled documents used for training, at most.
SAMPLE_DOCUMENTS = 6_000
EPOCHS = 5
LEARNING_RATE = 0.1
#: Documents scoring at least this are kept.
KEEP_FROM = 0.3


def _features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket and text number of every word, pair of neighbouring words and byte run.

    A pair's hash is the difference of its words' hashes in bits, so a word that is repeated
    at once gives the same bucket whatever the word.
    """
    words = hash_words(texts)
    yield (words.hash % np.uint64(BUCKETS)).astype(np.int64), words.text
    pairs = (words.hash[1:] ^ words.hash[:-1]) % np.uint64(BUCKETS)
    inside = words.text[1:] == words.text[:-1]
    yield pairs[inside].astype(np.int64), words.text[1:][inside]
    for grams, owner in hash_grams(texts, GRAM_BYTES):
        yield (grams >> np.uint64(48)).astype(np.int64), owner


def _bags(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bag of buckets of each text: distinct buckets and the share of features in each."""
    for frame in frames:
        rows = []
        for text in frame["text"]:
            counts = np.zeros(BUCKETS)
            for buckets, _ in _features([text]):
                counts += np.bincount(buckets, minlength=BUCKETS)
            used = np.flatnonzero(counts)
            rows.append((used.astype(np.int32), (counts[used] / max(1, counts.sum())).astype(np.float32)))
        yield pd.DataFrame(
            {
                "doc_id": frame["doc_id"],
                "label": frame["label"],
                "buckets": [row[0] for row in rows],
                "shares": [row[1] for row in rows],
            }
        )


@dataclass(frozen=True)
class QualityModel:
    """Log-odds that each bucket adds to a document made of it alone, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Chance, 0 to 1, that the text is good."""
        weights, bias = self.weights, self.bias

        def scores(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for part in parts:
                texts = part.tolist()
                out = [_log_odds(texts[low:high], weights) for low, high in batches_of(texts)]
                odds = np.concatenate([*out, np.zeros(0)]) + bias
                yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

        return F.pandas_udf(scores, "double")(text)


def _log_odds(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    sums, counts = np.zeros(len(texts)), np.zeros(len(texts))
    for buckets, owner in _features(texts):
        sums += np.bincount(owner, weights[buckets], minlength=len(texts))
        counts += np.bincount(owner, minlength=len(texts))
    return sums / np.maximum(counts, 1)


def fit(buckets: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Train vectors and softmax layer on bags of buckets, one document a step."""
    random = np.random.default_rng(7)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    steps, step = EPOCHS * len(labels), 0
    for _ in range(EPOCHS):
        for row in random.permutation(len(labels)):
            rate = LEARNING_RATE * (1 - step / steps)
            used, share = buckets[row], shares[row]
            hidden = share @ vectors[used]
            logits = hidden @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[row]] -= 1
            # A bag's shares sum to 1 over thousands of buckets; scaling them by their norm
            # keeps a step's effect on the document's mean independent of its length.
            pull = share / max(float(share @ share), 1e-9) if len(share) else share
            vectors[used] -= rate * np.outer(pull, layer @ error)
            layer -= rate * np.outer(hidden, error)
            bias -= rate * 0.1 * error
            step += 1
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Learn ``labels.quality`` from the texts of at most ``sample`` labelled documents."""
    chosen = labelled_sample(documents, labels, "quality", sample)
    bags = chosen.mapInPandas(_bags, "doc_id long, label int, buckets array<int>, shares array<float>")
    rows = bags.toArrow().to_pandas().sort_values(["doc_id", "label"], kind="stable")
    return fit(rows["buckets"].tolist(), rows["shares"].tolist(), rows["label"].to_numpy(int))
