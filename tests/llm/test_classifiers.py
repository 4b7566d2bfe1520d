"""Quality and toxicity classifiers on small labelled corpora built here."""

from __future__ import annotations

import random
import zlib

import pytest

from fieldlens.llm import quality, toxicity
from fieldlens.llm.samples import fold
from pyspark.sql import functions as F

WORDS = "river stone market window garden letter morning silver quiet harbour paper winter".split()
#: Invented for the test: stand-ins for insults, in two inflections each.
INSULTS = ["grubnok", "grubnoks", "plimfish", "plimfishes"]


def _sentence(rng: random.Random, extra: str = "") -> str:
    words = rng.choices(WORDS, k=9)
    if extra:
        words.insert(4, extra)
    return " ".join(words).capitalize() + "."


def _corpus(spark, make, count=400):
    rng = random.Random(3)
    rows, labels = [], []
    for number in range(count):
        bad = number % 4 == 0
        rows.append((number, make(rng, bad), "ignored"))
        labels.append((number, 0 if bad else 1, 1 if bad else 0))
    rows += [(count, None, "x"), (count + 1, "", "x"), (count + 2, "word " * 60_000, "x"), (count + 2, "word", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    return documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_fold_is_crc_of_the_id_as_text(spark):
    row = spark.range(12345, 12346).select(fold(F.col("id"), 5).alias("fold")).first()
    assert row.fold == zlib.crc32(b"12345") % 5


def test_quality_on_held_out_documents_and_odd_texts(spark):
    def make(rng, bad):
        return " ".join(f"{word}%%%" for word in rng.choices(WORDS, k=30)) if bad else " ".join(_sentence(rng) for _ in range(4))

    documents, labels = _corpus(spark, make)
    model = quality.train(documents, labels.where("doc_id % 5 <> 0"))
    rows = documents.select("doc_id", "score", model.score(F.col("text")).alias("chance")).collect()
    held_out = [row for row in rows if row.doc_id < 400 and row.doc_id % 5 == 0]
    right = sum((row.chance >= 0.5) == (row.doc_id % 4 != 0) for row in held_out)
    assert right / len(held_out) > 0.95
    assert len(rows) == 404 and all(0 <= row.chance <= 1 for row in rows)
    empty = {row.chance for row in rows if row.doc_id in (400, 401)}
    assert len(empty) == 1


def test_toxicity_finds_documents_and_the_sentences_that_caused_it(spark):
    def make(rng, bad):
        sentences = [_sentence(rng) for _ in range(6)]
        if bad:
            sentences[rng.randrange(6)] = _sentence(rng, rng.choice(INSULTS))
        return " ".join(sentences)

    documents, labels = _corpus(spark, make)
    model = toxicity.train(documents, labels.where("doc_id % 5 <> 0"))
    rows = documents.select("doc_id", model.score(F.col("text")).alias("found")).collect()
    for row in rows:
        toxic = row.doc_id < 400 and row.doc_id % 4 == 0
        assert (row.found.score >= 0.7) == toxic, row
        assert len(row.found.sentences) == (1 if toxic else 0)
        assert all(any(word in sentence for word in INSULTS) for sentence in row.found.sentences)


@pytest.mark.parametrize("module", [quality, toxicity])
def test_without_labels_every_document_still_gets_a_score(spark, module):
    documents, labels = _corpus(spark, lambda rng, bad: _sentence(rng), count=8)
    model = module.train(documents, labels.limit(0))
    score = model.score(F.col("text"))
    rows = documents.select(score.alias("s")).collect()
    assert len(rows) == 12
    assert documents.limit(0).select(score).count() == 0
