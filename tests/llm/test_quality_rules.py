"""Document statistics against plain counting, and the trees' accuracy and constraints."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from fieldlens.llm import boosted_trees, quality_rules


def _counted(text: str | None) -> list[int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    phrases = Counter(tuple(words[place : place + 3]) for place in range(len(words) - 2))
    inside = {place + step for place in range(len(words) - 2) if phrases[tuple(words[place : place + 3])] > 1 for step in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)]


def test_statistics_match_plain_counting():
    rng = random.Random(4)
    pieces = ["é", "a", "A", "bé", "#", "a|", "\n", "\n\n", " ", "\t", " ", "\xa0", "\x1c", "a\r\n", "a\n", "𝔘"]
    texts = ["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randint(0, 80))) for _ in range(400)]
    texts += [None, "", "one", "one two", "a a a a", "a b c a b", "a b c", "a b c a b c"]
    counts, shares = quality_rules.statistics(texts)
    assert counts.tolist() == [_counted(text) for text in texts]
    assert np.isfinite(shares).all()


def test_trees_learn_and_keep_directions():
    random_numbers = np.random.default_rng(6)
    rows = random_numbers.uniform(size=(3000, 4))
    # The last feature's true effect is against its direction, so it must not be used that way.
    labels = ((rows[:, 0] > 0.4) & (rows[:, 1] < 0.7) | (rows[:, 3] > 0.95)).astype(int)
    model = boosted_trees.fit(rows[:2000], labels[:2000], [1, -1, 0, -1])
    assert ((model.score(rows[2000:]) >= 0.5) == labels[2000:]).mean() > 0.93
    for feature, direction in ((0, 1), (1, -1), (3, -1)):
        raised = rows.copy()
        raised[:, feature] += random_numbers.uniform(size=len(rows))
        assert ((model.score(raised) - model.score(rows)) * direction >= -1e-12).all()


def test_trees_without_both_labels_score_alike():
    rows = np.zeros((0, 2))
    assert boosted_trees.fit(rows, np.zeros(0, int), [0, 0]).score(np.ones((3, 2))).tolist() == [0.5] * 3
    only = boosted_trees.fit(np.ones((8, 2)), np.ones(8, int), [0, 0]).score(np.ones((1, 2)))
    assert only[0] > 0.8


def test_rules_reject_and_keep_whole_documents(spark):
    # Made-up texts: random words, every fourth document with symbols behind each.
    rng = random.Random(5)

    def text(words: int, mark: str = "") -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=4)) + mark for _ in range(words))

    rows = [(number, text(100, "" if number % 4 else "$#"), "x") for number in range(200)]
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, "same old song " * 40, "x"), (1003, text(260_000), "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(n, int(n % 4 != 0), None) for n in range(100)], "doc_id long, quality int, toxic int")
    rules = quality_rules.QualityRules(quality_rules.train(documents, labels))
    judged = documents.select("doc_id", rules.judge(documents["text"]).alias("found")).select("doc_id", "found.*")
    found = {row.doc_id: row for row in judged.collect()}
    assert all(found[number].kept == (number % 4 != 0) for number in range(200))
    assert not any(found[number].base_failed for number in range(200))
    assert [found[number].base_failed for number in (1000, 1001, 1002)] == [True] * 3
    assert found[1002].n_repeat_words == 120 and not found[1002].kept
    assert found[1003].n_words == 260_000 and not found[1003].base_failed
    untrained = quality_rules.train(documents, labels.where("false"))
    assert quality_rules.QualityRules(untrained).trees.score(np.zeros((1, 10))).tolist() == [0.5]
