"""Repeated stretches against brute force on small random texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from fieldlens.llm import periodic
from fieldlens.llm.periodic import Run, find_runs


def _all_runs(words: list) -> list[Run]:
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.add(Run(start, end - start + period, period))
            start = end + 1
    def has_smaller(run):
        return any(
            other.period < run.period and other.start <= run.start and other.start + other.length >= run.start + run.length
            for other in found
        )

    return sorted((run for run in found if not has_smaller(run)), key=lambda run: (run.start, run.period))


def _texts(rng: random.Random) -> list[list[int]]:
    texts = []
    for _ in range(rng.randint(1, 5)):
        words = []
        for _ in range(rng.randint(0, 6)):
            piece = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(1, 9))]
            words += (piece * rng.randint(1, 7))[: rng.randint(1, 40)]
        texts.append(words)
    return texts


def test_runs_match_brute_force():
    rng = random.Random(8)
    for _ in range(500):
        texts = _texts(rng)
        ids = np.array([word for words in texts for word in words], np.int64)
        ends = np.cumsum([len(words) for words in texts])
        assert find_runs(ids, ends) == [_all_runs(words) for words in texts]


def test_wavelet_tree_matches_sorting():
    rng = np.random.default_rng(2)
    values = rng.permutation(300)
    tree = periodic.WaveletTree(values)
    low = rng.integers(0, 299, 200)
    high = low + 1 + rng.integers(0, 300 - low)
    bound = rng.integers(0, 300, 200)
    place = rng.integers(0, high - low)
    assert tree.count_below(low, high, bound).tolist() == [(values[a:b] < c).sum() for a, b, c in zip(low, high, bound)]
    assert tree.in_order(low, high, place).tolist() == [sorted(values[a:b])[c] for a, b, c in zip(low, high, place)]


def test_documents_report_runs_and_collapse_to_one_round(spark):
    # Made-up chants: three words five times and a last half round, then a stutter.
    text = "so\xa0on we\tgo " + "la di da " * 5 + "la end no no no no no no NO"
    rows = [(1, text, "x"), (2, None, "x"), (3, " \n ", "x"), (4, "one two", "x"), (5, "na " * 50_000, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_runs string")
    found = {row.doc_id: row for row in periodic.periodic_runs(table).collect()}
    first = found[1]
    assert [tuple(run) for run in first.runs] == [(3, 16, 3), (20, 6, 1)]
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 20, 6, 1, 6000)
    assert first.collapsed == "so\xa0on we go la di da end no NO"
    assert first.runs_sha256 == hashlib.sha256(b"3,16,3\n20,6,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(first.collapsed.encode()).hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    for doc_id in (2, 3):
        assert tuple(found[doc_id])[1:8] == (0, None, None, None, None, nothing, nothing)
    assert found[4].collapsed == "one two" and found[4].n_runs == 0
    assert tuple(found[5])[1:6] == (1, 0, 50_000, 1, 50_000_000) and found[5].collapsed == "na"
    assert periodic.periodic_runs(table.where("false")).count() == 0
