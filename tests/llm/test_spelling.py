"""Spelling variants against brute force on made-up words."""

from __future__ import annotations

import random

import pytest

from fieldlens.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:place] + long[place + 1 :] == short for place in range(len(long)))


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    counts = {word: n for word, n in counts.items() if n >= 2 and len(word) >= 7}
    forms, near_counts = {}, {}
    for word, n in counts.items():
        near = [other for other in counts if _near(word, other)]
        near_counts[word] = len(near)
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
    found = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        found[word] = (form, root, n, near_counts[word], counts[form] if form else None)
    return found


def _edited(word: str, rng: random.Random) -> str:
    place, letter = rng.randrange(len(word)), rng.choice("abé")
    return rng.choice([word[:place] + word[place + 1 :], word[:place] + letter + word[place:], word[:place] + letter + word[place + 1 :]])


@pytest.mark.parametrize("letters", ["ab", "abcdeé"])
def test_forms_match_brute_force(spark, scratch_dir, letters):
    rng = random.Random(3)
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(6, 12))) for _ in range(60)}
    words |= {_edited(word, rng) for word in sorted(words) for _ in range(4)}
    counts = {word: rng.choice([1, 2, 3, 20, 30, 300, 3000]) for word in sorted(words)}
    rows = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,)] * 3
    found = spelling.spelling_forms(spark.createDataFrame(rows, "word string"), scratch_dir).collect()
    assert {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in found} == _expected(counts)


def test_every_edit_of_a_word_is_near_to_it(spark):
    word = "abcdefghijk"
    edits = {word[:place] + new + word[place + cut :] for place in range(len(word) + 1) for new in ("", "x") for cut in (0, 1)}
    edits -= {word}
    rows = [(text, 2) for text in sorted(edits)] + [(word, 2)]
    near = spelling.near_words(spark.createDataFrame(rows, "word string, n long")).where(f"word = '{word}'").collect()
    assert sorted(row.near for row in near) == sorted(edits)


def test_words_of_odd_texts(spark, scratch_dir):
    texts = ["", None, "Étéétés ÉTÉÉTÉS Window-Sill windows9window", "short", "\x00binary\x00binaryx", "x" * 50_000]
    table = spark.createDataFrame([(n, text, "extra") for n, text in enumerate(texts)], "doc_id long, text string, word string")
    found = sorted(row.word for row in spelling.occurrences(table).collect())
    assert found == ["binaryx", "windows", "x" * 50_000, "ÉtÉÉtÉs", "Étéétés"]
    empty = spelling.spelling_forms(spelling.occurrences(table.where("false")), scratch_dir)
    assert empty.count() == 0 and empty.columns == ["word", "form", "root", "n", "n_near", "form_n"]
