"""Near-duplicate vectors, documents and lines against brute force on small random rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from fieldlens.llm import line_dedup, text_links, vector_links
from fieldlens.llm.components import components
from fieldlens.llm.shingles import parity_bits


def _smallest_reachable(nodes, links):
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for left, right in links:
        left, right = find(left), find(right)
        root[max(left, right)] = min(left, right)
    return {node: find(node) for node in nodes}


def test_components_of_chains_stars_and_single_links(spark, scratch_dir):
    chain = [(number, number + 1) for number in range(100, 140)]
    star = [(7, number) for number in range(200, 230)]
    links = [*chain, *star, (5, 3), (3, 5), (9, 9)]
    found = components(spark.createDataFrame(links, "a long, b long"), scratch_dir).collect()
    expected = _smallest_reachable({node for link in links if link[0] != link[1] for node in link}, links[:-1])
    assert {row.node: row.component for row in found} == expected
    assert len(found) == len(expected)


@pytest.mark.parametrize("cell, tile", [(10_000, 10_000), (20, 30)])
def test_vector_links_match_all_pairs(spark, scratch_dir, monkeypatch, cell, tile):
    monkeypatch.setattr(vector_links, "CELL_ROWS", cell)
    monkeypatch.setattr(vector_links, "TILE_ROWS", tile)
    random_numbers = np.random.default_rng(5)
    centres = random_numbers.normal(size=(12, 6))
    vectors = centres[random_numbers.integers(12, size=150)] + random_numbers.normal(size=(150, 6)) * 0.3
    rows = [(number, vector.tolist(), int(number % 2), "extra") for number, vector in enumerate(vectors)]
    rows += [(200 + copy, rows[0][1], 0, "copy") for copy in range(5)]
    odd = [None, [0.0] * 6, [None] + [1.0] * 5, [float("nan")] + [1.0] * 5, [float("inf")] + [1.0] * 5, []]
    rows += [(300 + place, vector, 0, "odd") for place, vector in enumerate(odd)] + [(400, rows[0][1], None, "no label")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, component_id string")

    usable = [row for row in rows if row[0] < 300]
    units = np.array([row[1] for row in usable])
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = units @ units.T >= 0.93
    links = [
        (usable[a][0], usable[b][0])
        for a, b in zip(*np.nonzero(near))
        if a != b and usable[a][2] == usable[b][2]
    ]
    expected = _smallest_reachable([row[0] for row in rows], links)
    found = vector_links.near_duplicates(table, scratch_dir).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.n_links == sum(left == row.vec_id for left, _ in links)
        assert row.component_id == expected[row.vec_id]
        assert row.kept == (row.component_id == row.vec_id)


def _documents(count=160):
    rng = random.Random(11)
    words = [f"w{number}" for number in range(400)]
    texts = []
    for number in range(count):
        if number % 3 and texts:
            copy = rng.choice(texts[-12:]).split(" ")
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        else:
            texts.append(" ".join(rng.choices(words, k=rng.randrange(3, 90))))
    return [*texts, None, "", " \t\n", "one", "ONE", "two words", "long " * 30_000]


def _shingles(text, size):
    words = (text or "").lower().split()
    if not words:
        return set()
    return {tuple(words[start : start + size]) for start in range(max(1, len(words) - size + 1))}


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_text_links_match_all_pairs(spark, scratch_dir, size, percent):
    texts = _documents()
    sets = [_shingles(text, size) for text in texts]
    links = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    expected = _smallest_reachable(range(len(texts)), links)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = text_links.near_duplicates(table, scratch_dir, size, percent).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == {
        number: (len(sets[number]), expected[number]) for number in expected
    }
    assert len(found) == len(texts) and all(row.kept == (row.doc_id == row.component_id) for row in found)


def test_large_group_of_copies_around_the_threshold(spark, scratch_dir):
    rng = random.Random(3)
    base = [f"w{number}" for number in range(120)]
    texts = []
    for number in range(300):
        copy = list(base)
        for place in rng.sample(range(120), rng.choice((2, 3, 4, 5))):
            copy[place] = f"own{number}-{place}"
        texts.append(" ".join(copy))
    sets = [_shingles(text, 3) for text in texts]
    near = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    expected = _smallest_reachable(range(len(texts)), near)
    assert 20 < len(set(expected.values())) < 280
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = text_links.near_duplicates(table, scratch_dir, 3, 85).collect()
    assert {row.doc_id: row.component_id for row in found} == expected


def test_parity_bits_never_exceed_the_difference():
    rng = np.random.default_rng(4)
    pool = rng.integers(1 << 62, size=3000).astype(np.uint64)
    sets = [np.unique(rng.choice(pool, size)) for size in (0, 1, 5, 200, 200, 900, 2500)]
    parity = parity_bits(sets)
    for a, left in enumerate(sets):
        for b, right in enumerate(sets):
            bits = sum(int(value).bit_count() for value in (parity[a] ^ parity[b]).view(np.uint64))
            differ = len(np.setxor1d(left, right))
            assert bits <= differ and (bits - differ) % 2 == 0


def test_line_dedup_removes_exactly_the_later_matches(spark, scratch_dir):
    lines = _documents(240)
    texts = ["\n".join(line or "" for line in lines[start : start + 5]) for start in range(0, 240, 5)]
    texts += [None, "", "\n\n", texts[0]]
    table = spark.createDataFrame([(number, text, 1) for number, text in enumerate(texts)], "doc_id long, text string, line int")
    earlier, expected = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            words = set(line.lower().split())
            if not words or not any(100 * len(words & other) >= 80 * len(words | other) for other in earlier):
                kept.append(line)
            if words:
                earlier.append(words)
        expected.append(None if text is None else "\n".join(kept))
    found = line_dedup.remove_repeated_lines(table, scratch_dir).orderBy("doc_id").collect()
    assert [row.text for row in found] == expected
    assert found[-1].removed_lines == 5 and found[-1].line == 1


def test_copies_left_with_blank_lines_only_go(spark):
    text = "one line of words here\n\n\r\n \t\nand another line of other words"
    rows = [(1, text, "en", "web", len(text)), (2, text, "en", "web", len(text)), (3, text + "\nsomething new at last", "en", "web", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.drop_repeated_lines(spark, table, "").orderBy("doc_id").collect()
    assert [row.doc_id for row in left] == [1, 3]
    assert left[0].text == text and left[1].text.strip() == "something new at last"


def test_empty_tables(spark, scratch_dir):
    texts = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert text_links.near_duplicates(texts, f"{scratch_dir}/a").count() == 0
    assert line_dedup.remove_repeated_lines(texts, f"{scratch_dir}/b").count() == 0
    assert vector_links.near_duplicates(vectors, f"{scratch_dir}/c").count() == 0


def test_words_of_lines_travel_as_bytes_and_match_from_the_asked_share_on(spark):
    # Lines made up for the test: the second shares 4 of 5 joint words with the first, the third 3 of 5.
    texts = [(1, "one two three four five"), (2, "five four three two"), (3, "one two three")]
    lines = line_dedup._lines(spark.createDataFrame(texts, "doc_id long, text string")).cache()
    assert dict(lines.dtypes)["words"] == "binary"
    packed = pa.array([bytes(row.words) for row in lines.orderBy("doc_id").collect()])
    words, sizes = line_dedup._unpacked(packed[1:])
    assert sizes.tolist() == [4, 3] and len(words) == 7
    pairs = spark.createDataFrame([((2, 0), (1, 0)), ((3, 0), (1, 0))], "later struct<doc_id: long, line: int>, earlier struct<doc_id: long, line: int>")
    assert [row.doc_id for row in line_dedup._verified(pairs, lines, 80).collect()] == [2]
    lines.unpersist()
