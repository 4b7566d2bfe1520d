"""The corpus pipeline from documents to sequences on small tables built here."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from fieldlens.llm.packing import read_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _rows() -> tuple[list, list]:
    """Made-up documents: calm prose, shouting, a near copy, a repeated line, a person, nothing at all."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]

    def prose(size: int) -> str:
        return " ".join(rng.choices(words, k=size))

    texts = [prose(80).upper().replace(" ", "!! ") if number % 5 == 0 else prose(80) for number in range(100)]
    labels = [(number, int(number % 5 != 0), 0) for number in range(100)]
    line = prose(12)
    texts += [texts[1] + " end", f"{line}\n{prose(60)}", f"{prose(60)}\n{line}", f"Mr John Smith {prose(50)} Smith", None, "", prose(5_000)]
    return [(number, text, None, "s", None if text is None else len(text)) for number, text in enumerate(texts)], labels


def test_pipeline_keeps_good_text_and_packs_all_of_it(spark, scratch_dir):
    rows, labels = _rows()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    documents, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, documents, scratch_dir).write.parquet(f"{scratch_dir}/{number}")
        documents = spark.read.parquet(f"{scratch_dir}/{number}")
        if number < 4:
            assert documents.columns == list(corpus_pipeline.COLUMNS), name
            kept[number] = {row.doc_id: row.text for row in documents.collect()}
    good = {number for number in range(100) if number % 5} | {101, 102, 103, 106}
    assert good <= set(kept[0]) and not any(number % 5 == 0 for number in kept[0] if number < 100)
    assert "\n" in kept[1][101] and "\n" not in kept[1][102]
    assert 1 in kept[2] and 100 not in kept[2]
    assert "Smith" not in kept[3][103] and good <= set(kept[3])

    tokenizer = Tokenizer.from_str(read_tokenizer())
    pieces, filled = {}, {}
    for row in documents.collect():
        pieces.setdefault(row.doc_id, {})[row.piece] = np.frombuffer(row.ids, "<u4")
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc_id, text in kept[3].items():
        ids = np.concatenate([part for _, part in sorted(pieces[doc_id].items())]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for placed in filled.values():
        placed.sort()
        assert placed[0][0] == 0 and sum(placed[-1]) <= 2048
        assert all(offset + length == after for (offset, length), (after, _) in zip(placed, placed[1:]))


def test_pipeline_accepts_empty_tables(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
