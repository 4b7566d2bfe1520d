"""Tokenize documents and pack them into training sequences of a fixed length.

A document becomes its token ids followed by one end token. Documents longer than a sequence
are cut into full pieces and a shorter rest; all others stay whole. Pieces are then placed by
the sum-of-squares rule: of all open sequences that have room, and a new one, a piece goes
where the squared numbers of open sequences per size of gap add up to least. That keeps gaps
of many sizes open, so later pieces find a gap that they fill exactly.

Null and empty texts become the end token alone. Equal documents are packed separately.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldlens.llm.wordhash import batches_of

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
#: Documents packed together in one task. More fill sequences slightly better, fewer spread
#: the work wider; with this many, about one sequence in a thousand could be saved.
DOCUMENTS_PER_TASK = 40_000
#: Bytes that a Python worker's remembered words may take: half for the latest, half for those before them.
REMEMBERED_BYTES = 300_000_000
#: Longer words aren't remembered.
LONGEST_REMEMBERED = 100
#: Characters of text tokenized at a time.
BATCH_CHARS = 1 << 22

#: Characters at which str.split() cuts a text though tokenizers see no white space there.
_OTHER_GAPS = ("\x1c", "\x1d", "\x1e", "\x1f")
#: What a remembered word and its ids take besides their own bytes, about.
_ENTRY_BYTES = 180


class WordTokenizer:
    """Token ids of whole texts for tokenizers that drop white space and letter case.

    Such a tokenizer treats words apart, so each word is encoded once and remembered. The ids
    equal those of encoding the text as a whole.
    """

    def __init__(self, definition: str, remembered_bytes: int = REMEMBERED_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._most, self._bytes = remembered_bytes // 2, 0

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _find(self, word: str) -> bytes:
        """Ids of a word, from known parts where the tokenizer would cut it anyway.

        Words met once only are most of all words. So a form with a capital or a mark is
        remembered only if its plain form was met before.
        """
        ids = self._known.get(word)
        if ids is not None:
            return ids
        ids = self._older.get(word)
        if ids is None:
            if len(word) > 1 and word[-1] in ".," and word[-2].isalpha() and word[-2] != "İ":
                plain, mark = word[:-1], self._find(word[-1])
            elif word.isalpha() and "Σ" not in word and word.lower() != word:
                plain, mark = word.lower(), b""
            else:
                plain, mark = word, None
            if mark is None:
                ids = self._encode(word)
            else:
                repeated = plain in self._known
                ids = self._find(plain) + mark
                if not repeated:
                    return ids
        if len(word) <= LONGEST_REMEMBERED:
            self._known[word] = ids
            self._bytes += _ENTRY_BYTES + len(word) + len(ids)
        return ids

    def ids(self, text: str | None) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if any(gap in text for gap in _OTHER_GAPS):
            return self._encode(text)
        if self._bytes > self._most:
            self._known, self._older, self._bytes = {}, self._known, 0
        known, find = self._known.get, self._find
        return b"".join([known(word) or find(word) for word in text.split()])


_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str, remembered_bytes: int) -> WordTokenizer:
    """One tokenizer per Python worker, with the words that earlier tasks have met."""
    key = hash((definition, remembered_bytes))
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(definition, remembered_bytes)
    return _tokenizers[key]


def read_tokenizer(path: str | None = None) -> str:
    """Definition of a tokenizer; by default word_bpe_49k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def tokenize(
    documents: DataFrame, definition: str, size: int = SEQUENCE_TOKENS, remembered_bytes: int = REMEMBERED_BYTES
) -> DataFrame:
    """Pieces of at most ``size`` tokens: doc_id, piece, start, length and ids.

    ``ids`` holds little-endian unsigned 32-bit integers. The definition travels with the job,
    so executors need no tokenizer file. Fewer ``remembered_bytes`` take less memory and more time.
    """
    end = np.array([END_TOKEN], "<u4").tobytes()

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(definition, remembered_bytes)
        for frame in frames:
            doc_ids, texts = frame["doc_id"].tolist(), frame["text"].tolist()
            for low, high in batches_of(texts, BATCH_CHARS):
                rows = []
                for doc_id, text in zip(doc_ids[low:high], texts[low:high]):
                    ids = tokenizer.ids(text) + end
                    for piece, start in enumerate(range(0, len(ids), 4 * size)):
                        part = ids[start : start + 4 * size]
                        rows.append((doc_id, piece, start // 4, len(part) // 4, part))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return documents.select("doc_id", "text").mapInPandas(pieces, schema)


class SumOfSquares:
    """Places pieces one by one; holds only the open sequences, grouped by their gap."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.used = 0
        self._counts = np.zeros(size + 1, np.int64)
        self._open: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset of a piece of 1 to ``size`` tokens."""
        size, counts = self.size, self._counts
        best, gap = 2 * counts[size - length] + 1 if length < size else 0, size
        if length < size:
            gaps = counts[length:size]
            change = 2 * (counts[: size - length] - gaps) + 2
            change[0] = 1 - 2 * gaps[0]
            change[gaps == 0] = np.iinfo(np.int64).max
            choice = int(change.argmin())
            if change[choice] <= best:
                gap = length + choice
        if gap == size:
            sequence, self.used = self.used, self.used + 1
        else:
            sequence = self._open[gap].pop()
            counts[gap] -= 1
        if gap > length:
            self._open.setdefault(gap - length, []).append(sequence)
            counts[gap - length] += 1
        return sequence, size - gap


def pack(pieces: DataFrame, tasks: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence and offset of each.

    Every task packs its share of the documents, longest pieces first, into sequences of its
    own. The order within a task is fixed, so a task that runs again gives the same result.
    """
    dealt = pieces.repartition(tasks, "doc_id", "piece").sortWithinPartitions(F.desc("length"), "doc_id", "piece")

    def place(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        _tokenizers.clear()
        packer = SumOfSquares(size)
        for lengths in parts:
            yield pd.DataFrame([packer.place(length) for length in lengths], columns=["sequence", "offset"], dtype="int64")

    # Only the lengths travel to Python, in the order of the rows; token ids stay where they are.
    placed = F.pandas_udf(place, "sequence long, offset long").asNondeterministic()("length")
    task = F.shiftleft(F.spark_partition_id().cast("long"), 32)
    columns = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    found = dealt.select(*columns, placed.alias("placed"))
    return found.select(*columns, (task + F.col("placed.sequence")).alias("sequence_id"), F.col("placed.offset").alias("offset"))


def packing_tasks(documents: DataFrame, per_task: int = DOCUMENTS_PER_TASK) -> int:
    """How many tasks to pack the documents in, by their number."""
    return -(-max(1, documents.count()) // per_task)
