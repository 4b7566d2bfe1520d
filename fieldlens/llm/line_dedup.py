"""Remove lines that nearly repeat an earlier line of the corpus.

An exact set-similarity join over the lines' distinct words. Each line orders its words from
rare to common. Two lines can only be as similar as asked if they share a word among the first
few of each (prefix filter), have similar lengths (length filter), and have enough words left
behind their first shared word (positional filter). Bitmaps of both lines' words then bound how
many words differ. What passes is verified on all words, each as a 32-bit hash: two different words
of a pair of lines count as the same in one of about four billion cases.

Lines with equal words are one class from the start and all but the first are removed. Then a
few words picked by least hash lead each line to the earliest line with the same pick, which
settles large groups of alike lines; only lines without a match then meet all earlier lines.
"Earlier" is by doc_id, then place in the text. Lines without words always stay. Null texts stay null, and a text may end up empty.

Word frequencies are counted over the whole corpus in a fixed number of hashed counters. They
only decide the order of words, so words sharing a counter cost time and never a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.steps import written
from fieldlens.llm.wordhash import batches_of, hash_words, mix

#: Lines sharing at least this percentage of their joint words match.
PERCENT = 80
COUNTERS = 1 << 18
#: Words picked from each line to find an alike line early.
PICKS = 3
#: Characters that a task works on at a time; lines with words are then fewer than 2 ** 20.
BATCH_CHARS = 1 << 19
#: The join on prefix words runs in so many parts, one after the other, to bound its shuffle files.
PARTS = 4
#: What separates words within a line.
SPACES = " \t\x0b\x0c\r"


def _word_counts(documents: DataFrame) -> np.ndarray:
    """How often the words of each counter occur in all texts."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for frame in frames:
            texts = frame["text"].tolist()
            for low, high in batches_of(texts, BATCH_CHARS):
                words = hash_words(texts[low:high]).hash % np.uint64(COUNTERS)
                total += np.bincount(words.astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"counter": used, "words": total[used]})

    counted = documents.select("text").mapInPandas(count, "counter int, words long").groupBy("counter").agg(F.sum("words"))
    rows = counted.toArrow().to_pandas().to_numpy(np.int64)
    counts = np.zeros(COUNTERS, np.int64)
    counts[rows[:, 0]] = rows[:, 1]
    return counts


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[starts, len(values)].astype(np.int32)), pa.array(values))


def _packed(words: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The 32-bit hashes from each start to the next as bytes, which Spark copies whole instead of one by one."""
    ends = (4 * np.r_[starts, len(words)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(words)])


def _unpacked(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All hashes of packed words, one row's after the other, and how many each row has."""
    ends = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1]
    return np.frombuffer(packed.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(np.uint32), np.diff(ends).astype(np.int64) // 4


def _described(lines: list[str], doc: np.ndarray, place: np.ndarray, ranks: np.ndarray) -> pa.RecordBatch:
    """One row per line, each of which has words; see :func:`_lines`."""
    found = hash_words(lines)
    # Line, rank of the word's counter and part of its hash in one number to sort by.
    rank = ranks[(found.hash % np.uint64(COUNTERS)).astype(np.int64)]
    key = found.text.astype(np.uint64) << np.uint64(44) | rank << np.uint64(26) | found.hash >> np.uint64(38)
    key.sort()
    key = key[np.r_[True, key[1:] != key[:-1]]]
    line = (key >> np.uint64(44)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, line[1:] != line[:-1]])
    columns = {
        "doc_id": pa.array(doc[line[first]].astype(np.int64)),
        "line": pa.array(place[line[first]].astype(np.int32)),
        "digest": pa.array(mix(np.add.reduceat(mix(key << np.uint64(20)), first)).view(np.int64)),
        "words": _packed(key.astype(np.uint32), first),
    }
    return pa.RecordBatch.from_pydict(columns)


def _lines(documents: DataFrame) -> DataFrame:
    """Every line with words: its distinct words as packed 32-bit hashes, from rare to common."""
    ranks = np.argsort(np.argsort(_word_counts(documents), kind="stable"), kind="stable").astype(np.uint64)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id").to_numpy(), batch.column("text").to_pylist()
            for low, high in batches_of(texts, BATCH_CHARS):
                parts = [(text or "").split("\n") for text in texts[low:high]]
                doc = np.repeat(ids[low:high], [len(lines) for lines in parts])
                place = np.concatenate([np.arange(len(lines)) for lines in parts])
                lines = [line for part in parts for line in part]
                worded = np.array([bool(line.strip(SPACES)) for line in lines])
                lines, doc, place = [line for line, has_words in zip(lines, worded) if has_words], doc[worded], place[worded]
                for start, end in batches_of(lines, BATCH_CHARS):
                    yield _described(lines[start:end], doc[start:end], place[start:end], ranks)

    schema = "doc_id long, line int, digest long, words binary"
    return documents.select("doc_id", "text").where("doc_id is not null").mapInArrow(split, schema)


def _classes(lines: DataFrame, percent: int) -> DataFrame:
    """The first of all lines with equal words, with what the filters need to know of it.

    ``prefix`` holds the first of its ``size`` words, ``picks`` the least hashes. ``low`` and
    ``high`` are 128 bits that tell for each hashed slot whether an odd number of the line's
    words fall there: two lines differ in at least as many words as bits.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            word, size = _unpacked(batch.column("words"))
            first = np.cumsum(size) - size
            mixed = mix(word.astype(np.uint64) + np.uint64(1))
            slot = np.uint64(1) << (mixed & np.uint64(63))
            is_high = (mixed & np.uint64(64)).astype(bool)
            low = np.bitwise_xor.reduceat(np.where(is_high, np.uint64(0), slot), first)
            high = np.bitwise_xor.reduceat(np.where(is_high, slot, np.uint64(0)), first)
            picks = np.stack([np.minimum.reduceat(mix(mixed + np.uint64(pick)), first) for pick in range(PICKS)], axis=1)
            # Lines that share fewer than percent of the larger one's words can't match.
            prefix = size - -(-size * percent // 100) + 1
            starts = np.cumsum(prefix) - prefix
            in_prefix = np.repeat(first - starts, prefix) + np.arange(prefix.sum())
            columns = {name: batch.column(name) for name in ("digest", "copies", "doc_id", "line")} | {
                "size": pa.array(size.astype(np.int32)),
                "low": pa.array(low.view(np.int64)),
                "high": pa.array(high.view(np.int64)),
                "picks": _lists(picks.view(np.int64).reshape(-1), np.arange(len(first)) * PICKS),
                "prefix": _lists(word[in_prefix].view(np.int32), starts),
            }
            yield pa.RecordBatch.from_pydict(columns)

    earliest = F.min(F.struct("doc_id", "line", "words")).alias("first")
    firsts = lines.groupBy("digest").agg(earliest, F.count("*").alias("copies")).select("digest", "copies", "first.*")
    schema = (
        "digest long, copies long, doc_id long, line int, size int, low long, high long, "
        "picks array<long>, prefix array<int>"
    )
    return firsts.mapInArrow(described, schema)


def _candidates(lines: DataFrame, others: DataFrame, key: str, percent: int) -> DataFrame:
    """Pairs (later, earlier) that share a key and pass the length, positional and bitmap filters.

    ``left``, if there, is the number of a line's words from the shared one on, negative for
    lines that are wanted as earlier ones only.
    """

    def later(name: str) -> Column:
        return F.col(f"later.{name}")

    def earlier(name: str) -> Column:
        return F.col(f"earlier.{name}")

    joint = later("size") + earlier("size")
    similar = F.least(later("size"), earlier("size")) * 100 >= F.greatest(later("size"), earlier("size")) * percent
    differ = sum(F.bit_count(later(half).bitwiseXOR(earlier(half))) for half in ("low", "high"))
    few_differ = differ * (100 + percent) <= joint * (100 - percent)
    is_later = (earlier("doc_id") < later("doc_id")) | (
        (earlier("doc_id") == later("doc_id")) & (earlier("line") < later("line"))
    )
    passed = similar & few_differ & is_later
    if "left" in lines.columns:
        passed = passed & (F.least(later("left"), F.abs(earlier("left"))) * (100 + percent) >= joint * percent)
    pairs = lines.alias("later").join(others.alias("earlier"), later(key) == earlier(key)).where(passed)
    return pairs.select(*[F.struct(line("doc_id"), line("line")).alias(line.__name__) for line in (later, earlier)]).distinct()


def _verified(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """The later lines of ``pairs`` (later, earlier) that match on all words."""
    words = lines.select("doc_id", "line", "words")

    def at(name: str) -> Column:
        return (F.col(f"{name}.doc_id") == F.col(f"{name}_words.doc_id")) & (F.col(f"{name}.line") == F.col(f"{name}_words.line"))

    # Both joins read the same rows by the same key, so that Spark shuffles the words once.
    found = pairs.join(words.alias("later_words"), at("later")).join(words.alias("earlier_words"), at("earlier"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            (left, n_left), (right, n_right) = _unpacked(batch.column("left")), _unpacked(batch.column("right"))
            pair = np.arange(batch.num_rows) << 32
            common = np.intersect1d(np.repeat(pair, n_left) | left, np.repeat(pair, n_right) | right)
            common = np.bincount(common >> 32, minlength=len(pair))
            is_match = common * 100 >= (n_left + n_right - common) * percent
            yield batch.select(["doc_id", "line"]).filter(pa.array(is_match))

    both = found.select("later.*", F.col("later_words.words").alias("left"), F.col("earlier_words.words").alias("right"))
    return both.mapInArrow(match, "doc_id long, line int").distinct()


def remove_repeated_lines(documents: DataFrame, work_dir: str, percent: int = PERCENT) -> DataFrame:
    """``documents`` with a shorter ``text`` and a new column ``removed_lines``.

    ``work_dir`` is a new folder for intermediate tables.
    """
    lines = written(_lines(documents), f"{work_dir}/lines")
    classes = written(_classes(lines, percent), f"{work_dir}/classes")

    known = ("doc_id", "line", "size", "low", "high")
    picked = classes.select(F.explode("picks").alias("pick"), *known)
    heads = picked.groupBy("pick").agg(F.min(F.struct(*known)).alias("head"), F.count("*").alias("lines"))
    heads = heads.where("lines > 1").select("pick", "head.*")
    pairs = written(_candidates(picked, heads, "pick", percent), f"{work_dir}/pairs-head")
    matched = written(_verified(pairs, lines, percent), f"{work_dir}/matched-head")

    sign = F.when(F.col("settled"), -1).otherwise(1).alias("sign")
    settled = matched.distinct().withColumn("settled", F.lit(True))
    prefixes = classes.join(settled, ["doc_id", "line"], "left").select(*known, "prefix", sign)
    prefixes = written(prefixes, f"{work_dir}/prefixes")
    for part in range(PARTS):
        # Both sides of the join are the same rows, so that Spark shuffles them once.
        entries = prefixes.select(F.posexplode("prefix").alias("place", "word"), "sign", *known)
        entries = entries.where(F.pmod("word", F.lit(PARTS)) == part)
        entries = entries.select("word", ((F.col("size") - F.col("place")) * F.col("sign")).alias("left"), *known)
        written(_candidates(entries, entries, "word", percent), f"{work_dir}/pairs/part={part}")
    pairs = documents.sparkSession.read.parquet(f"{work_dir}/pairs").select("later", "earlier").distinct()
    matched = written(matched.union(_verified(pairs, lines, percent)), f"{work_dir}/matched")

    found = matched.distinct().withColumn("matched", F.lit(True))
    verdicts = classes.select("digest", "doc_id", "line", "copies").join(found, ["doc_id", "line"], "left")
    verdicts = verdicts.where("copies > 1 or matched").select("digest", "matched", F.struct("doc_id", "line").alias("first"))
    repeated = lines.select("digest", "doc_id", "line").join(verdicts, "digest")
    repeated = repeated.where(F.col("matched") | (F.struct("doc_id", "line") != F.col("first")))
    per_document = repeated.groupBy("doc_id").agg(F.collect_set("line").alias("repeated lines"))
    per_document = written(per_document, f"{work_dir}/removed")

    kept = F.filter(F.split("text", "\n", -1), lambda _, place: ~F.array_contains("repeated lines", place))
    has_some = F.col("repeated lines").isNotNull()
    return (
        documents.join(per_document, "doc_id", "left")
        .withColumn("text", F.when(has_some, F.array_join(kept, "\n")).otherwise(F.col("text")))
        .withColumn("removed_lines", F.coalesce(F.size("repeated lines"), F.lit(0)))
        .drop("repeated lines")
    )
