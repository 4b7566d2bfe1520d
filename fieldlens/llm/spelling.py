"""Group the spelling variants of a corpus's words: which rare forms stand for which common word.

Two words are near if one inserted, deleted or replaced letter turns one into the other. A
word's form is its most frequent near word, if that is much more frequent than the word; its
root is where following forms ends.

Near words are found by asymmetric chunks. The longer word of a pair (of equally long ones
either) contributes its two halves as chunks; the other contributes its positional grams of the
same lengths, at most one place apart from the chunks. One edit falls into one half, so the
other half survives as a gram. Many words share a half such as ``inter`` or ``ation``, so the
half that holds the edit is cut once more: of its two parts one survives as well, and a surviving
half joins only together with it. What meets this way is verified letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.steps import written

#: Letters that a word needs to take part; shorter words are near to too many others.
FEWEST_LETTERS = 7
#: Occurrences that a word needs in the whole corpus.
FEWEST_OCCURRENCES = 2
#: A form is at least so many times as frequent as the words that it stands for.
TIMES_AS_FREQUENT = 10

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def occurrences(documents: DataFrame, fewest_letters: int = FEWEST_LETTERS) -> DataFrame:
    """One row (doc_id, word) per run of Latin letters in each text, with A-Z in lower case.

    Runs of fewer than ``fewest_letters`` letters are left out. Null texts have no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"([A-Za-zÀ-ÿ]{{{fewest_letters},}})"), F.lit(1))
    words = documents.select("doc_id", F.explode(runs).alias("word"))
    lower = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", _UPPER, _UPPER.lower())).otherwise(F.col("word"))
    return words.select("doc_id", lower.alias("word"))


def _keys(word: Column, chunked: Column, shift: int) -> list[Column]:
    """Keys of the surviving parts, one for each quarter that may hold the edit.

    ``chunked`` is the length of the word whose halves are the chunks. ``shift`` is 1 for grams
    of a word one letter shorter: behind the edit they stand one place earlier.
    """
    half = F.floor(chunked / 2).cast("int")
    first = F.floor(half / 2).cast("int")
    third = half + F.floor((chunked - half) / 2).cast("int")

    def part(start: Column, end: Column, moved: int) -> Column:
        return F.substring(word, start + 1 - moved, end - start)

    start = F.lit(0)
    survivors = [
        (part(start, half, 0), part(half, third, 0)),
        (part(start, half, 0), part(third, chunked, shift)),
        (part(half, chunked, shift), part(start, first, 0)),
        (part(half, chunked, shift), part(first, half, shift)),
    ]
    return [F.xxhash64(chunked, F.lit(quarter), *parts) for quarter, parts in enumerate(survivors)]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of near words, each in both orders: (word, near, near_n) from rows (word, n)."""
    length = F.char_length("word")
    same, longer = _keys(F.col("word"), length, 0), _keys(F.col("word"), length + 1, 1)
    chunks = words.select(F.explode(F.array(*same)).alias("key"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    grams = words.select(F.explode(F.array(*same, *longer)).alias("key"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    once = (F.char_length("a") > F.char_length("b")) | (F.col("a") < F.col("b"))
    near = chunks.join(grams, "key").where(once & (F.levenshtein("a", "b", 1) == 1))
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    # Repeated letters let some pairs survive in several ways.
    return near.select("a", "b", "a_n", "b_n").distinct().select(F.explode(both).alias("pair")).select("pair.*")


def _roots(forms: DataFrame, most: int, times: int, work_dir: str) -> DataFrame:
    """Where following forms ends, from rows (word, form): (word, root).

    Every step leads to a word ``times`` as frequent, so the largest count bounds the steps, and
    each round doubles how many of them are taken.
    """
    steps, reached = 0, FEWEST_OCCURRENCES
    while reached * times <= most:
        steps, reached = steps + 1, reached * times
    found, taken = forms.select("word", F.col("form").alias("root")), 1
    while taken < steps:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        found, taken = written(found, f"{work_dir}/roots-{taken}"), 2 * taken
    return found


def spelling_forms(
    found: DataFrame,
    work_dir: str,
    fewest_letters: int = FEWEST_LETTERS,
    times: int = TIMES_AS_FREQUENT,
) -> DataFrame:
    """Per distinct word of ``found`` (column ``word``, one row per occurrence): its form and root.

    Returns word, form, root, n (occurrences), n_near (near words) and form_n. Words that are
    null, shorter than ``fewest_letters`` or met once only are left out. Of equally frequent near
    words the smallest by code point is taken. Without a form, form and form_n are null and the
    word is its own root. ``work_dir`` is a new folder for intermediate tables.
    """
    counted = found.where(F.char_length("word") >= fewest_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = written(counted.where(F.col("n") >= FEWEST_OCCURRENCES), f"{work_dir}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    joined = words.join(near, "word", "left").select("word", "n", "n_near", "best.minus_n", F.col("best.word").alias("best"))
    is_form = -F.col("minus_n") >= times * F.col("n")
    described = written(
        joined.select(
            "word",
            F.when(is_form, F.col("best")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("minus_n")).alias("form_n"),
        ),
        f"{work_dir}/described",
    )
    most = words.agg(F.max("n")).first()[0] or 0
    roots = _roots(described.where("form is not null"), most, times, work_dir)
    rooted = described.join(roots, "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
