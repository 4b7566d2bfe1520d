"""Near-duplicate documents by SuperMinHash signatures, verified on full shingle sets.

Documents with equal shingle sets are one class from the start. Signatures are cut into bands,
and classes that share a band's key are candidates. Of each key's classes the first is compared
with all others; most groups of copies are joined by that alone. Where a key still holds
several components, the pairs across components are looked at too, so no candidate link is lost
and no pair within a component is ever listed. Parity bits of the full sets give a lower bound of
the shingles in which two documents differ; that rules out nearly all pairs just below the
threshold inside the join, and only the others are compared on full sets.

Documents without words are empty and link with nothing. Two sets as similar as the threshold
are missed with a probability of about one in 500,000.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.components import components
from fieldlens.llm.shingles import (
    PARITY_LONGS,
    SLOT_BITS,
    SLOTS,
    band_keys,
    bit_planes,
    fewest_agreeing,
    parity_bits,
    shingle_sets,
    signatures,
)
from fieldlens.llm.steps import written
from fieldlens.llm.wordhash import batches_of

SHINGLE_WORDS = 5
#: Documents sharing at least this percentage of their joint shingles are near-duplicates.
PERCENT = 80


def _sketches(documents: DataFrame, words: int) -> DataFrame:
    """Size, digest and band keys of every document's shingle set."""

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for low, high in batches_of(texts):
                sets = shingle_sets(texts[low:high], words)
                least = signatures(sets)
                yield pd.DataFrame(
                    {
                        "doc_id": frame["doc_id"].iloc[low:high].to_numpy(),
                        "n_shingles": [len(part) for part in sets],
                        "digest": [hashlib.blake2b(part.tobytes(), digest_size=16).digest() for part in sets],
                        "bands": list(band_keys(least)),
                        "planes": list(bit_planes(least)),
                    }
                )

    schema = "doc_id long, n_shingles long, digest binary, bands array<long>, planes array<long>"
    return documents.select("doc_id", "text").where("doc_id is not null").mapInPandas(sketch, schema)


def _sets(documents: DataFrame, words: int) -> DataFrame:
    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for low, high in batches_of(texts):
                sets = shingle_sets(texts[low:high], words)
                yield pd.DataFrame(
                    {
                        "node": frame["doc_id"].iloc[low:high].to_numpy(),
                        "shingles": [part.view(np.int64) for part in sets],
                        "parity": list(parity_bits(sets)),
                    }
                )

    return documents.select("doc_id", "text").mapInPandas(build, "node long, shingles array<long>, parity array<long>")


def _agreeing(left: str, right: str) -> Column:
    """Number of slots in which two signatures, given as bit planes, agree."""
    differ = []
    for half in range(2):
        bits = [F.col(left)[2 * bit + half].bitwiseXOR(F.col(right)[2 * bit + half]) for bit in range(SLOT_BITS)]
        differ.append(F.bit_count(reduce(lambda a, b: a.bitwiseOR(b), bits)))
    return F.lit(SLOTS) - differ[0] - differ[1]


def _differing(left: str, right: str) -> Column:
    """Least number of shingles that only one of two sets holds, from their parity bits."""
    return reduce(
        lambda a, b: a + b,
        [F.bit_count(F.col(left)[place].bitwiseXOR(F.col(right)[place])) for place in range(PARITY_LONGS)],
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    joint = F.size("left") + F.size("right") - common
    return pairs.join(left, "a").join(right, "b").where(common * 100 >= joint * percent).select("a", "b")


def near_duplicates(documents: DataFrame, work_dir: str, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document of (doc_id, text): doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id reachable over links; that document is kept.
    ``work_dir`` is a new folder for intermediate tables.
    """
    sketches = written(_sketches(documents, words), f"{work_dir}/sketches")
    sketch = F.struct(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), "bands", "planes")
    classes = sketches.where("n_shingles > 0").groupBy("digest").agg(F.min(sketch).alias("first")).select("digest", "first.*")
    classes = written(classes, f"{work_dir}/classes")
    keyed = classes.select("node", "size", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("pivot"), F.count("*").alias("nodes")).where("nodes > 1")
    buckets = written(keyed.join(shared.select("key", "pivot"), "key"), f"{work_dir}/buckets")
    sources = written(buckets.select(F.col("node").alias("doc_id")).distinct(), f"{work_dir}/candidates")
    sets = written(_sets(documents.join(sources, "doc_id"), words).dropDuplicates(["node"]), f"{work_dir}/sets")

    first = buckets.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    links = written(_verified(first, sets, percent), f"{work_dir}/links-to-first")
    joined = components(links, work_dir)

    placed = buckets.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_buckets = placed.where("node <> pivot").join(mixed.select("key"), "key")
    open_buckets = open_buckets.join(classes.select("node", "planes"), "node").join(sets.select("node", "parity"), "node")
    about = ["node", "component", "size", "planes", "parity"]
    open_buckets = written(open_buckets.select("key", *about), f"{work_dir}/open")
    other = open_buckets.select("key", *[F.col(name).alias(f"other_{name}") for name in about])
    # Of n and m shingles, linked documents differ in (100 - percent) / (100 + percent) * (n + m) at most.
    most = (F.col("size") + F.col("other_size")) * (100 - percent)
    alike = (
        (F.col("component") < F.col("other_component"))
        & (_agreeing("planes", "other_planes") >= fewest_agreeing(percent / 100))
        & (_differing("parity", "other_parity") * (100 + percent) <= most)
    )
    rest = open_buckets.join(other, "key").where(alike).select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()
    more = written(_verified(rest, sets, percent), f"{work_dir}/links-across")
    joined = components(links.union(more), work_dir)

    of_class = classes.select("digest", "node").join(joined, "node", "left")
    of_class = of_class.select("digest", F.coalesce("component", "node").alias("component_id"))
    labelled = sketches.drop("bands", "planes").join(of_class, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return labelled.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
