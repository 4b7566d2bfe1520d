"""Exact search for the vectors with the largest integer inner products.

Components are scaled and rounded down to integers. Vectors are stored in blocks with one row
per dimension, and scores grow dimension group by dimension group. After each group, vectors
whose score so far plus the most that their remaining components could add stays below the
k-th best known score are dropped, so later groups read only what can still win.

Vectors that are null or hold null or non-finite components take no part. Only vectors of the
same number of dimensions are compared. Equal scores go to the smaller vec_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
#: Vectors per block of candidates and per block of queries.
CANDIDATE_BLOCK = 8_192
QUERY_BLOCK = 512
#: Dimensions added to the scores at a time.
DIMENSION_GROUP = 16
#: Sums of products below this are exact in double precision.
EXACT_BELOW = 2.0**53

_BLOCK_SCHEMA = "size int, ids binary, components binary"


def _valid(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector in double precision; None if it is null or has a null or non-finite part."""
    if vector is None or not len(vector):
        return None
    values = np.array([np.nan if part is None else part for part in vector], dtype=np.float64)
    return values if np.isfinite(values).all() else None


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Scaled vectors of one size, ``rows`` to a block, dimension by dimension."""

    def emit(size: int, held: list[tuple[int, np.ndarray]]) -> tuple[int, bytes, bytes]:
        ids = np.array([vec_id for vec_id, _ in held], np.int64)
        return size, ids.tobytes(), np.ascontiguousarray(np.array([vector for _, vector in held]).T).tobytes()

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}
        for frame in frames:
            for vec_id, vector in zip(frame["vec_id"], frame["embedding"]):
                if (values := _valid(vector)) is None:
                    continue
                same = held.setdefault(len(values), [])
                same.append((vec_id, np.floor(SCALE * values)))
                if len(same) == rows:
                    yield pd.DataFrame([emit(len(values), held.pop(len(values)))], columns=["size", "ids", "components"])
        if held:
            yield pd.DataFrame([emit(*item) for item in held.items()], columns=["size", "ids", "components"])

    return vectors.select("vec_id", "embedding").where("vec_id is not null").mapInPandas(build, _BLOCK_SCHEMA)


def _norms_after(vectors: np.ndarray) -> np.ndarray:
    """Norm of what remains of each vector from each dimension group on, rounded up."""
    starts = np.arange(0, len(vectors), DIMENSION_GROUP)
    squares = np.add.reduceat(vectors**2, starts, axis=0)
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1]) * (1 + 1e-9)


def best_of_block(query: np.ndarray, scores: np.ndarray, vectors: np.ndarray, limits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all vectors that can be among the k best of a block.

    ``scores`` holds the first dimension group's share; ``limits`` the most that each vector
    can gain from each group on. The k vectors leading after the first group are scored in full
    to start with: their worst is a score that k vectors reach.
    """
    count = vectors.shape[1]
    if count <= k:
        return np.arange(count), query @ vectors
    leading = np.argpartition(-scores, k - 1)[:k]
    floor = (query @ vectors[:, leading]).min()
    alive = np.flatnonzero(scores + (limits[1] if len(limits) > 1 else 0) >= floor)
    sums = scores[alive]
    for group in range(1, len(limits)):
        low, high = group * DIMENSION_GROUP, min((group + 1) * DIMENSION_GROUP, len(query))
        sums = sums + query[low:high] @ vectors[low:high, alive]
        rest = limits[group + 1, alive] if group + 1 < len(limits) else 0
        stay = sums + rest >= floor
        alive, sums = alive[stay], sums[stay]
    return alive, sums


def _search_block(queries: pd.Series, k: int) -> pd.DataFrame:
    """The best candidates of one block for every query of one query block."""
    ids, query_ids = np.frombuffer(queries["ids"], np.int64), np.frombuffer(queries["query_ids"], np.int64)
    vectors = np.frombuffer(queries["components"]).reshape(queries["size"], -1)
    asked = np.frombuffer(queries["query_components"]).reshape(queries["size"], -1)
    if np.abs(vectors).max() * np.abs(asked).max() * queries["size"] >= EXACT_BELOW:
        whole = np.array([[int(part) for part in row] for row in vectors], dtype=object)
        found = [(np.arange(len(ids)), np.array([int(part) for part in query], dtype=object) @ whole) for query in asked.T]
    else:
        first = asked[:DIMENSION_GROUP].T @ vectors[:DIMENSION_GROUP]
        remaining, own = _norms_after(vectors), _norms_after(asked)
        # One more than k, since a query can meet itself.
        found = [
            best_of_block(asked[:, place], first[place], vectors, remaining * own[:, place, None], k + 1)
            for place in range(len(query_ids))
        ]
    parts = []
    for query_id, (places, scores) in zip(query_ids, found):
        other = ids[places] != query_id
        places, scores = ids[places][other], scores[other]
        best = np.lexsort((places, -scores))[:k]
        limit = (1 << 63) - 1
        parts.append(
            pd.DataFrame({"query_id": query_id, "vec_id": places[best], "score": [max(-limit, min(limit, int(score))) for score in scores[best]]})
        )
    return pd.concat(parts)


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` best other vectors of every query: query_id, rank, vec_id and score.

    ``vectors`` has vec_id and embedding. Candidate blocks are dealt to slots and every query
    block goes to each slot once, so all queries meet all candidates and no task needs more than
    two blocks at a time. Scores beyond 64 bits are given as the largest 64-bit number.
    """
    slots = 4 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.xxhash64("ids")
    candidates = _blocks(vectors, CANDIDATE_BLOCK).withColumn("slot", F.pmod(block, F.lit(slots)).cast("int"))
    queries = _blocks(vectors.where(is_query), QUERY_BLOCK).select(
        "size",
        F.col("ids").alias("query_ids"),
        F.col("components").alias("query_components"),
        F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"),
    )

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, row in frame.iterrows():
                yield _search_block(row, k)

    pairs = candidates.join(queries, ["size", "slot"])
    found = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
