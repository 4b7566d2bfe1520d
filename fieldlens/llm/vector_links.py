"""Near-duplicate vectors by an exact range join in metric space.

Directions are compared within their label. A cosine of at least the threshold is a distance of
at most r between unit vectors. Large labels are divided into cells around pivot vectors: each
vector is at home in the cell of its nearest pivot and is copied to every other cell where, by
the triangle inequality, a vector within r of it could be at home. So each cell knows all
partners of the vectors at home there and is searched on its own. Cells that are still large
are searched tile by tile.

Vectors that are null, zero or hold null or non-finite components, and those without a label,
link with nothing. Equal directions are compared once and counted as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.components import components, roots
from fieldlens.llm.steps import written

THRESHOLD = 0.93
#: Distinct directions of a label per pivot.
CELL_ROWS = 2_048
#: Distinct directions of a label per side of a tile.
TILE_ROWS = 16_384
#: Pivots over all labels, about; bounds what every task is sent.
MOST_PIVOTS = 1_024

#: Rows of a tile compared at a time.
_STRIP = 256


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """Usable vectors scaled to length 1, as bytes: vec_id, label, unit."""

    def scale(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            units = []
            for vector in frame["embedding"]:
                values = np.array([np.nan if part is None else part for part in vector], np.float64)
                largest = np.abs(values).max() if len(values) else 0
                if not np.isfinite(largest) or largest == 0:
                    units.append(None)
                    continue
                values = values / largest
                units.append((values / np.sqrt(values @ values) + 0.0).tobytes())
            yield pd.DataFrame({"vec_id": frame["vec_id"], "label": frame["label"], "unit": units})

    usable = vectors.where("vec_id is not null and label is not null and embedding is not null")
    rows = usable.select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
    return rows.mapInPandas(scale, "vec_id long, label long, unit binary").where("unit is not null")


def _matrix(units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(units)).reshape(len(units), -1)


def _pivots(directions: DataFrame) -> tuple[dict[tuple[int, int], tuple[int, np.ndarray | None]], int]:
    """Tiles a side and pivots of large labels, by label and vector size; tiles of all others.

    At most MOST_PIVOTS labels get pivots. No other label is larger than the smallest of them,
    so its tiles serve the others as well.
    """
    key = ["label", F.octet_length("unit").alias("bytes")]
    large = directions.groupBy(*key).count().where(F.col("count") > CELL_ROWS).orderBy(F.desc("count"), "label", "bytes")
    sizes = {(row.label, row.bytes): row["count"] for row in large.limit(MOST_PIVOTS).collect()}
    if not sizes:
        return {}, 1
    share = min(1.0, MOST_PIVOTS * CELL_ROWS / sum(sizes.values())) / CELL_ROWS
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) < int(share * (1 << 40))
    sample = directions.where(chosen).limit(4 * MOST_PIVOTS).toArrow().to_pandas()
    groups = {key: _matrix(part["unit"]) for key, part in sample.groupby(["label", sample["unit"].map(len)])}
    plans = {key: (-(-size // TILE_ROWS), groups.get(key)) for key, size in sizes.items()}
    return plans, -(-min(sizes.values()) // TILE_ROWS) if len(sizes) == MOST_PIVOTS else 1


def _spread(directions: DataFrame, reach: float) -> DataFrame:
    """Every direction in each tile where it is searched for (home) or may be found."""
    plans, usual = _pivots(directions)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, part in frame.groupby(["label", frame["unit"].map(len)], sort=False):
                tiles, pivots = plans.get(key, (usual, None))
                home, member = np.zeros(len(part), np.int64), np.ones((len(part), 1), bool)
                if pivots is not None:
                    away = np.sqrt(np.maximum(2 - 2 * _matrix(part["unit"]) @ pivots.T, 0))
                    home = away.argmin(axis=1)
                    member = away - away.min(axis=1, keepdims=True) <= 2 * reach + 1e-9
                row, cell = np.nonzero(member)
                own = part["vec_id"].to_numpy()[row] % tiles
                at_home = home[row] == cell
                for other in range(tiles):
                    # Down the tile's own column it may be found, along its row it searches.
                    found = part.iloc[row].assign(cell=cell, above=other, across=own, home=at_home & (own == other), found=True)
                    yield found
                    away_too = at_home & (own != other)
                    if away_too.any():
                        yield part.iloc[row[away_too]].assign(
                            cell=cell[away_too], above=own[away_too], across=other, home=True, found=False
                        )

    schema = "vec_id long, label long, unit binary, copies long, cell long, above long, across long, home boolean, found boolean"
    return directions.mapInPandas(deal, schema)


def _link_tile(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of the vectors searched for in a tile, and the smallest vector each connects to."""
    tile = tile.sort_values("vec_id")
    ids, copies = tile["vec_id"].to_numpy(), tile["copies"].to_numpy()
    units = _matrix(tile["unit"])
    searched, found = np.flatnonzero(tile["home"]), np.flatnonzero(tile["found"])
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    others = units[found].T
    for start in range(0, len(searched), _STRIP):
        strip = searched[start : start + _STRIP]
        row, column = np.nonzero(units[strip] @ others >= threshold)
        left, right = strip[row], found[column]
        apart = ids[left] != ids[right]
        left, right = left[apart], right[apart]
        links += np.bincount(left, copies[right], minlength=len(ids)).astype(np.int64)
        a, b = root[left], root[right]
        joined = np.unique(a[a != b] * len(ids) + b[a != b])
        root = roots(joined // len(ids), joined % len(ids), len(ids))[root]
    return pd.DataFrame({"vec_id": ids, "links": links, "root": ids[root]})


def near_duplicates(vectors: DataFrame, work_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Per vector of (vec_id, embedding, label): vec_id, n_links, component_id and kept.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest
    vec_id reachable over links, and one vector of each component is kept. ``work_dir`` is a new
    folder for intermediate tables.
    """
    units = written(_unit_vectors(vectors), f"{work_dir}/units")
    grouped = units.groupBy("label", "unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    directions = written(grouped.select("vec_id", "label", "unit", "copies"), f"{work_dir}/directions")

    tiles = _spread(directions, float(np.sqrt(2 - 2 * threshold)))
    linked = tiles.groupBy("label", F.octet_length("unit"), "cell", "above", "across").applyInPandas(
        lambda tile: _link_tile(tile, threshold), "vec_id long, links long, root long"
    )
    linked = written(linked.where("links > 0 or vec_id <> root"), f"{work_dir}/links")

    reached = components(linked.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), work_dir)
    counts = linked.groupBy("vec_id").agg(F.sum("links").alias("links"))
    per_direction = (
        directions.join(counts, "vec_id", "left")
        .join(reached.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "label",
            "unit",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
        .where(F.col("n_links") > 0)
    )
    per_vector = units.join(per_direction, ["label", "unit"]).select("vec_id", "n_links", "component_id")
    return vectors.select("vec_id").join(per_vector, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
