"""Workbooks that land one by one, each a row with its bytes.

An upload has ``upload_id`` (rising as files land), ``file_name``, ``territory``, ``exported_at``
and ``content``, the bytes of an ``.xlsx`` file. A territory exports its whole history again every few
months, so its *current export* is the good file with the latest ``exported_at``, then the
larger file name, whenever it landed.

A file is bad when it is no intact workbook, or when a sheet with rows lacks a column; the sales
sheet always needs its columns. Columns are named exactly as in the sales and calls tables.

Decoding is the expensive step, so it runs once and its rows are written before they are used:
see :func:`decode`.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldlens.sources.schema import AMOUNT, normalize_calls, normalize_sales
from fieldlens.sources.workbooks import (
    CALLS_CELLS,
    CELL_COLUMNS,
    DECIMAL_CELLS,
    FILE_SHIFT,
    ROW_BITS,
    SALES_CELLS,
    MissingColumns,
    decode_workbook,
    with_constants,
)

UNREADABLE, MISSING_COLUMN = "unreadable", "missing_column"
#: Columns that tell when two sales lines are equal; numbers compare by value, null equals null.
LINE_COLUMNS = tuple(SALES_CELLS)

_DECODED = StructType().add("upload_id", "long").add("kind", "string").add("line", "long")
for _name in ("reason", "missing", *CELL_COLUMNS):
    _DECODED = _DECODED.add(_name, "string")

# The decoder runs in Python workers; ship this module with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Decoded(NamedTuple):
    """What uploads hold.

    ``files``: one row per good file, without its content. ``bad_files``: upload_id, file_name,
    reason (``unreadable`` or ``missing_column``) and the missing columns. ``sales`` and ``calls``:
    the normalized rows of good files with upload_id and line, their place in the sheet from 1.
    """

    files: DataFrame
    bad_files: DataFrame
    sales: DataFrame
    calls: DataFrame


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_DECODED)
    one_row = pa.table({"line": pa.nulls(1, pa.int64())})
    for batch in batches:
        for upload_id, content in zip(batch["upload_id"].to_pylist(), batch["content"]):
            try:
                sheets = decode_workbook(content.as_py(), {}, {})
            except MissingColumns as error:
                about = {"reason": MISSING_COLUMN, "missing": ",".join(error.columns)}
                yield from with_constants(one_row, schema, upload_id=upload_id, kind="bad", **about)
                continue
            except Exception:  # whatever is wrong with one file, the others still load
                yield from with_constants(one_row, schema, upload_id=upload_id, kind="bad", reason=UNREADABLE)
                continue
            yield from with_constants(one_row, schema, upload_id=upload_id, kind="good")
            for kind, rows in zip(("sales", "calls"), sheets):
                lines = rows.append_column("line", pa.array(np.arange(1, len(rows) + 1)))
                yield from with_constants(lines, schema, upload_id=upload_id, kind=kind)


def decoded_rows(uploads: DataFrame) -> DataFrame:
    """Every upload decoded: a row ``good`` or ``bad`` per file, and its ``sales`` and ``calls`` rows."""
    return uploads.select("upload_id", "content").mapInArrow(_decode_files, _DECODED)


def _typed(rows: DataFrame, files: DataFrame, kind: str, cells: list[str], offset: int) -> DataFrame:
    """Raw rows of one sheet, with their file's name and a row_seq that rises with upload and line."""
    return (
        rows.where(F.col("kind") == kind)
        .join(files.select("upload_id", "file_name"), "upload_id")
        .select(
            "upload_id",
            "line",
            (F.col("upload_id") * FILE_SHIFT + offset + F.col("line")).alias("row_seq"),
            "file_name",
            *[F.col(name).try_cast(AMOUNT).alias(name) if name in DECIMAL_CELLS else F.col(name) for name in cells],
        )
    )


def _with_place(typed: DataFrame) -> DataFrame:
    """Put upload_id and line, which typing leaves out, back from row_seq."""
    line = F.col("row_seq") % 2**ROW_BITS
    return typed.select(F.shiftright("row_seq", ROW_BITS + 1).alias("upload_id"), line.alias("line"), "*")


def split_rows(rows: DataFrame, uploads: DataFrame) -> Decoded:
    """The parts of :func:`decoded_rows`, which should be written or kept first."""
    about = uploads.drop("content")
    files = about.join(rows.where("kind = 'good'").select("upload_id"), "upload_id")
    bad = rows.where("kind = 'bad'").select("upload_id", "reason", "missing")
    return Decoded(
        files,
        about.select("upload_id", "file_name").join(bad, "upload_id"),
        _with_place(normalize_sales(_typed(rows, about, "sales", SALES_CELLS, 0))),
        _with_place(normalize_calls(_typed(rows, about, "calls", CALLS_CELLS, 2**ROW_BITS))),
    )


def decode(uploads: DataFrame, work_dir: str) -> Decoded:
    """Decode every upload once, keeping the rows under ``work_dir``, a new folder."""
    decoded_rows(uploads).write.partitionBy("kind").parquet(f"{work_dir}/decoded")
    rows = uploads.sparkSession.read.schema(_DECODED).parquet(f"{work_dir}/decoded")
    return split_rows(rows, uploads)


def bad_uploads(uploads: DataFrame) -> DataFrame:
    """The bad files among ``uploads``: upload_id, file_name, reason and missing.

    ``missing`` lists every missing column as ``sales.NAME`` or ``calls.NAME``, in order and
    joined by commas; it is null for unreadable files.
    """
    bad = decoded_rows(uploads).where("kind = 'bad'").select("upload_id", "reason", "missing")
    return uploads.select("upload_id", "file_name").join(bad, "upload_id")


def newest_first(files: DataFrame) -> DataFrame:
    """``files`` with ``age``: 1 for a territory's current export, 2 for the one before, and so on."""
    order = Window.partitionBy("territory").orderBy(F.desc("exported_at"), F.desc("file_name"))
    return files.withColumn("age", F.row_number().over(order))
