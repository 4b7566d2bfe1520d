"""Damaged workbooks, unusual folders and unusual names must not stop a job."""

from __future__ import annotations

import os
import zipfile

import pytest

from fieldlens.operators import effectiveness


def test_pivot_accepts_dots_and_back_quotes_in_call_types(spark):
    cells = [("S", "Remote.Detail", 2.0), ("S", "a`b", None), ("T", "Phone", 1.0)]
    matrix = spark.createDataFrame(cells, "segment string, call_type string, roi double")
    wide = effectiveness.roi_matrix_pivot(matrix).orderBy("segment")
    assert wide.columns == ["segment", "Phone", "Remote.Detail", "a`b"]
    assert [tuple(row) for row in wide.collect()] == [("S", 0.0, 2.0, 0.0), ("T", 1.0, 0.0, 0.0)]
