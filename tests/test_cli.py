"""The command-line runner lists every job and writes a result to a new folder only."""

from __future__ import annotations

import os

import pytest

from fieldlens import __main__ as cli


def test_every_job_is_listed(capsys):
    assert cli.main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {"customer_scorecard", "preset_sales_kpis", "export_scorecard_csv", "territory_kpis"} <= listed


def test_writes_once_and_never_overwrites(spark, sf_small, scratch_dir):
    target = os.path.join(scratch_dir, "totals")
    assert cli.main(["sales_totals", sf_small, "--output", target]) == 0
    assert spark.read.parquet(target).count() == 1
    with pytest.raises(Exception):
        cli.main(["sales_totals", sf_small, "--output", target])
    assert spark.read.parquet(target).count() == 1
