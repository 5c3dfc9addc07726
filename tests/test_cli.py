"""The command-line runner."""

from __future__ import annotations

import pytest

from stagecraft.__main__ import main
from stagecraft.jobs import JOBS
from stagecraft.workspace import new_folder


def test_cli_writes_a_job_result(spark, small_dir):
    out = new_folder(spark, "t_cli")
    assert main(["fx-daily-summary", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert "market-fact" in JOBS


@pytest.mark.parametrize("name", sorted(JOBS))
def test_every_named_job_runs(spark, small_dir, name):
    df = JOBS[name](spark, small_dir)
    assert df.count() >= 0 and df.columns
