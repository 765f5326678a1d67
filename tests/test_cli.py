"""The command-line runner knows every job and writes results."""

import pytest

from custseg import cli


def test_every_listed_job_exists():
    found = cli.jobs()
    assert len(found) == sum(len(names) for names in cli.JOBS.values())
    assert all(callable(fn) for fn in found.values())


def test_runs_a_job_to_an_output(spark, small_dir, tmp_path):
    out = str(tmp_path / "best")
    assert cli.main(["best_segment", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() <= 1
