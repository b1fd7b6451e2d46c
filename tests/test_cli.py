"""The command-line runner writes a job's result to the given folder."""

from __future__ import annotations

import os

import pytest

from aerolog.__main__ import find_job, main
from conftest import data_dir


def test_cli_writes_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "routes")
    main(["busiest_routes", data_dir("sf0.001"), out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 21))


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
