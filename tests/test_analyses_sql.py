"""The wider analysis jobs against their reference SQL, run by DuckDB."""

from __future__ import annotations

import pytest

from aerolog.operators.quality import row_copies, split_by_hash
from aerolog.plans import tables as T
from conftest import data_dir, same_rows


def test_repeats_are_found_by_comparing_few_rows(spark, scratch_dir):
    rows = [("a", None), (None, "a"), ("a", None), ("b", "b"), ("b", "b"), ("b", "b"), ("c", "")]
    copies = row_copies(spark.createDataFrame(rows, "x string, y string"), f"{scratch_dir}/hashes")
    same_rows(copies.collect(), [("a", None, 2), (None, "a", 1), ("b", "b", 3), ("c", "", 1)])
    # Of the four distinct rows, only the hashes of the two repeated ones are looked up.
    assert spark.read.parquet(f"{scratch_dir}/hashes").count() == 2
    # Without room for their hashes, all rows are compared.
    first, compared = split_by_hash(copies, spark.read.parquet(f"{scratch_dir}/hashes"), max_hashes=1)
    assert (first.count(), compared.count()) == (0, 4)
