"""Every job with expected-result SQL gives exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import os

import pytest

from oracle_cases import CASES, compare

DATASETS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, data_root, dataset, name):
    got, expected = compare(spark, os.path.join(data_root, dataset), name)
    assert len(got) == len(expected)
    assert got == expected
