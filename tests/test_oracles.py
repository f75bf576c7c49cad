"""Every report with a SQL statement of its result is compared with DuckDB over the same
tables: the sf0.01 set and the small set with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

import oracle
from ecomlens import jobs

NAMES = sorted(p.stem for p in oracle.PLANS.glob("*.sql"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    n = oracle.assert_same(getattr(jobs, name)(spark, tables), tables, oracle.sql_text(name))
    assert n > 0
