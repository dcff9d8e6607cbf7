"""Every job with a expected-result statement returns the same rows as DuckDB,
on the regular tables and on the odd copy (NULLs, repeated rows and keys)."""

from __future__ import annotations

import os

import pytest

from gridpulse.plans import jobs
from gridpulse.plans.expected_sql import expected_statements
from tests.conftest import assert_same_rows, data_root, duck_for

STATEMENTS = expected_statements()
_DUCK = {}


def _duck(folder):
    if folder not in _DUCK:
        _DUCK[folder] = duck_for(folder)
    return _DUCK[folder]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_expected_sql(name, tables, spark):
    folder = os.path.join(data_root(), tables)
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, _duck(folder), STATEMENTS[name])
