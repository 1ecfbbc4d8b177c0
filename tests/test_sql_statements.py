"""Every analysis with a plain-SQL statement gives the same rows as DuckDB
running that statement over the same raw tables."""

import importlib
import os

import pytest

from compare import duck, same_rows
from tarmac.plans import reference_sql, sql_names

MODULES = ["delays", "lines", "network", "normalize", "operations", "passengers", "punctuality", "quality", "repairs", "traffic", "trips"]


def runner(name):
    for m in MODULES:
        fn = getattr(importlib.import_module(f"tarmac.plans.{m}"), f"run_{name}", None)
        if fn is not None:
            return fn
    raise AssertionError(f"no run_{name} for {name}.sql")


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sql_names())
def test_matches_sql(spark, name, folder_name):
    from conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    rows = runner(name)(spark, folder).collect()
    expected = duck(folder).sql(reference_sql(name)).fetchall()
    ok, msg = same_rows(rows, expected)
    assert ok, f"{name} on {folder_name}: {msg}"
