"""Every query that has reference SQL returns the same rows as that SQL in DuckDB,
on the regular tables and on the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import reachlens.plans
from reachlens.plans.oracle import oracle_queries
from tests.frames import diff, duck, rows_of_duck, rows_of_spark, sort_key

SQL = oracle_queries()


def job(name: str):
    for mod in pkgutil.iter_modules(reachlens.plans.__path__):
        module = importlib.import_module(f"reachlens.plans.{mod.name}")
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder, request):
    from tests.conftest import data_root

    base = f"{data_root()}/{folder}"
    got = job(name)(spark, base)
    cols, want = rows_of_duck(duck(base), SQL[name])
    assert got.columns == cols, (got.columns, cols)
    have = rows_of_spark(got)
    assert sorted(have, key=sort_key) == sorted(want, key=sort_key), diff(have, want)
