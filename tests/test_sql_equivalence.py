"""Each job that has SQL beside it (``<NAME>_SQL`` next to the
function ``<name>``) must return the same rows as DuckDB running that SQL."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import compare

MODULES = ["fieldflow.plans.migration", "fieldflow.plans.readings", "fieldflow.plans.forecast",
           "fieldflow.plans.weather", "fieldflow.plans.device_sync", "fieldflow.plans.property_graph",
           "fieldflow.plans.farmers", "fieldflow.plans.sensor_api"]


def pairs():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower()))
    return out


@pytest.mark.parametrize("query,sql", pairs())
def test_matches_sql(spark, sf_mid, query, sql):
    ok, why = compare(query(spark, sf_mid), sql, sf_mid)
    assert ok, why
