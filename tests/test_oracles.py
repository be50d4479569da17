"""Every job that has a reference statement must match it at sf0.01.

A job ``name`` in a plan module pairs with the module constant ``NAME_SQL``.
"""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import contrail.plans
from tests.oracle import assert_matches


def _pairs():
    out = []
    for info in pkgutil.iter_modules(contrail.plans.__path__):
        mod = importlib.import_module(f"contrail.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr != "SQL":
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn) and fn.__module__ == mod.__name__:
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_reference_sql_on_odd_rows(spark, job, sql):
    """The same comparison on the small tables with NULLs, repeated rows and repeated keys, when present."""
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    assert_matches(job(spark, odd), sql, odd)
