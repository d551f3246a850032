"""Every job with DuckDB SQL for its expected result returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from millrace.plans import calls, feed, graph, payments, quality, sightings, temperature, text, traffic

from .compare import duck, rows_of, sql_rows

MODULES = [text, graph, temperature, traffic, sightings, calls, feed, payments, quality]


def _cases():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if hasattr(module, job):
                    yield pytest.param(module, job, getattr(module, name), id=f"{module.__name__.rsplit('.', 1)[1]}.{job}")


CASES = list(_cases())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {path}")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("module,job,sql", CASES)
def test_job_matches_sql(spark, folder, con, module, job, sql):
    result = getattr(module, job)(spark, folder)
    assert rows_of(result) == sql_rows(con, sql)
