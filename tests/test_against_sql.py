"""Every query with reference SQL returns the same rows as that SQL run by DuckDB."""

import pytest

import oracle
from retailstar.plans import (baskets, changes, customers, incremental, movements, quality, reports, sales,
                              star, steps)
from retailstar.streaming import jobs

MODULES = [star, sales, customers, quality, incremental, reports, jobs, steps,
           changes, baskets, movements]


def _cases():
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[:-4].lower()
                if hasattr(mod, query):
                    yield pytest.param(mod, query, id=query)


@pytest.fixture(scope="module")
def duck(sf001):
    return oracle.duck(sf001)


@pytest.mark.parametrize("mod,query", list(_cases()))
def test_matches_reference_sql(spark, sf001, duck, mod, query):
    df = getattr(mod, query)(spark, sf001)
    oracle.assert_same(df, duck, getattr(mod, query.upper() + "_SQL"), query)
