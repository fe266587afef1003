"""Each query with a SQL statement of what it returns equals it on the small
tables and on the tables with nulls, repeated rows and repeated keys."""

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from valora.plans import contracts, curves, quotes
from valora.plans.oracle import oracle_queries

QUERIES = {}
for module in (quotes, contracts, curves,):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            QUERIES[name] = fn

CASES = sorted(name for name in oracle_queries() if name in QUERIES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(spark, name, folder):
    base = data_dir(folder)
    assert_same(QUERIES[name](spark, base), base, oracle_queries()[name])
