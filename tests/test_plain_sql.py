"""Check that each query returns exactly the same result as its reference SQL statement.

The few queries without one are tested elsewhere; here they only need to return no rows
for empty tables.
"""

import pytest

from hustings import catalog, plain_sql
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [name for name in catalog.QUERIES if plain_sql.has_statement(name)]
CASES = [(name, tables) for tables in ("sf0.01", "odd") for name in QUERIES_WITH_SQL]
CASES += [(name, "empty") for name in catalog.QUERIES]


@pytest.fixture(scope="module")
def comparisons(request, spark, folders, pool):
    def check_query(name: str, dataset: str) -> None:
        result = catalog.QUERIES[name](spark, folders[dataset])
        if name in QUERIES_WITH_SQL:
            assert_matches_sql(result, folders[dataset], plain_sql.load_statement(name))
        else:
            assert result.isEmpty()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    return {case: pool.submit(check_query, *case) for case in selected_cases}


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
