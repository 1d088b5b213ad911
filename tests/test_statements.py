"""Test that every named query with an exact result matches the schema and rows of its reference SQL."""

import pytest

from tillworks import statements
from tillworks.catalog import named_queries

TIMEOUT_SECONDS = 3600


@pytest.mark.comparison
@pytest.mark.parametrize(
    "name", [name for name in named_queries() if name in statements.names()]
)
@pytest.mark.parametrize("shop", ["sample_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, shop, name):
    difference = comparisons.get(TIMEOUT_SECONDS)[shop, name]
    assert difference is None, difference
