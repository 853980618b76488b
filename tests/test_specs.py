"""Compare each query that has a SQL spec with the result of running that spec in DuckDB."""

import pytest

from ledgerloom.analytics import queries as analytics
from ledgerloom.delivery import queries as delivery
from ledgerloom.ingest import queries as ingest
from ledgerloom.models import queries as models
from ledgerloom.plans import queries as plans
from ledgerloom.quality import queries as quality
from ledgerloom.streaming import queries as streaming
from tests.support import assert_results_equal, run_spec, find_queries_with_specs

QUERIES = [
    query
    for module in (models, ingest, quality, plans, delivery, analytics, streaming)
    for query in find_queries_with_specs(module)
]


@pytest.mark.thorough
@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_spec_on_sample_data(spark, sample_bank, query):
    assert_results_equal(
        query(spark, sample_bank), run_spec(query.__name__, sample_bank)
    )


@pytest.mark.thorough
@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_spec_on_empty_tables(spark, empty_bank, query):
    assert_results_equal(query(spark, empty_bank), run_spec(query.__name__, empty_bank))
