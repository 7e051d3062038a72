"""Compare named queries with their reference SQL on realistic and edge case data."""

from __future__ import annotations

import pytest

from repotide.plans.catalog import load_reference_sql, get_named_queries
from repotide.plans.lineage import temporary_tables
from tests.support.compare import assert_matches_sql
from tests.support.tables import write_tables

QUERIES = get_named_queries()
SQL_QUERY_NAMES = list(load_reference_sql())


@pytest.fixture(scope="module")
def folders(sample_tables, crowded_tables, tmp_path_factory):
    empty_tables = write_tables(tmp_path_factory.mktemp("empty"))
    return {"sample": sample_tables, "crowded": crowded_tables, "empty": empty_tables}


@pytest.fixture(scope="module")
def query_results(request, side_by_side, folders):
    def run_query(spark, query, tables):
        with temporary_tables():
            return QUERIES[query](spark, folders[tables]).toArrow()

    return side_by_side(request, run_query)


@pytest.mark.parametrize("tables", ["sample", "crowded", "empty"])
@pytest.mark.parametrize("query", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(request, query_results, folders, query, tables):
    result = query_results[request.node.name].result()
    assert result.num_rows or tables == "empty"
    assert_matches_sql(result, query, folders[tables])


@pytest.mark.parametrize("tables", ["crowded", "empty"])
@pytest.mark.parametrize("query", sorted(QUERIES.keys() - SQL_QUERY_NAMES))
def test_query_without_reference_sql_handles_edge_cases(
    request, query_results, query, tables
):
    result = query_results[request.node.name].result()
    assert (result.num_rows == 0) == (tables == "empty")
