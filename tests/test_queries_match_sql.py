"""Tests that each deterministic catalog query returns the same result as its equivalent SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.plans.catalog import all_queries, equivalent_sql
from tests.sql import assert_tables_equal, run_sql

QUERIES = {
    name: query for name, query in all_queries().items() if equivalent_sql(query)
}


@pytest.fixture(scope="module")
def datasets(sample_data, odd_data, empty_data):
    return {"sample": sample_data, "odd": odd_data, "empty": empty_data}


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Run the selected cases concurrently, since a single query on such small tables leaves most cores idle."""

    def run_query(dataset, name):
        session = spark.newSession()
        if dataset == "odd":
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        return QUERIES[name](session, datasets[dataset]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["dataset"], case["name"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(results, datasets, dataset, name):
    expected = run_sql(datasets[dataset], equivalent_sql(QUERIES[name]))
    assert expected.num_rows or dataset == "empty"
    assert_tables_equal(results[dataset, name].result(), expected)
