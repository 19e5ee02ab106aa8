"""Tests that every query with a SQL equivalent returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from jobtide.queries.catalog import QUERIES
from tests.compare import assert_same_rows, physical_plan, run_sql


def get_sql_statement(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_sql_statement(name)])
class AgainstSql:
    expect_rows = True

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, data_dir):
        """Run the selected queries in a thread pool, since they are mostly idle on small tables."""

        def run_query(name: str):
            df = QUERIES[name](spark, data_dir)
            return df.toArrow(), physical_plan(df)

        names = [
            test.callspec.params["name"]
            for test in request.session.items
            if test.cls is cls
        ]
        pool = ThreadPoolExecutor(4)
        yield {name: pool.submit(run_query, name) for name in names}
        pool.shutdown(cancel_futures=True)

    def test_query(self, results, data_dir, name):
        actual, plan = results[name].result()
        assert_same_rows(actual, run_sql(get_sql_statement(name), data_dir))
        assert actual.num_rows > 0 or not self.expect_rows
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


class TestOnSampleTables(AgainstSql):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, sample_dir):
        return sample_dir


class TestOnOddTablesWithoutBroadcasts(AgainstSql):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, odd_dir, nothing_fits):
        return odd_dir


class TestOnEmptyTables(AgainstSql):
    expect_rows = False

    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, empty_dir):
        return empty_dir
