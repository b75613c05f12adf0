"""Tests comparing each SQL-expressible query with its reference SQL on sample and edge-case data."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from pkgutil import iter_modules

import pytest

from rosterhouse import queries
from rosterhouse.queries import marts, marts_sql
from tests.compare import assert_matches_sql


def iter_query_sql_pairs() -> Iterator[tuple[Callable, str]]:
    """Yield each query with the SQL constant of the same name from its sibling ``_sql`` module."""
    for module in iter_modules(queries.__path__, f"{queries.__name__}."):
        if not module.name.endswith("_sql"):
            sql_module = import_module(f"{module.name}_sql")
            for name, query in vars(import_module(module.name)).items():
                is_public_definition = (
                    getattr(query, "__module__", None) == module.name and name[0] != "_"
                )
                if is_public_definition and hasattr(sql_module, name.upper()):
                    yield query, getattr(sql_module, name.upper())
    yield marts.adhoc_sql, marts_sql.ROSTERS_AT_PAST_MOMENT


SQL_BY_QUERY = dict(iter_query_sql_pairs())


@pytest.fixture(scope="module")
def comparisons(request, spark, tiny_dir, awkward_dir) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    input_dirs = {"sample": tiny_dir, "awkward": awkward_dir}

    def compare(query: Callable, tables: str) -> None:
        assert_matches_sql(
            query(spark, input_dirs[tables]), input_dirs[tables], SQL_BY_QUERY[query]
        )

    pool = ThreadPoolExecutor(max_workers=6)
    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    yield {
        test.name: pool.submit(compare, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, comparisons, query, tables):
    comparisons[request.node.name].result()
