"""Every query with reference SQL returns the same result as that SQL on real, edge-case and empty datasets."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import tidemere.queries
from tests.awkward_service import write_edge_case_dataset
from tests.sql_comparison import assert_same_result


def _collect_query_sql_pairs() -> dict:
    pairs = {}
    for module in pkgutil.iter_modules(tidemere.queries.__path__, "tidemere.queries."):
        if module.name.endswith("_sql") and not module.name.endswith("common_sql"):
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            for attr_name, sql in vars(importlib.import_module(module.name)).items():
                if attr_name.endswith("_SQL"):
                    query_name = attr_name.removesuffix("_SQL").lower()
                    pairs[query_name] = getattr(query_module, query_name), sql
    return pairs


QUERIES = _collect_query_sql_pairs()


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    return {
        "real": data_root / "sf0.001",
        "awkward": write_edge_case_dataset(
            tmp_path_factory.mktemp("awkward"), seed=1, rows=400
        ),
        "empty": write_edge_case_dataset(
            tmp_path_factory.mktemp("empty"), seed=1, rows=0
        ),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, which also checks that their workspaces are isolated."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name, tables):
        return QUERIES[name][0](spark, str(folders[tables])).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["real", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, folders, name, tables):
    assert_same_result(
        results[name, tables].result(), QUERIES[name][1], folders[tables]
    )
