"""Compare every query that has reference SQL against DuckDB on sample, dirty and empty tables."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from spendcast import queries
from spendcast.schemas import INPUT_SCHEMAS
from tests.comparing import assert_same_rows, run_sql
from tests.samples import generate_dirty_tables, write_tables

QUERIES = queries.all_queries()
SQL_BY_NAME = {
    name.lower(): sql
    for module in pkgutil.iter_modules(queries.__path__, "spendcast.queries.")
    if module.name.endswith("_sql")
    for name, sql in vars(importlib.import_module(module.name)).items()
    if name.isupper() and name.lower() in QUERIES
}


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return data_root / "sf0.01"
    tables = (
        generate_dirty_tables()
        if request.param == "messy"
        else dict.fromkeys(INPUT_SCHEMAS, [])
    )
    return write_tables(tables, tmp_path_factory.mktemp(request.param))


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run the queries concurrently, since job overhead dominates their runtime on small inputs."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, str(data_dir)).toArrow(), QUERIES[name]
            )
            for name in SQL_BY_NAME
        }


@pytest.mark.parametrize("name", sorted(SQL_BY_NAME))
def test_query_matches_reference_sql(name, data_dir, results):
    actual = results[name].result()
    expected = run_sql(SQL_BY_NAME[name], data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
