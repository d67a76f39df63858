"""Test that each query with DuckDB reference SQL matches its rows and column types."""

from importlib import import_module

import pytest

from tests.support.compare import assert_same_rows

_PLAN_MODULES = (
    "intake",
    "loads",
    "corrections",
    "repairs",
    "archive",
    "trends",
    "streams",
)


def _discover_sql_cases():
    for module_name in _PLAN_MODULES:
        plan_module = import_module(f"rollbook.plans.{module_name}")
        for name, statement in vars(
            import_module(f"rollbook.plans.{module_name}_sql")
        ).items():
            if name.isupper() and callable(
                query := getattr(plan_module, name.lower(), None)
            ):
                yield pytest.param(query, statement, id=name.lower())


@pytest.mark.parametrize(("query", "statement"), list(_discover_sql_cases()))
def test_query_matches_sql_reference(spark, rough, query, statement):
    result = query(spark, rough.path).toArrow()
    expected = rough.sql(statement)
    assert {f.name: f.type for f in result.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert_same_rows(result.to_pylist(), expected.to_pylist())
