"""Look up predefined queries by name and load their equivalent SQL."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.analytics import queries as analytics
from starloom.plans.loading import drills
from starloom.plans.loading import queries as loading
from starloom.plans.monitoring import queries as monitoring
from starloom.plans.responses import queries as responses
from starloom.plans.steps import consumer, producer
from starloom.plans.topic import queries as topic
from starloom.plans.upkeep import queries as upkeep

Query = Callable[[SparkSession, str], DataFrame]

_SHARED_SQL = Path(__file__).parent / "shared_sql"


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: member
        for module in (
            loading,
            drills,
            responses,
            topic,
            monitoring,
            upkeep,
            analytics,
            producer,
            consumer,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _referenced_relations(statement: str) -> dict[str, str]:
    relations = {}
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", statement):
        path = _SHARED_SQL / f"{name}.sql"
        if path.exists():
            definition = path.read_text()
            relations |= _referenced_relations(definition) | {name: definition}
    return relations


def with_shared_sql(statement: str) -> str:
    """Prepend CTEs for the `shared_sql` relations that a statement references."""
    relations = _referenced_relations(statement) | {"result": statement}
    ctes = ",\n".join(
        f"{name} AS (\n{sql.strip()}\n)" for name, sql in relations.items()
    )
    return f"WITH {ctes}\nSELECT * FROM result"


def equivalent_sql(query: Query) -> str | None:
    """Return equivalent DuckDB SQL over the dataset's tables, or None if the query has no fixed result."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_shared_sql(path.read_text()) if path.exists() else None
