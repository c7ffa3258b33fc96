"""Registry of named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from visitplan.plans import (
    comparison,
    drawing,
    learning,
    maintenance,
    offers,
    optimisation,
    preparation,
    quality,
    reports,
    scoring,
    streams,
    weights,
)

TOPICS = (
    preparation,
    quality,
    weights,
    drawing,
    optimisation,
    scoring,
    comparison,
    reports,
    offers,
    maintenance,
    streams,
    learning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for topic in TOPICS
    for name, member in vars(topic).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is topic
    and name[0] != "_"
}

EQUIVALENT_SQL: dict[str, str] = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
