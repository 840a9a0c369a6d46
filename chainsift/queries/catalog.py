"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chainsift.queries import (
    communities,
    edges,
    explanations,
    graph,
    intake,
    investigation,
    labels,
    models,
    scores,
    streams,
    tracing,
    vectors,
    wallets,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    intake,
    edges,
    wallets,
    graph,
    communities,
    labels,
    tracing,
    vectors,
    models,
    scores,
    investigation,
    explanations,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
