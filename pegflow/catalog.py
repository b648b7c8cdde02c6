"""Catalog of all queries and jobs that take ``(spark, source)``, keyed by name for the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from pegflow.jobs import (
    backfills,
    briefs,
    daily_run,
    dimension,
    exports,
    incremental,
    transfer_load,
    warehouse,
)
from pegflow.plans import (
    assets,
    audits,
    estimates,
    holdings,
    network,
    predictions,
    reports,
    staging,
    uploads,
    wallets,
)
from pegflow.streaming import aggregates, events

Query = Callable[..., DataFrame]

_QUERY_MODULES = (
    *(warehouse, exports, briefs, daily_run),
    *(
        staging,
        reports,
        uploads,
        holdings,
        assets,
        wallets,
        audits,
        network,
        estimates,
        predictions,
    ),
    *(transfer_load, incremental, dimension, backfills),
    *(events, aggregates),
)


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    def is_query(member: object) -> bool:
        if not inspect.isfunction(member) or member.__module__ != module.__name__:
            return False
        parameters = inspect.signature(member).parameters.values()
        return [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "source",
        ]

    return {name: member for name, member in vars(module).items() if is_query(member)}


QUERIES: dict[str, Query] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in _discover_queries(module).items()
}
