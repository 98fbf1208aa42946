"""Discover the named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ticketmill.plans import (
    audits,
    extracts,
    features,
    ingest,
    profiles,
    scoring,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            ingest,
            extracts,
            audits,
            profiles,
            features,
            training,
            scoring,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
