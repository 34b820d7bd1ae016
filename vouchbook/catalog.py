"""Registry of built-in queries over the referral tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from vouchbook.jobs import queries as jobs
from vouchbook.models import queries as models
from vouchbook.plans.audits import queries as audits
from vouchbook.plans.cohorts import queries as cohorts
from vouchbook.plans.finance import queries as finance
from vouchbook.plans.ledger import queries as ledger
from vouchbook.plans.network import queries as network
from vouchbook.plans.reports import queries as reports
from vouchbook.plans.sketches import queries as sketches
from vouchbook.plans.trends import queries as trends
from vouchbook.sources import queries as sources
from vouchbook.streaming import queries as streaming

_QUERY_MODULES = (ledger, reports, audits, finance, trends, cohorts, network, sketches)


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``queries`` modules, keyed by name.

    Each function takes a SparkSession and a source folder.
    """
    return {
        name: function
        for module in (*_QUERY_MODULES, sources, jobs, streaming, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
