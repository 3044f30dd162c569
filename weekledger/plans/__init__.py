"""Ready-to-run jobs. Each takes a SparkSession and a source, and returns a DataFrame.

A plan only wires tables to the library's transformations and loads. Its source is either a
`Warehouse`, whose tables it reads and writes, or the path of an input folder. Given a path, it
starts from the raw tables and writes to a scratch warehouse that lasts until the application
exits. Dates default to the review of 28 February 2026 and can be overridden with arguments.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from weekledger.plans import (
    accounts,
    audits,
    jobs,
    loads,
    models,
    previews,
    reports,
    streams,
    usage,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plan functions, keyed by name."""
    modules = (loads, reports, audits, accounts, jobs, usage, streams, previews, models)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
