"""Every named job of the package, by name (used by the command line)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollcall.plans import checks, ingest, insights, members, names, reports, runs, streams

_MODULES = (reports, names, checks, members, insights, ingest, streams, runs)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public job functions of the plan modules, keyed by their names."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in _MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if (
                callable(fn)
                and not name.startswith("_")
                and getattr(fn, "__module__", None) == module.__name__
                and name not in ("facts", "games", "replies", "timeframed", "timeframed_games", "timeframed_replies", "tf_order", "report_set", "export_reports", "weekly_run", "published_reports")
            ):
                found[name] = fn
    return found
