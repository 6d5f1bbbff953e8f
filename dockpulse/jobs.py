"""Catalogue of the named jobs, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dockpulse.plans import alert_queries, feed_queries, history_reports, model_queries, stream_queries, topic_queries

Job = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Job]:
    """Every public job function of the plan modules, by name."""
    jobs: dict[str, Job] = {}
    for module in (history_reports, topic_queries, alert_queries, feed_queries, stream_queries, model_queries):
        for name in getattr(module, "JOBS", ()):
            jobs[name] = getattr(module, name)
    return jobs
