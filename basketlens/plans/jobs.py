"""Every job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketlens.plans import reports, warehouse
from basketlens.streaming import carts as stream_carts
from basketlens.streaming import dedupe as stream_dedupe
from basketlens.streaming import reports as stream_reports

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Job name -> function of (spark, data_dir)."""
    jobs: dict[str, Job] = {}
    for module in (reports,):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                jobs[name] = fn
    for name in dir(warehouse):
        if name.endswith("_job"):
            jobs[name[: -len("_job")]] = getattr(warehouse, name)
    for module in (stream_reports, stream_dedupe, stream_carts):
        for name in dir(module):
            if name.startswith("streaming_"):
                jobs[name] = getattr(module, name)
    return dict(sorted(jobs.items()))
