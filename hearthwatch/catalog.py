"""Every job by name, for the command line and for callers choosing a report at run time."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hearthwatch.plans import erasure, jobs, warehouse_jobs
from hearthwatch.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]


def _public_jobs(module) -> dict[str, Job]:
    out = {}
    for name, fn in inspect.getmembers(module, inspect.isfunction):
        if fn.__module__ != module.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "source_dir"]:
            out[name] = fn
    return out


def all_jobs() -> dict[str, Job]:
    """Reports, warehouse write jobs and streaming jobs, each ``(spark, source_dir) -> DataFrame``."""
    found: dict[str, Job] = {}
    for module in (jobs, warehouse_jobs, erasure, streams):
        found.update(_public_jobs(module))
    return dict(sorted(found.items()))


def describe(name: str) -> str:
    """First line of a job's description, taken from the plan function it runs when it has none."""
    from hearthwatch.plans import alerts, billing, cleaning, dashboards, estimates, learning, quality, reports, warehouse

    candidates = [all_jobs().get(name)] + [
        getattr(m, name, None)
        for m in (reports, alerts, billing, quality, estimates, warehouse, learning, dashboards, cleaning)
    ]
    for fn in candidates:
        if fn is None:
            continue
        doc = (fn.__doc__ or "").strip()
        if doc:
            return doc.splitlines()[0]
    return ""
