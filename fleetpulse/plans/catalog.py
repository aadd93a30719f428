"""Every named job of the library, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.plans import (
    approx,
    behaviour,
    core,
    fleet,
    lateness,
    quality,
    reports,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]


def _jobs(*modules) -> dict[str, Job]:
    found: dict[str, Job] = {}
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


JOBS: dict[str, Job] = _jobs(core, fleet, quality, reports, lateness, approx, behaviour, streams)
