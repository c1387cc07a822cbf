"""The result type returned by jobs."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger("papertwine")


class JobResult(NamedTuple):
    """A job's output DataFrame (``rows``) and summary statistics (``figures``)."""

    rows: DataFrame
    figures: dict


def finish_job(job: str, rows: DataFrame, **stats) -> JobResult:
    """Log the ``stats`` of a finished job and return them with its output."""
    log.info("%s: %s", job, stats)
    return JobResult(rows, stats)
