"""Counters gathered while a DataFrame runs, with no extra Spark job.

``DataFrame.observe`` attaches named aggregate metrics to a plan; they are filled in by the
first action that runs it. Loads use this to report skipped files and unmatched rows.
"""

from __future__ import annotations

import logging
import threading

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation

log = logging.getLogger("quotelake")


class Audit:
    """Named metrics observed on a DataFrame; read them after an action has run."""

    def __init__(self, name: str):
        self.name = name
        self.observation = Observation(name)

    def watch(self, df: DataFrame, report: bool = True, **metrics: Column) -> DataFrame:
        """Attach the metrics to ``df``; with ``report`` they are logged once it has run."""
        observed = df.observe(self.observation, *[m.alias(k) for k, m in metrics.items()])
        if report:
            threading.Thread(target=self.result, name=f"audit-{self.name}", daemon=True).start()
        return observed

    def result(self) -> dict:
        """The metrics; blocks until the observed plan has run once."""
        try:
            values = dict(self.observation.get)
        except Py4JJavaError:  # Spark has no metrics for a part of the plan that it found to be empty
            values = {}
        # Skipped or unmatched rows are worth a warning; all-zero counts are routine.
        level = logging.WARNING if any(v for v in values.values()) else logging.INFO
        log.log(level, "%s: %s", self.name, values)
        return values
