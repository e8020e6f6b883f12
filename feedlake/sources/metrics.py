"""Collect DataFrame metrics during the write job, avoiding a second pass over the data."""

import time
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

_PATIENCE_SECONDS = 60
_POLL_SECONDS = 0.002


class ObservedMetrics:
    """Computes the row count and the named `aggregates` during the first action on `rows`.

    That action must read every row, as a write does. Metrics are exact if no shuffle follows the
    observation, since only tasks in a job's final stage are guaranteed to be counted exactly once.
    """

    def __init__(self, rows: DataFrame, **aggregates: Column):
        metric_exprs = {"rows": count("*"), **aggregates}
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in metric_exprs.items()
        ]
        self._source = rows
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._aggregates)

    @cached_property
    def figures(self) -> dict:
        """Return the metrics by name, with the row count under 'rows'. Use after the first action.

        Metrics arrive through Spark's event queue, which drops events when overloaded. If they do
        not arrive before the timeout, they are recomputed to avoid blocking indefinitely.
        """
        deadline = time.monotonic() + _PATIENCE_SECONDS
        future = self._observation._jo.future()
        while not future.isCompleted() and time.monotonic() < deadline:
            time.sleep(_POLL_SECONDS)
        observed = self._observation.get if future.isCompleted() else None
        return observed or self._source.agg(*self._aggregates).first().asDict()
