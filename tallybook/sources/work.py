"""Staging tables and progress tracking for resumable jobs."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame

from tallybook.functions.expressions import literal
from tallybook.sources.warehouse import Table, Warehouse

PROGRESS_SCHEMA = {"note": "string", "step": "string"}
ENDED = "ended"

log = logging.getLogger(__name__)


class WorkArea:
    """Tracks the completed steps of ``job`` so that a restart skips them.

    The progress table has one partition per step, added once the step's writes have succeeded. Steps may run
    concurrently, but only one run of a job may use a warehouse at a time.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        job: str,
        on_step: Callable[[str], None] | None = None,
    ):
        self._warehouse = warehouse
        self._job = job
        self._on_step = on_step
        self._recording = Lock()
        self._progress = warehouse.table(f"work_{job}_progress", "step")
        self._done = (
            set(self._progress.create(PROGRESS_SCHEMA).partitions())
            if self._progress.is_stored()
            else set()
        )
        if self.is_done(ENDED):
            self.clear()

    @property
    def progress_table(self) -> str:
        return self._progress.name

    def is_done(self, step: str) -> bool:
        return step in self._done

    def note(self, step: str) -> Any:
        """Return the metadata recorded for a completed step, if any."""
        progress_row = self._progress.read([step]).first()
        return json.loads(progress_row.note) if progress_row else None

    def rows(self, step: str) -> DataFrame:
        """Read the staged output of a completed step."""
        return self._table(step).read()

    def once(self, step: str, action: Callable[[], Any], note: Any = None) -> None:
        """Run ``action`` unless the step is already complete. It must be idempotent, as a restart may rerun it."""
        if self.is_done(step):
            log.info("%s: %s was completed earlier", self._job, step)
            return
        log.info("%s: %s", self._job, step)
        if self._on_step:
            self._on_step(step)
        action()
        self._record(step, note)

    def keep(
        self,
        step: str,
        build_df: Callable[[], DataFrame],
        note: Any = None,
        verify: Callable[[DataFrame], None] = lambda df: None,
    ) -> DataFrame:
        """Materialize ``build_df()`` in a staging table, so retries get the same rows even if the sources change.

        ``verify`` receives the staged DataFrame. If it raises, the step isn't marked complete.
        """
        self.once(step, lambda: verify(self._table(step).replace(build_df())), note)
        return self.rows(step)

    def clear(self) -> None:
        """End the run and drop its staging and progress tables.

        The end marker is written first and removed last, so a later run never resumes from partially cleared state.
        """
        self._record(ENDED, None)
        steps = self._done - {ENDED}
        for step in steps:
            self._table(step).drop()
        self._progress.drop_partitions(steps)
        self._progress.drop()
        self._done = set()

    def _record(self, step: str, note: Any) -> None:
        with self._recording:
            table = self._progress.create(PROGRESS_SCHEMA).identifier
            partition = f"PARTITION (step = {literal(step)})"
            if note:
                self._warehouse.spark.sql(
                    f"INSERT OVERWRITE {table} {partition} VALUES (?)",
                    args=[json.dumps(note)],
                )
            else:
                self._warehouse.spark.sql(
                    f"ALTER TABLE {table} ADD IF NOT EXISTS {partition}"
                )
            self._done.add(step)

    def _table(self, step: str) -> Table:
        return self._warehouse.table(f"work_{self._job}_{step}")
