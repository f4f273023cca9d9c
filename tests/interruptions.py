"""Fault injection helpers that fail jobs just before table writes and simulate lost tasks."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pacesetter.storage.table import StoredTable

INJECTED_FAILURE_MESSAGE = "stopped for the test"


class FaultInjector:
    def __init__(self, monkeypatch: pytest.MonkeyPatch):
        self.monkeypatch = monkeypatch
        self.stopped_before: list[str] = []

    def restart_until_done(self, job: Callable[[], object]):
        """Retry a job until it succeeds, injecting a failure on its first attempt to write to each table."""
        original_write = StoredTable._write
        failed_paths = set()

        def fail_first_write(table: StoredTable, *args):
            if table.folder.path not in failed_paths:
                failed_paths.add(table.folder.path)
                self.stopped_before.append(table.folder.name)
                raise RuntimeError(INJECTED_FAILURE_MESSAGE)
            return original_write(table, *args)

        with self.monkeypatch.context() as patch:
            patch.setattr(StoredTable, "_write", fail_first_write)
            while True:
                try:
                    return job()
                except Exception as error:
                    if INJECTED_FAILURE_MESSAGE not in str(error):
                        raise


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing the first attempt of each task after it has emitted its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(fail_once, df.schema)
