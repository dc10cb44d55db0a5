"""Fault injection helpers for tests."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import DataFrame

from tripmetrics.jobs.journal import FINISHED, Journal
from tripmetrics.schemas import Table
from tripmetrics.sources.store import Store


@contextmanager
def crash_after_writing(
    table: Table, written: Callable[[DataFrame], DataFrame] = lambda df: df
) -> Iterator[None]:
    """Crash a job right after it replaces rows in ``table``, writing only the rows returned by ``written``."""
    original_replace = Store.replace

    def replace_and_crash(
        store: Store, target: Table, df: DataFrame, *scope, **metrics
    ) -> dict:
        if target is not table:
            return original_replace(store, target, df, *scope, **metrics)
        original_replace(store, target, written(df), *scope, **metrics)
        raise InterruptedError("stopped by the test")

    with patch.object(Store, "replace", replace_and_crash):
        yield


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


@contextmanager
def crash_at_step(number: int) -> Iterator[None]:
    """Crash a job just before the store mutation with zero-based index ``number``."""
    step_counter = count()

    def patch_store_method(name: str):
        original_method = getattr(Store, name)

        def call_or_crash(*args, **kwargs):
            if next(step_counter) == number:
                raise InterruptedError("stopped by the test")
            return original_method(*args, **kwargs)

        return patch.object(Store, name, call_or_crash)

    with patch_store_method("_insert"), patch_store_method("_empty"):
        yield


@contextmanager
def crash_before_finishing() -> Iterator[None]:
    """Crash a load just before it records the ``FINISHED`` state in the journal."""
    original_record = Journal.record

    def record_or_crash(journal: Journal, load_id: str, state: str, **details) -> None:
        if state == FINISHED:
            raise InterruptedError("stopped by the test")
        original_record(journal, load_id, state, **details)

    with patch.object(Journal, "record", record_or_crash):
        yield
