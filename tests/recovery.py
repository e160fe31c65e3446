"""Fault injection helpers for running a job while its executor repeatedly loses shuffle files."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Event, Thread

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows


@contextmanager
def _inject_shuffle_loss(spark: SparkSession, initial_delay: float) -> Iterator[None]:
    """Repeatedly unregister all map outputs, with exponential backoff so the job still finishes on a slow machine."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = Event()
    executor_id = spark.sparkContext.getConf().get("spark.executor.id")

    def drop_map_outputs() -> None:
        delay = initial_delay
        while not stop_event.wait(delay):
            tracker.removeOutputsOnExecutor(executor_id)
            delay *= 1.15

    thread = Thread(target=drop_map_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def _count_failed_tasks(spark: SparkSession) -> int:
    return (
        spark.sparkContext._jsc.sc()
        .statusStore()
        .executorList(True)
        .head()
        .failedTasks()
    )


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, job: Callable[[], DataFrame], expected: pa.Table
) -> None:
    """Assert that the job returns the expected rows in a run where shuffle loss fails at least one task."""
    initial_failures = _count_failed_tasks(spark)
    for attempt in range(5):
        # A fast job can finish before the first injected loss, so shorten the delay on each attempt.
        with _inject_shuffle_loss(spark, 0.5 / 3**attempt):
            actual = job().toArrow()
        assert_same_rows(actual, expected)
        if _count_failed_tasks(spark) > initial_failures:
            return
    pytest.fail("no loss ever hit a running job")
