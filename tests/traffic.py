"""Test helper for measuring a job's shuffle write volume."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[Any, int]:
    """Run ``action`` and return its result and the number of shuffle bytes it wrote."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    return action(), get_shuffle_write_bytes() - bytes_before
