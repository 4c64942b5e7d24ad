"""Run a job's independent writes concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame


def write_concurrently(
    outputs: Mapping[str, DataFrame], write_fn: Callable[[str, DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    """Call `write_fn(name, df)` on all `outputs` in parallel, so small writes don't idle executors.

    Waits for every write to succeed or fail before returning or raising.
    """
    with ThreadPoolExecutor(len(outputs)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(df.sparkSession)(write_fn), name, df
            )
            for name, df in outputs.items()
        }
    return {name: future.result() for name, future in futures.items()}
