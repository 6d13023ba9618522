"""Run independent job steps concurrently, so that one failure does not stop the others."""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

OK = "ok"
FAILED = "failed"

# Enough to keep the executors busy while one step plans, commits or finishes its last tasks.
DEFAULT_WORKERS = 4

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepResult:
    """A step's return value, or its error message if it failed."""

    value: Any = None
    error: str | None = None

    @property
    def status(self) -> str:
        """The step's status: ``ok`` or ``failed``."""
        return OK if self.error is None else FAILED


def attempt(name: str, step: Callable[[], Any]) -> StepResult:
    """Run one step. On failure, log the traceback and return the error instead of raising it."""
    try:
        return StepResult(step())
    except Exception as error:
        log.exception("%s failed", name)
        return StepResult(error=f"{type(error).__name__}: {error}".splitlines()[0])


def try_run_all(
    spark: SparkSession,
    steps: Mapping[str, Callable[[], Any]],
    workers: int = DEFAULT_WORKERS,
) -> dict[str, StepResult]:
    """Run all steps, ``workers`` at a time, capturing each result or error."""
    wrapped_steps = {name: partial(attempt, name, step) for name, step in steps.items()}
    return run_in_parallel(spark, wrapped_steps, workers)


def try_run_in_batches(
    spark: SparkSession, items: Sequence, batch_size: int, step: Callable[[tuple], Any]
) -> tuple[list, dict[Any, str]]:
    """Run ``step`` on batches of ``items``. Return the results and each failed item's error.

    A failed batch is split in half and retried until the failing items are isolated.
    """
    batches = [
        tuple(items[i : i + batch_size]) for i in range(0, len(items), batch_size)
    ]
    results, failures = [], {}
    while batches:
        outcomes, batches = (
            try_run_all(spark, {b: partial(step, b) for b in batches}),
            [],
        )
        for batch, outcome in outcomes.items():
            if outcome.status == OK:
                results.append(outcome.value)
            elif midpoint := len(batch) // 2:
                batches += [batch[:midpoint], batch[midpoint:]]
            else:
                failures[batch[0]] = outcome.error
    return results, failures


def run_in_parallel(
    spark: SparkSession,
    steps: Mapping[Any, Callable[[], Any]],
    workers: int = DEFAULT_WORKERS,
) -> dict:
    """Run steps in the caller's job group and scheduler pool, and return their results by name."""
    if workers == 1:
        return {name: step() for name, step in steps.items()}
    pool = ThreadPoolExecutor(workers)
    try:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)
