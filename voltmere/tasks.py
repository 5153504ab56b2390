"""Helpers for running job steps concurrently or with a retry."""

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, waiting for all before raising the first failure."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def retry_once(
    name: str, step: Callable[[], Result], delay_seconds: float = 0
) -> Result:
    """Run an idempotent step and retry once if it fails. A second failure is raised."""
    try:
        return step()
    except Exception:
        log.warning(
            "%s failed; trying again in %s s", name, delay_seconds, exc_info=True
        )
    time.sleep(delay_seconds)
    return step()
