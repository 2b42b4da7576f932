"""Submitting independent Spark actions together."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait


def concurrently(tasks: list[Callable]) -> list:
    """Run independent Spark actions from parallel threads; results in task order.

    Small jobs leave most cores idle, so submitting independent ones together
    overlaps them; Spark schedules jobs from several threads at once. The first
    error is raised after all tasks have finished.
    """
    with ThreadPoolExecutor(max_workers=len(tasks) or 1) as pool:
        futures = [pool.submit(t) for t in tasks]
        wait(futures)
    return [f.result() for f in futures]
