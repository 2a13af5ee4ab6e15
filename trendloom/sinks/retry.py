"""Bounded retries for idempotent writes and requests."""

import logging
import time
from collections.abc import Callable
from typing import TypeVar

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def with_retries(
    action: Callable[[], Result], max_retries: int, pause_ms: int
) -> Result:
    """Call `action`, retrying up to `max_retries` times with linear backoff before raising."""
    for attempt in range(1, max_retries + 1):
        try:
            return action()
        except Exception as error:
            log.warning(
                "retry %d of %d follows this failure: %s", attempt, max_retries, error
            )
            time.sleep(attempt * pause_ms / 1000)
    return action()
