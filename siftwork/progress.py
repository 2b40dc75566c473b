"""Progress logging for jobs. Attach a handler to the ``siftwork`` logger to capture the output."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

logger = logging.getLogger("siftwork")

# Example timestamp: 2025-March-07-14-05-09.
TIMESTAMP_FORMAT = "%Y-%B-%d-%H-%M-%S"


def _log(level: int, message: str) -> None:
    logger.log(level, "%s, %s", datetime.now().strftime(TIMESTAMP_FORMAT), message)


def log_progress(message: str) -> None:
    """Log a timestamped progress message."""
    _log(logging.INFO, message)


@contextmanager
def phase(name: str, details: str = "") -> Iterator[None]:
    """Log the start of a phase, with optional ``details`` on the same line, and its completion or failure."""
    log_progress(
        f"{name} started: {' '.join(details.split())}" if details else f"{name} started"
    )
    try:
        yield
    except Exception as error:
        _log(logging.ERROR, f"{name} failed: {error}")
        raise
    log_progress(f"{name} ended")
