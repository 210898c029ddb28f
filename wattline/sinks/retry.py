"""Bounded retries with exponential backoff for sink writes."""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, field

REPORTED_WRITES = 10_000


@dataclass
class RetryPolicy:
    """One attempt and up to ``retries`` more, waiting ``base_seconds * factor**k`` before the next.

    ``report`` lists (sink, batch, attempts, seconds waited) of the latest writes.
    """

    retries: int = 5
    base_seconds: float = 1.0
    factor: float = 2.0
    sleep: Callable[[float], None] = time.sleep
    report: deque[tuple[str, int, int, float]] = field(default_factory=lambda: deque(maxlen=REPORTED_WRITES))

    def run(self, sink: str, batch_id: int, write: Callable[[], None]) -> None:
        """Run ``write``; on failure wait and retry, re-raising after the last retry."""
        waited = 0.0
        for retry in range(self.retries + 1):
            try:
                write()
                self.report.append((sink, batch_id, retry + 1, waited))
                return
            except Exception:
                if retry == self.retries:
                    self.report.append((sink, batch_id, retry + 1, waited))
                    raise
                pause = self.base_seconds * self.factor**retry
                self.sleep(pause)
                waited += pause
