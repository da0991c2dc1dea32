"""Run metadata, attached to all output that a run writes."""

from dataclasses import dataclass
from datetime import UTC, datetime

DEFAULT_SOURCE_NAME = "SkyLedger"


@dataclass(frozen=True)
class Run:
    """A run's ID and UTC start time. The time is captured once so task retries are consistent."""

    id: str
    started_at: datetime

    @classmethod
    def start(
        cls, run_id: str | None = None, source: str = DEFAULT_SOURCE_NAME
    ) -> "Run":
        """Create a run that starts now. The ID defaults to ``<source>-<ISO time>``."""
        now = datetime.now(UTC).replace(tzinfo=None)
        return cls(run_id or f"{source}-{now.isoformat(timespec='microseconds')}", now)
